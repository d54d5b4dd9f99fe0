"""Archived exports: validation and loading against Python's json module."""

import datetime as dt
import json
import re

import pandas as pd
import pytest

from hirelens.plans import legacy
from hirelens.sources.exports import complete_entries, read_body

NAME = re.compile(r"^job-run-([0-9]{8})-(.*)\.json$")
FIELDS = ["job_id", "company", "job_title", "level", "job_type", "industry1", "industry2",
          "descriptions", "degree", "experience", "link"]


def expected(tables_dir):
    files = pd.read_parquet(f"{tables_dir}/export_files.parquet")
    status, rows = {}, []
    for f in files.itertuples():
        m = NAME.match(f.path.rsplit("/", 1)[-1])
        run_date = dt.datetime.strptime(m.group(1), "%Y%m%d").date() if m else None
        keyword = m.group(2) if m else None
        try:
            body = json.loads(f.body)
        except ValueError:
            status[f.path] = ("invalid", 0, run_date, keyword)
            continue
        if body is None:
            status[f.path] = ("null", 0, run_date, keyword)
        elif not isinstance(body, dict):
            status[f.path] = ("invalid", 0, run_date, keyword)
        elif not body:
            status[f.path] = ("empty", 0, run_date, keyword)
        else:
            status[f.path] = ("ok", len(body), run_date, keyword)
            for key, rec in body.items():
                day = rec.get("date_logged")
                ok_day = isinstance(day, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day)
                rows.append((f.path, run_date, keyword, int(key), rec.get("job_id"),
                             dt.date.fromisoformat(day) if ok_day else None,
                             *[rec.get(c) for c in FIELDS[1:]]))
    return status, rows


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_validation_and_loading_match_json_module(spark, data_root, sf):
    tables_dir = str(data_root / sf)
    status, rows = expected(tables_dir)
    got = {r.path: (r.status, r.n_records, r.run_date, r.keyword)
           for r in legacy.legacy_export_validation(spark, tables_dir).collect()}
    assert got == status
    cols = ["path", "run_date", "keyword", "idx", "job_id", "date_logged", *FIELDS[1:]]
    loaded = legacy.load_legacy_exports(spark, tables_dir).select(*cols).collect()
    assert sorted(map(tuple, loaded), key=repr) == sorted(rows, key=repr)


RECORD = '{"0":{"job_id":"1","company":"A"}}'


@pytest.mark.parametrize(
    "body,status,records",
    [
        (RECORD, "ok", [("0", "1", "A")]),
        (f" \n{RECORD}\t", "ok", [("0", "1", "A")]),
        (f"{RECORD} trailing", "invalid", []),
        ("{} x", "invalid", []),
        ("{'0':{}}", "invalid", []),
        ('{"0":{"job_id":NaN}}', "invalid", []),
        ('{"0":5,"1":{"job_id":"1"}}', "ok", [("0", None, None), ("1", "1", None)]),
        ('{"0":{"job_id":"1"},"0":{"job_id":"2"}}', "ok", [("0", "2", None)]),
        ('{"0":{"job_id":7,"company":null}}', "ok", [("0", "7", None)]),
        ('{"0":{"company":"\\ud83d\\ude00 \\ud83d"}}', "ok", [("0", None, "\U0001f600 ?")]),
        ('{"0":{"company":"cut', "invalid", []),
        ("[1]", "invalid", []),
        ("", "invalid", []),
        ("[" * 100_000, "invalid", []),
        (" null ", "null", []),
        ("{ }", "empty", []),
    ],
)
def test_bodies_are_read_by_the_json_standard(body, status, records):
    """Bodies made up to be broken or unusual."""
    got, entries = read_body(body)
    assert (got, [(e["key"], e["job_id"], e["company"]) for e in entries]) == (status, records)


def test_invalid_files_are_set_aside(spark, data_root, workdir):
    tables_dir = str(data_root / "odd")
    files = legacy.legacy_export_validation(spark, tables_dir, f"{workdir}/aside").collect()
    aside = spark.read.parquet(f"{workdir}/aside").select("path").collect()
    assert {r.path for r in aside} == {r.path for r in files if r.status == "invalid"} != set()


def test_damaged_exports_give_their_complete_records(spark, data_root):
    # Records made up for the test, cut off at every place.
    records = {"0": {"job_id": "1", "company": 'A "}, {" \\ é'}, "x": {"job_id": "2"}, "7": 5, "12": {"job_id": None}, "012": {"job_id": "3"}}
    parts = [f' {json.dumps(k)} : {json.dumps(r)}' for k, r in records.items()]
    body, ends = " {" + ",".join(parts) + "}", []
    for n in range(1, len(parts) + 1):
        ends.append(len(" {" + ",".join(parts[:n])))
    for cut in range(len(body) + 1):
        want = {}
        for end, (key, record) in zip(ends, records.items()):
            if cut >= end and isinstance(record, dict) and key.isdecimal():
                want[int(key)] = record.get("job_id")
        assert {int(e["key"]): e["job_id"] for e in complete_entries(body[:cut])} == want
    first = '{"0":{"job_id":"1"}'
    for tail in ("} x", ",}", ",,", ',"1":{"a":NaN}}', ',"1":{"a":\'b\'}}', ' "1":{}}', ',"1" {}}', ",1:{}}"):
        assert [e["key"] for e in complete_entries(first + tail)] == ["0"]
    assert complete_entries("[{}]") == complete_entries("") == complete_entries("x{") == []

    for sf in ("sf0.01", "odd"):
        tables_dir = str(data_root / sf)
        saved = legacy.salvage_broken_exports(spark, tables_dir).collect()
        status, _ = expected(tables_dir)
        assert len({(r.path, r.idx) for r in saved}) == len(saved)
        assert all(status[r.path][0] == "invalid" and r.run_date == status[r.path][2] for r in saved)
