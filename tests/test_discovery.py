"""Recovered postings, new jobs and undiscovered postings against plain-Python versions."""

import csv
import glob
import random
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F
from test_crawl import posting, rebuild, usable_pages

from hirelens import schemas
from hirelens.operators.ranking import nearest_known, running_total
from hirelens.plans import discovery


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    tables_dir = str(data_root / request.param)
    runs = pd.read_parquet(f"{tables_dir}/runs.parquet").sort_values(["started_at", "run_id"])
    captures = pd.read_parquet(f"{tables_dir}/captures.parquet")
    return tables_dir, rebuild(tables_dir), list(runs.run_id), usable_pages(captures, "detail")


def test_lost_postings_come_from_the_nearest_run(spark, case):
    tables_dir, (links, _), runs, pages = case
    place, stored = {r: i for i, r in enumerate(runs)}, {}
    for run_id, url in pages:
        if run_id in place:
            stored.setdefault(url, []).append(run_id)
    want = []
    for run_id, keyword, link, _n, _pos, idx in links:
        if run_id not in place or (run_id, link) in pages or link not in stored:
            continue
        # Earlier runs come before later ones, nearer before farther.
        source = min(stored[link], key=lambda r: (place[r] > place[run_id], abs(place[r] - place[run_id])))
        row = posting(run_id, keyword, idx, link, *pages[source, link])
        want.append((*row[:3], source, *row[3:]))
    got = discovery.recover_lost_postings(spark, tables_dir).collect()
    assert want and sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_digest_lists_each_job_once(spark, case, workdir):
    tables_dir, (_, postings), runs, _ = case
    rows = [dict(zip(schemas.POSTING_COLUMNS[:3] + FIELDS, p)) for p in postings]
    rows = [r for r in rows if r["run_id"] in runs and any(r[c] is not None for c in schemas.EMPTY_FIELDS)]
    ids, contents, want = set(), set(), []
    content = lambda r: tuple(r[c] for c in schemas.REPOST_KEY)
    for run in runs:
        mine = sorted((r for r in rows if r["run_id"] == run), key=lambda r: (r["job_id"] is None, r["keyword"], r["idx"]))
        new_ids, new_contents, kept = set(), set(), []
        for r in mine:
            if r["job_id"] in ids or content(r) in contents or r["job_id"] in new_ids:
                continue
            new_ids |= {r["job_id"]} - {None}
            if content(r) not in new_contents:
                kept.append(r)
            new_contents.add(content(r))
        kept.sort(key=lambda r: [(r[c] is None, r[c] or "") for c in schemas.SORT_KEYS])
        want += [(r["run_id"], r["keyword"], r["idx"], *(r[c] for c in schemas.REPORT_COLUMNS), i + 1) for i, r in enumerate(kept)]
        ids |= {r["job_id"] for r in mine} - {None}
        contents |= {content(r) for r in mine}
    out = f"{workdir}/digest"
    got = discovery.new_jobs_digest(spark, tables_dir, out).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)

    for run in {w[0] for w in want}:
        (path,) = glob.glob(f"{out}/run_id={run}/*.csv")
        with open(path, newline="", encoding="utf-8") as f:
            listed = [int(r["rank"]) for r in csv.DictReader(f)]
        assert listed == list(range(1, len(listed) + 1)) and len(listed) == sum(w[0] == run for w in want)


FIELDS = ["job_id", "date_logged", "company", "job_title", "level", "job_type", "industry1", "industry2",
          "descriptions", "degree", "experience", "link"]


def test_undiscovered_postings_match(spark, case):
    tables_dir, (links, _), _, pages = case
    job_id = lambda link: (re.findall(r"-(\d{8,})", link) + [None])[0] if len(re.findall(r"-(\d{8,})", link)) == 1 else None
    found, linked = {job_id(link[2]) for link in links}, {}
    captures = pd.read_parquet(f"{tables_dir}/captures.parquet")
    for (run_id, url), (row, _) in pages.items():
        from hirelens.functions import markup

        for href in markup.parse_page(row.html, False)["hrefs"]:
            link = href.split("?", 1)[0]
            if "login" not in link and job_id(link) and job_id(link) not in found:
                linked.setdefault(job_id(link), []).append((link, (run_id, url), row.captured_at))
    want = {
        (j, min(x[0] for x in seen), len({x[1] for x in seen}), min(x[2] for x in seen), max(x[2] for x in seen))
        for j, seen in linked.items()
    }
    assert len(captures) and want
    got = discovery.undiscovered_postings(spark, tables_dir)
    utc = lambda c: F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    rows = got.select("job_id", "link", "n_pages", utc("first_linked_at"), utc("last_linked_at")).collect()
    text = lambda t: pd.Timestamp(t).strftime("%Y-%m-%d %H:%M:%S.%f")
    assert sorted(map(tuple, rows)) == sorted((*w[:3], text(w[3]), text(w[4])) for w in want)


def test_nearest_values_and_totals_cross_partitions(spark):
    draw = random.Random(4)
    # One scope holds most rows and so spans several partitions.
    rows = [("hot" if draw.random() < 0.7 else f"s{draw.randrange(40)}", i, draw.choice([None, None, None, i])) for i in range(3000)]
    df = spark.createDataFrame(rows, "scope string, at long, value long").repartition(4)
    near = {(r["scope"], r["at"]): (r["before"], r["after"]) for r in nearest_known(df, ["scope"], ["at"], "value").collect()}
    sums = {(r["scope"], r["at"]): r["sum"] for r in running_total(df, ["scope"], [F.col("at")], F.coalesce("value", F.lit(0)), "sum").collect()}
    for scope in {r[0] for r in rows}:
        mine, total = [r for r in rows if r[0] == scope], 0
        known = [r[2] for r in mine if r[2] is not None]
        for _, at, value in mine:
            total += value or 0
            before, after = [v for v in known if v <= at], [v for v in known if v >= at]
            assert near[scope, at] == (before[-1] if before else None, after[0] if after else None)
            assert sums[scope, at] == total
