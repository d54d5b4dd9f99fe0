"""The merged job archive and employers' spellings against plain-Python versions."""

import datetime as dt
from collections import defaultdict

import pandas as pd
import pytest

from hirelens import schemas
from hirelens.functions.names import spelling_key
from hirelens.plans import archive, legacy

COLUMNS = [*archive.ORIGIN, *schemas.REPORT_COLUMNS]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    tables_dir = str(data_root / request.param)
    history = [tuple(r) for r in legacy.merge_postings_history(spark, tables_dir).select(*COLUMNS).collect()]
    sheets = pd.read_parquet(f"{tables_dir}/report_sheets.parquet").astype(object)
    sheets = sheets.where(sheets.notna(), None)
    for r in sheets.itertuples():
        history.append(("sheet", r.sheet, None, r.row_id, *(getattr(r, c) for c in schemas.REPORT_COLUMNS)))
    return tables_dir, [dict(zip(COLUMNS, r)) for r in history]


def test_every_job_is_kept_once(spark, case, workdir):
    tables_dir, rows = case
    jobs = defaultdict(list)
    for r in rows:
        if any(r[c] is not None for c in schemas.EMPTY_FIELDS):
            jobs[tuple(r[c] for c in schemas.REPOST_KEY)].append(r)
    late = dt.date.max
    order = lambda r: (r["job_id"] is None, r["date_logged"] or late, r["source"], r["origin"], r["keyword"] or "", r["idx"])
    want = []
    for group in jobs.values():
        dates = [r["date_logged"] for r in group if r["date_logged"]] or [None]
        want.append((*(min(group, key=order)[c] for c in COLUMNS), len(group), min(dates), max(dates)))
    got = archive.merge_job_archive(spark, tables_dir, f"{workdir}/jobs").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert spark.read.parquet(f"{workdir}/jobs").count() == len(want)


def test_employers_gather_their_spellings(spark, case):
    tables_dir, rows = case
    found = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r["company"] is not None:
            found[spelling_key(r["company"])][r["company"]].append(r["job_id"])
    want = set()
    for spelt in found.values():
        usual = min(spelt, key=lambda s: (-len(spelt[s]), s))
        ids = {j for js in spelt.values() for j in js} - {None}
        want.add((usual, len(spelt), tuple(sorted(spelt)), sum(map(len, spelt.values())), len(ids)))
    got = archive.company_name_variants(spark, tables_dir).collect()
    assert {(r[0], r[1], tuple(r[2]), *r[3:]) for r in got} == want and len(got) == len(want)


def test_spellings_that_count_as_one():
    # Made-up names: full case folding, full-width letters, combined accents, all kinds of spaces.
    same = [
        ["Straße AG", "STRASSE ag", "strasseAG\u3000"],
        ["\uff21cme & Co", "acme and co", "ACME&CO", "Ac\u2009me AND Co\xa0"],
        ["Café", "Cafe\u0301", "CAFÉ "],
        ["ΣΟΦΟΣ", "σοφος", "σοφοσ"],
    ]
    keys = [{spelling_key(n) for n in names} for names in same]
    assert all(len(k) == 1 for k in keys) and len(set.union(*keys)) == len(same)
    apart = ["Cafe", "Café Ltd", "Café.", "Café\x1c", "Café"]
    assert len({spelling_key(n) for n in apart}) == len(apart)
