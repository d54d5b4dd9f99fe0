"""Reports over the crawl's postings and links against plain-Python versions."""

import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F
from test_crawl import rebuild

from hirelens import schemas
from hirelens.plans import reports, stages


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    tables_dir = str(data_root / request.param)
    links, built = rebuild(tables_dir)
    runs = pd.read_parquet(f"{tables_dir}/runs.parquet").sort_values(["started_at", "run_id"])
    started = {r.run_id: r.started_at for r in runs.itertuples()}
    return tables_dir, links, [dict(zip(schemas.POSTING_COLUMNS, p)) for p in built], started


def rows(df):
    plain = lambda v: tuple(v) if isinstance(v, list) else v
    return sorted((tuple(map(plain, r)) for r in df.collect()), key=repr)


def grouped(items, key):
    out = defaultdict(list)
    for x in items:
        out[key(x)].append(x)
    return out


def non_empty(built):
    return [r for r in built if any(r[c] is not None for c in schemas.EMPTY_FIELDS)]


def ids(group):
    return {r["job_id"] for r in group} - {None}


def test_issues(spark, case):
    tables_dir, _, built, _ = case
    got = stages.extraction_issues(spark, tables_dir).collect()
    of = lambda issue: {(r.run_id, r.keyword, r.idx) for r in got if r.issue == issue}
    key = lambda r: (r["run_id"], r["keyword"], r["idx"])
    missing = lambda c: {key(r) for r in built if r[c] is None}
    assert of("bad_job_id") == missing("job_id") and of("missing_company") == missing("company")
    assert of("missing_job_title") == missing("job_title")
    # A description element may be there and hold nothing.
    assert of("missing_description") <= missing("descriptions")
    assert len(got) == len({tuple(r) for r in got})


def test_churn(spark, case):
    tables_dir, _, built, started = case
    shown, want = defaultdict(set), defaultdict(lambda: [0, 0, 0])
    for r in built:
        if r["company"] is not None and r["job_id"] is not None:
            shown[r["run_id"]].add((r["company"], r["job_id"]))
    runs = list(started)
    for before, run in zip(runs, runs[1:]):
        month = pd.Timestamp(started[run]).strftime("%Y-%m")
        changes = (shown[run] - shown[before], shown[run] & shown[before], shown[before] - shown[run])
        for i, jobs in enumerate(changes):
            for company, _ in jobs:
                want[company, month][i] += 1
    assert rows(reports.posting_churn_by_company(spark, tables_dir)) == sorted(((*k, *v) for k, v in want.items()), key=repr)


def test_experience_by_level(spark, case):
    tables_dir = case[0]
    space = r"\s*"
    pattern = rf"(?<![0-9])([0-9]{{1,2}})(?![0-9])(?=(?:{space}[-–]{space}[0-9]{{1,2}}(?![0-9]))?{space}\+?{space}[yY][eE][aA][rR])"
    want = Counter()
    for r in reports.global_dedup_report(spark, tables_dir).collect():
        years = [int(y) for y in re.findall(pattern, r["experience"] or "")]
        want[r["level"], min(years) if years else None] += 1
    assert rows(reports.experience_required_by_level(spark, tables_dir)) == sorted(((*k, n) for k, n in want.items()), key=repr)


def test_years_in_made_up_texts(spark):
    texts = {
        "5 years": 5, "10+ Years, 7 years": 7, "3-5 years": 3, "4 – 6 + YEARS": 4, "2\xa0years": 2, "123 years": None,
        "years 5": None, "1.5 years": 5, "5 or more years": None, "": None, None: None, "12years old, 2 months": 12, "0 years": 0,
    }
    df = spark.createDataFrame(list(texts.items()), "text string, want int")
    wrong = df.where(~reports.fewest_years(F.col("text")).eqNullSafe(F.col("want")))
    assert wrong.collect() == []


def test_reports_over_postings(spark, case):
    tables_dir, _, built, started = case
    known = [r for r in built if r["job_id"] is not None]
    want = []
    for (run_id, job_id), g in grouped(known, lambda r: (r["run_id"], r["job_id"])).items():
        keywords = tuple(sorted({r["keyword"] for r in g}))
        want += [(run_id, job_id, len(keywords), keywords)] * (len(keywords) > 1)
    assert rows(reports.keyword_overlap(spark, tables_dir)) == sorted(want, key=repr)

    want = []
    for content, g in grouped(non_empty(built), lambda r: tuple(r[c] for c in schemas.REPOST_KEY)).items():
        if len(ids(g)) > 1:
            days = [r["date_logged"] for r in g]
            want.append((*content, len(ids(g)), tuple(sorted(ids(g))), min(days), max(days)))
    assert rows(reports.repost_groups(spark, tables_dir)) == sorted(want, key=repr)

    counts = ("run_id", "keyword", "company")
    want = {j: tuple(len({r[c] for r in g} - {None}) for c in counts) for j, g in grouped(known, lambda r: r["job_id"]).items()}
    got = reports.posting_lifecycle(spark, tables_dir).collect()
    assert {r.job_id: (r.n_runs, r.n_keywords, r.n_companies) for r in got} == want

    want = [
        (field, value, len(g), len(ids(g)))
        for field in ("level", "job_type", "industry1", "industry2")
        for value, g in grouped(built, lambda r: r[field]).items()
        if value is not None
    ]
    assert rows(reports.criteria_vocabulary(spark, tables_dir)) == sorted(want, key=repr)

    seen, want = set(), []
    for run in started:
        here = {r["job_id"] for r in known if r["run_id"] == run}
        want.append((run, len(here), len(here - seen), len(here & seen)))
        seen |= here
    assert rows(reports.new_postings_per_run(spark, tables_dir)) == sorted(want, key=repr)

    want = []
    for (day, company), g in grouped(built, lambda r: (r["date_logged"], r["company"])).items():
        want.append((day, company, len(g), len(ids(g))))
    assert rows(reports.postings_by_company_daily(spark, tables_dir)) == sorted(want, key=repr)

    want = []
    for keyword, g in grouped([r for r in built if r["descriptions"] is not None], lambda r: r["keyword"]).items():
        sizes = [len(r["descriptions"]) for r in g]
        want.append((keyword, len(g), min(sizes), max(sizes), pytest.approx(sum(sizes) / len(sizes))))
    got = reports.description_length_stats(spark, tables_dir).collect()
    assert sorted(map(tuple, got)) == sorted(want, key=lambda w: w[0])


def test_reports_over_links(spark, case):
    tables_dir, links, _, _ = case
    found = []
    for run_id, keyword, link, _n, _pos, idx in links:
        digits = re.findall(r"-(\d{8,})", link)
        if len(digits) == 1:
            found.append((run_id, keyword, link, idx, digits[0]))
    want = []
    for (run_id, job_id), g in grouped(found, lambda r: (r[0], r[4])).items():
        variants = tuple(sorted({r[2] for r in g}))
        want += [(run_id, job_id, len(variants), variants)] * (len(variants) > 1)
    assert rows(reports.link_variants_per_job(spark, tables_dir)) == sorted(want, key=repr)

    want = {}
    for key, g in grouped(found, lambda r: (r[1], r[4])).items():
        places = [r[3] for r in g]
        want[key] = (len(g), len({r[0] for r in g}), min(places), pytest.approx(sum(places) / len(places)))
    got = reports.posting_visibility(spark, tables_dir).collect()
    assert {(r.keyword, r.job_id): (r.n_rows, r.n_runs, r.best_idx, r.avg_idx) for r in got} == want
