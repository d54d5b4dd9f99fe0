"""Posting version histories against a plain-Python version, with runs merged in any order."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hirelens.plans import crawl
from hirelens.plans.versions import FIELDS, VersionHistory, posting_version_history

KEYS = ["job_id", "run_id", "started_at", "keyword", "idx"]
SCHEMA = "job_id string, run_id long, started_at timestamp, keyword string, idx long, " + ", ".join(f"{f} string" for f in FIELDS)


def expected(rows):
    first = {}
    for r in sorted(rows, key=lambda r: (r["keyword"], r["idx"])):
        first.setdefault((r["job_id"], r["started_at"], r["run_id"]), tuple(r[f] for f in FIELDS))
    versions = {}
    for (job_id, started, _), content in sorted(first.items(), key=lambda x: x[0]):
        mine = versions.setdefault(job_id, [])
        if not mine or mine[-1][3] != content:
            if mine:
                mine[-1][1] = started
            mine.append([started, None, 0, content])
        mine[-1][2] += 1
    return {(j, i + 1, v[0], v[1], v[2], *v[3]) for j, mine in versions.items() for i, v in enumerate(mine)}


def rows_of(history):
    return {tuple(r) for r in history.withColumns({c: F.unix_micros(c) for c in ("valid_from", "valid_to")}).collect()}


def test_late_and_repeated_runs_end_in_the_same_history(spark, workdir):
    draw, rows = random.Random(5), []
    # Made-up postings: two runs start together, contents come back, '' and null differ.
    for run_id in range(12):
        for job in range(6):
            for keyword in "ab":
                if draw.random() < 0.7:
                    content = [draw.choice(["x", "", None]), *[None] * (len(FIELDS) - 2), "same" if job else draw.choice("pq")]
                    rows.append((f"{job:08d}", run_id, run_id // 2 * 1_000_000, keyword, job, *content))
    rows += [(None, 1, 0, "a", 0, *["x"] * len(FIELDS))]
    df = spark.createDataFrame(rows, SCHEMA.replace("timestamp", "long")).withColumn("started_at", F.timestamp_micros("started_at"))
    want = expected([dict(zip(KEYS + FIELDS, r)) for r in rows if r[0]])
    for i, batches in enumerate([[range(12)], [range(6, 12), [2, 3, 4], [3, 9], [5, 1, 0]]]):
        store = VersionHistory(spark, f"{workdir}/{i}", parts=3)
        for runs in batches:
            store.merge(df.where(F.col("run_id").isin(*runs)))
        store.merge(df.where("run_id > 99"))
        assert rows_of(store.history()) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_of_a_crawl(spark, data_root, folder):
    tables_dir = str(data_root / folder)
    started = pd.read_parquet(f"{tables_dir}/runs.parquet").set_index("run_id").started_at
    started = {k: int((pd.Timestamp(v).tz_localize(None) - pd.Timestamp(0)) // pd.Timedelta(microseconds=1)) for k, v in started.items()}
    built = [r.asDict() for r in crawl.build_postings(spark, tables_dir).where("job_id is not null").collect()]
    want = expected([r | {"started_at": started[r["run_id"]]} for r in built if r["run_id"] in started])
    assert rows_of(posting_version_history(spark, tables_dir)) == want
