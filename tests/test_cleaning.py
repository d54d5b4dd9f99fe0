"""Cleaning of built postings: empty rows, reposts, order, and the tallies (postings made up for the tests)."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from hirelens import schemas
from hirelens.operators import cleaning, ranking
from hirelens.plans import stages


def posting(run_id, keyword, idx, job_id, company, title=None, level=None, desc=None, **kw):
    row = dict.fromkeys(schemas.POSTING_COLUMNS)
    row.update(run_id=run_id, keyword=keyword, idx=idx, job_id=job_id, company=company)
    row.update(job_title=title, level=level, descriptions=desc, link=f"/jobs/view/x-{idx}", **kw)
    return row


def frame(spark, rows):
    return spark.createDataFrame(
        [tuple(r[c] for c in schemas.POSTING_COLUMNS) for r in rows], schemas.POSTINGS
    )


@pytest.fixture
def batch(spark):
    rows = [
        posting(1, "k", 0, None, "Beta", "Dev", desc="d"),  # repost of idx 2, but no id
        posting(1, "k", 1, "1000000001", None),  # empty: all four key fields null
        posting(1, "k", 2, "1000000002", "Beta", "Dev", desc="d"),
        posting(1, "k", 3, "1000000003", "", None),  # '' is a value, not empty
        posting(1, "k", 4, "1000000004", None, "Analyst"),
        posting(1, "k", 5, "1000000005", "Alpha", "Dev", desc="d"),
        posting(1, "k", 6, "1000000006", "Beta", "Dev", desc="d"),  # repost of idx 2
        posting(2, "k", 0, "1000000002", "Beta", "Dev", desc="d"),  # other run: kept
    ]
    return frame(spark, rows)


def test_drop_empty_keeps_empty_strings(batch):
    kept = cleaning.drop_empty_postings(batch)
    assert sorted(r.idx for r in kept.where("run_id = 1").collect()) == [0, 2, 3, 4, 5, 6]


def test_reposts_prefer_rows_with_id_then_first_seen(batch):
    clean = cleaning.clean_postings(batch)
    got = [(r.run_id, r.idx) for r in clean.orderBy("run_id", "rank").collect()]
    # company ascending with nulls last: '' < Alpha < Beta < null
    assert got == [(1, 3), (1, 5), (1, 2), (1, 4), (2, 0)]


def test_switches_are_independent(batch):
    assert cleaning.clean_postings(batch, remove_nulls=False).where("run_id = 1").count() == 5
    assert cleaning.clean_postings(batch, remove_duplicates=False).where("run_id = 1").count() == 6
    assert cleaning.clean_postings(batch, False, False).where("run_id = 1").count() == 7


def test_cleaning_counts_add_up(spark, batch):
    searches = spark.createDataFrame([(1, "k"), (2, "k"), (3, "none")], "run_id long, keyword string")
    got = {(r.run_id, r.keyword): r for r in stages.cleaning_counts(searches, batch).collect()}
    assert tuple(got[(1, "k")])[2:] == (7, 1, 2, 4)
    assert tuple(got[(3, "none")])[2:] == (0, 0, 0, 0)


def test_cleaning_is_idempotent(batch):
    once = cleaning.clean_postings(batch).drop("rank")
    again = cleaning.clean_postings(
        once.select(*schemas.POSTING_COLUMNS)
    ).drop("rank")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, again.collect()))


def test_large_scope_cleaning_matches_small_scope(batch):
    small = cleaning.clean_postings(batch)
    large = cleaning.clean_postings_large(batch, cleaning.SCOPE, ["idx"])
    cols = ["run_id", "keyword", "idx", "rank"]
    assert sorted(map(tuple, small.select(cols).collect())) == sorted(
        map(tuple, large.select(cols).collect())
    )


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_rank_and_previous_across_partitions(spark, parts):
    rnd = random.Random(parts)
    rows = [(rnd.choice(["a", "b", "hot", "hot", "hot"]), i, rnd.randint(0, 5)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, id long, v long").repartition(parts)
    order = [F.col("v"), F.col("id")]
    ranked = ranking.rank_large_scopes(df, ["g"], order)
    expected = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, ranked.collect())) == sorted(
        map(tuple, expected.select(*ranked.columns).collect())
    )
    prev = ranking.previous_in_order(df, ["g"], ["v", "id"], ["id"])
    w = Window.partitionBy("g").orderBy("v", "id")
    exp_prev = df.withColumn("prev_id", F.lag("id").over(w))
    assert sorted(map(tuple, prev.collect())) == sorted(
        map(tuple, exp_prev.select(*prev.columns).collect())
    )
