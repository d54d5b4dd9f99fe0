"""The compacted page store: every page once, in any order, without touching other days."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hirelens.plans import crawl, page_store
from hirelens.sources import tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_store_holds_every_page_once(spark, data_root, workdir, sf):
    tables_dir = str(data_root / sf)
    captures, runs = tables.read_captures(spark, tables_dir), tables.read_runs(spark, tables_dir)
    whole = page_store.compact_page_store(spark, tables_dir, f"{workdir}/whole")
    assert rows(whole.drop("run_date")) == rows(captures.distinct())
    days = {r["run_id"]: r["started_at"].date() for r in runs.collect()}
    assert all(r["run_date"] == days.get(r["run_id"]) for r in whole.select("run_id", "run_date").collect())

    half = F.pmod(F.xxhash64("url"), F.lit(2)) == 0
    for part in (captures.where(~half), captures.where(half), captures):
        page_store.add_pages(part, runs, f"{workdir}/parts")
    assert rows(page_store.read_pages(spark, f"{workdir}/parts")) == rows(whole)

    over = crawl.Crawl.over(spark, runs, tables.read_searches(spark, tables_dir), whole.drop("run_date"))
    assert rows(over.postings) == rows(crawl.Crawl(spark, tables_dir).postings)


def test_adding_pages_leaves_other_days_alone(spark, tiny, workdir):
    captures, runs = tables.read_captures(spark, tiny), tables.read_runs(spark, tiny)
    run = captures.agg(F.max("run_id")).first()[0]
    path = f"{workdir}/store"
    page_store.add_pages(captures.where(F.col("run_id") != run), runs, path)
    before = set(Path(path).glob("run_date=*/*.parquet"))
    page_store.add_pages(captures, runs, path)
    after = set(Path(path).glob("run_date=*/*.parquet"))
    day = runs.where(F.col("run_id") == run).first()["started_at"].date()
    assert before < after and {f.parent.name for f in after - before} == {f"run_date={day}"}
