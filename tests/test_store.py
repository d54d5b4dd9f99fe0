"""Stored outputs: the export sink, the posting master and the resumable build."""

import pytest
from pyspark.sql import functions as F

from hirelens.operators.postings import extraction_issues
from hirelens.plans import crawl, store
from hirelens.sources import sinks


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_scheduled_export_reads_back_and_keeps_one_batch_per_day(spark, tiny, workdir):
    exported = store.scheduled_run(spark, tiny, workdir)
    built = crawl.build_postings(spark, tiny)
    winners = store.export_winners(crawl.Crawl(spark, tiny))
    expected = built.join(winners, ["run_id", "keyword"]).select(*sinks.EXPORT_COLUMNS)
    assert rows(exported) == rows(expected)
    assert exported.groupBy("run_date", "keyword").agg(F.count_distinct("run_id").alias("n")).where(
        "n > 1"
    ).count() == 0
    assert spark.read.parquet(f"{workdir}/summary").count() > 0
    found = crawl.Crawl(spark, tiny).assembled
    want = rows(extraction_issues(found))
    assert want and rows(store.read_issues(spark, workdir).drop("run_date")) == want


def test_a_rerun_without_issues_clears_the_old_ones(spark, tiny, workdir, monkeypatch):
    store.scheduled_run(spark, tiny, workdir)
    monkeypatch.setattr(store.P, "extraction_issues", lambda assembled: extraction_issues(assembled).limit(0))
    store.scheduled_run(spark, tiny, workdir)
    assert store.read_issues(spark, workdir).count() == 0


def test_rerun_replaces_only_its_partitions_and_clears_empty_batches(spark, workdir):
    path = f"{workdir}/export"
    # Export rows made up for the test.
    batch = spark.createDataFrame(
        [("2024-09-01", "a", 0, 1, "1000000001"), ("2024-09-01", "b", 0, 1, "1000000002"),
         ("2024-09-02", "a", 0, 2, "1000000003")],
        "d string, keyword string, idx long, run_id long, job_id string",
    ).select(F.to_date("d").alias("run_date"), "keyword", "idx", "run_id", "job_id")
    full = batch
    for c in sinks.EXPORT_COLUMNS:
        if c not in full.columns:
            full = full.withColumn(c, F.lit(None).cast("string"))
    full = full.withColumn("date_logged", F.lit(None).cast("date"))
    sinks.export_json(full, path)
    # A later run of 2024-09-01 finds nothing for keyword "a": only its marker row is written.
    marker = full.where("run_date = '2024-09-01' and keyword = 'a'").withColumn(
        "idx", F.lit(None).cast("long")
    ).withColumn("run_id", F.lit(9).cast("long"))
    sinks.export_json(marker, path)
    left = sorted((str(r.run_date), r.keyword, r.job_id) for r in sinks.read_export(spark, path).collect())
    assert left == [("2024-09-01", "b", "1000000002"), ("2024-09-02", "a", "1000000003")]


def test_master_equals_direct_summary_and_merges_are_idempotent(spark, tiny, workdir):
    c = crawl.Crawl(spark, tiny)
    sightings = c.postings.join(c.runs.select("run_id", "started_at"), "run_id", "left").cache()
    expected = store.summarise_sightings(sightings.where("job_id is not null")).select(
        *store.MASTER_COLUMNS
    )
    tables = sinks.VersionedTables(spark, f"{workdir}/master")
    runs = [r.run_id for r in c.searches.select("run_id").distinct().collect()]
    order = sorted(runs, reverse=True)
    for run_id in order + order[:3]:
        store.merge_into_master(tables, sightings, spark.createDataFrame([(run_id,)], "run_id long"))
    assert rows(store.read_master(tables)) == rows(expected)


def test_upsert_query_matches_direct_summary(spark, tiny, workdir):
    c = crawl.Crawl(spark, tiny)
    sightings = c.postings.join(c.runs.select("run_id", "started_at"), "run_id", "left")
    expected = store.summarise_sightings(sightings.where("job_id is not null")).select(
        *store.MASTER_COLUMNS
    )
    assert rows(store.upsert_posting_master(spark, tiny, workdir, n_batches=3)) == rows(expected)


def test_resumable_build_survives_stops_at_every_step(spark, tiny, workdir):
    expected = rows(crawl.build_postings(spark, tiny))
    root = f"{workdir}/build"
    stops = 0
    while True:
        try:
            got = store.resume_after_stop(spark, tiny, root, runs_per_chunk=10, stop_after=2)
            break
        except store.StopRequested:
            stops += 1
            assert stops < 50
    assert stops > 1
    assert rows(got) == expected
    # A rerun on the same input changes nothing.
    assert rows(store.resume_after_stop(spark, tiny, root, runs_per_chunk=10)) == expected


def test_resumable_build_passes_over_the_pages_a_few_times_at_most(spark, tiny, workdir):
    got = store.resume_after_stop(spark, tiny, workdir, runs_per_chunk=1)
    plan = spark.read.parquet(f"{workdir}/plan")
    assert plan.count() > store.MOST_CHUNKS
    assert 1 < plan.select("gen", "chunk").distinct().count() <= store.MOST_CHUNKS
    assert rows(got) == rows(crawl.build_postings(spark, tiny))


def test_a_value_moved_to_a_null_column_is_noticed(spark):
    schema = "a string, b string"
    rows_of = lambda *r: spark.createDataFrame(list(r), schema)
    assert sinks.same_rows(rows_of(("x", None), ("y", "z")), rows_of(("y", "z"), ("x", None)))
    assert not sinks.same_rows(rows_of(("x", None)), rows_of((None, "x")))
