"""Ranks and previous rows over data that spans many partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hirelens.operators.ranking import previous_in_order, rank_large_scopes


@pytest.mark.parametrize("merge", ["true", "false"])
def test_ranks_have_no_gaps_or_repeats(spark, merge):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merge)
    rows = 300_000
    df = spark.range(rows).select(
        F.xxhash64("id").alias("k"), F.repeat(F.lit("wide"), 20).alias("wide"), F.lit(1).alias("scope")
    )
    ranked = rank_large_scopes(df, ["scope"], [F.col("k")])
    got = ranked.agg(F.count("*"), F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert tuple(got) == (rows, rows, 1, rows)


def test_previous_rows_match_lag(spark):
    df = spark.range(50_000).select(F.xxhash64("id").alias("k"), (F.col("id") % 3).alias("scope"))
    got = previous_in_order(df, ["scope"], ["k"], ["k"])
    want = F.lag("k").over(Window.partitionBy("scope").orderBy("k"))
    wrong = df.withColumn("want", want).join(got.select("k", "prev_k"), "k").where("not (want <=> prev_k)")
    assert wrong.count() == 0
