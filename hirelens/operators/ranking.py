"""Ranking rows in a total order, within small or very large scopes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.session import shared_dir


def _materialised(df: DataFrame) -> DataFrame:
    """``df`` checkpointed to the shared folder.

    Range partitioning samples its input before shuffling it, and the offsets
    below read it a second time; a checkpoint computes an expensive input
    (such as parsed pages) once and cuts its lineage.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def rank_small_scopes(df: DataFrame, scope: list[str], order: list[Column], name: str = "rank"):
    """1-based position within each scope; each scope is sorted inside one task.

    Right when scopes are bounded, such as the links of one search page.
    """
    w = Window.partitionBy(*scope).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("long"))


def rank_large_scopes(df: DataFrame, scope: list[str], order: list[Column], name: str = "rank"):
    """1-based position within each scope, for scopes of any size, including one global scope.

    ``order`` must be a total order. Rows are range-partitioned on
    (scope, order) so that no task holds more than its share; each task numbers
    its rows, and a table with one row per (partition, scope) adds the count of
    rows in earlier partitions of the same scope. That table has at most
    partitions + scopes rows.
    """
    df = _materialised(df)
    scope_cols = [F.col(c) for c in scope]
    ranged = df.repartitionByRange(*scope_cols, *order).withColumn(
        "_part", F.spark_partition_id()
    )
    # Both uses below must see the same partition numbers, so they are fixed here.
    local = _materialised(
        ranged.withColumn(
            "_local", F.row_number().over(Window.partitionBy("_part", *scope).orderBy(*order))
        )
    )
    counts = local.groupBy("_part", *scope).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*scope).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        "_part", *scope, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return (
        local.join(offsets, ["_part", *scope], "inner")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset")
    )


def previous_in_order(
    df: DataFrame, scope: list[str], order: list[str], cols: list[str], prefix: str = "prev_"
) -> DataFrame:
    """Adds, for each row, ``cols`` of the row just before it in ``order`` within ``scope``.

    The first row of a scope gets nulls. ``order`` must be a total order. As
    with :func:`rank_large_scopes`, rows are range-partitioned so that one
    scope may span many tasks: each task takes the previous row locally, and
    the first row of each (partition, scope) takes the last row of the nearest
    earlier partition of its scope from a table with at most
    partitions + scopes rows.
    """
    df = _materialised(df)
    order_cols = [F.col(c) for c in order]
    ranged = df.repartitionByRange(*[F.col(c) for c in scope], *order_cols).withColumn(
        "_part", F.spark_partition_id()
    )
    w = Window.partitionBy("_part", *scope).orderBy(*order_cols)
    carried = F.struct(*[F.col(c).alias(c) for c in cols])
    local = _materialised(
        ranged.withColumn("_pos", F.row_number().over(w)).withColumn("_prev", F.lag(carried).over(w))
    )
    lasts = local.groupBy("_part", *scope).agg(F.max_by(carried, F.col("_pos")).alias("_last"))
    earlier = Window.partitionBy(*scope).orderBy("_part")
    handoff = lasts.select(
        "_part", *scope, F.lag("_last").over(earlier).alias("_handoff")
    )
    joined = local.join(handoff, ["_part", *scope], "left")
    prev = F.when(F.col("_pos") == 1, F.col("_handoff")).otherwise(F.col("_prev"))
    return joined.select(
        *df.columns, *[prev[c].alias(prefix + c) for c in cols]
    )


def running_total(df: DataFrame, scope: list[str], order: list[Column], value: Column, name: str) -> DataFrame:
    """Sum of ``value`` from the start of each scope up to and with each row, for scopes of any size.

    ``order`` must be a total order and ``scope`` hold no nulls. Works like
    :func:`rank_large_scopes`: sums within tasks, plus what earlier partitions of the scope hold.
    """
    ranged = _materialised(
        _materialised(df).repartitionByRange(*scope, *order).withColumn("_part", F.spark_partition_id())
    )
    before = Window.partitionBy(*scope).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_part", *scope).agg(F.sum(value).alias("_sum")).select(
        "_part", *scope, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")
    )
    here = Window.partitionBy("_part", *scope).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.withColumn(name, F.sum(value).over(here))
        .join(offsets, ["_part", *scope])
        .withColumn(name, F.col(name) + F.col("_offset"))
        .drop("_part", "_offset")
    )


def nearest_known(df: DataFrame, scope: list[str], order: list[str], value: str) -> DataFrame:
    """Adds ``before`` and ``after``: the nearest ``value`` that isn't null up to each row and from it on.

    Both are null where a scope has none on that side. ``order`` must be a total
    order and ``scope`` hold no nulls. A scope may span many tasks: each looks in
    its own rows first, then in a table with the outermost values of every
    partition, which has at most partitions + scopes rows.
    """
    ranged = _materialised(
        _materialised(df).repartitionByRange(*scope, *order).withColumn("_part", F.spark_partition_id())
    )
    local = Window.partitionBy("_part", *scope).orderBy(*order)
    known = F.when(F.col(value).isNotNull(), F.struct(*order))
    ends = ranged.groupBy("_part", *scope).agg(
        F.min_by(value, known).alias("_first"), F.max_by(value, known).alias("_last")
    )
    parts = Window.partitionBy(*scope).orderBy("_part")
    outside = ends.select(
        "_part",
        *scope,
        F.last("_last", True).over(parts.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.first("_first", True).over(parts.rowsBetween(1, Window.unboundedFollowing)).alias("_later"),
    )
    return (
        ranged.withColumn("before", F.last(value, True).over(local.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("after", F.first(value, True).over(local.rowsBetween(0, Window.unboundedFollowing)))
        .join(outside, ["_part", *scope])
        .withColumn("before", F.coalesce("before", "_earlier"))
        .withColumn("after", F.coalesce("after", "_later"))
        .drop("_part", "_earlier", "_later")
    )
