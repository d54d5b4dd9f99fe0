"""Exact similarity join of sets, such as the word runs of descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.session import shared_dir


def similar_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different sets that share at least ``percent`` of the members either holds.

    ``sets`` has ``node`` and ``runs``, an array of distinct longs; returns ``a`` and
    ``b`` with ``a < b``. Members are ordered from rare to frequent. Two sets that are
    similar enough share one of their first few members, so only sets that meet
    there, and whose sizes and places allow it, are compared in full. Members
    that only one set holds never meet and stay out of the join, and the most
    frequent ones come last in every set, so a common phrase forms no large group.
    """
    shared_dir(sets.sparkSession)
    sized = sets.select("node", "runs", F.size("runs").alias("size")).where("size > 0").checkpoint()
    members = sized.select("node", "size", F.explode("runs").alias("member"))
    frequent = members.groupBy("member").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # With s members, one of the first s - ceil(s * percent / 100) + 1 must be shared.
    first = F.expr(f"size - (size * {percent} + 99) div 100 + 1 - (size - size(held))")
    leading = (
        members.join(frequent, "member")
        .groupBy("node", "size")
        .agg(F.array_sort(F.collect_list(F.struct("n", "member"))).alias("held"))
        .withColumn("first", first.cast("int"))
        .where("first > 0")
        .select("node", "size", F.posexplode(F.slice("held", 1, F.col("first"))).alias("pos", "held"), F.size("held").alias("shared"))
        .select("node", "size", F.col("held.member").alias("member"), (F.col("shared") - F.col("pos")).alias("left"))
        .checkpoint()
    )
    a, b = leading.alias("a"), leading.alias("b")
    least, most = F.least("a.size", "b.size"), F.greatest("a.size", "b.size")
    # What either set still holds from the shared member on bounds what they can share.
    enough = F.least("a.left", "b.left") * (100 + percent) >= percent * (F.col("a.size") + F.col("b.size"))
    met = (
        a.join(b, "member")
        .where((F.col("a.node") < F.col("b.node")) & (100 * least >= percent * most))
        .groupBy(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
        .agg(F.max(enough).alias("enough"))
        .where("enough")
    )
    one, other = (sized.select(F.col("node").alias(c), F.col("runs").alias(f"runs_{c}")) for c in "ab")
    both = F.size(F.array_intersect("runs_a", "runs_b"))
    union = F.size("runs_a") + F.size("runs_b") - both
    return met.join(one, "a").join(other, "b").where(100 * both >= percent * union).select("a", "b")
