"""Chooses how often each document enters a training mix, so that sources reach given weights.

Every source gets a target number of words. Its documents start out equally
likely to enter 0, 1 or 2 times (up to ``most`` in general), and these odds are
tilted exponentially by text size until the expected words meet the target: the
balancing that changes the odds least. The tilt solves a convex dual problem with
one unknown per source. Newton steps run for all sources at once over counts of
documents per source and size, since documents of one size share their rate. The
rates are then rounded to whole copies so that errors of neighbouring sizes
cancel out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.graph import kept
from hirelens.operators.ranking import rank_large_scopes
from hirelens.session import ship_package

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2
# Newton steps end when every source's expected words are this close to its target, as a share of it.
PRECISION = 1e-4
STEPS = 60
# Tilts are looked for between these bounds.
BOUND = 1e6
# Rates are rounded to multiples of 1 / UNIT, so that sums don't depend on their order.
UNIT = 1 << 20
# Up to this many sources are sent to every task; more are joined by shuffling.
FEW_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of words parted by ASCII white space; 0 for null."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(inner == "", 0).otherwise(F.size(F.split(inner, r"[\x20\x09-\x0D]+"))).cast("long")


def source_targets(sources: DataFrame, weights=WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """Adds ``place`` and ``target`` to sources given with ``source`` and ``source_size``.

    Sources in code-point order (null last) get the ``weights`` in turn and split
    ``share`` of all words by them. No target exceeds ``most`` times the source's
    words; what is cut off is split again among the others.
    """
    order = [F.col("source").isNull().asc(), F.col("source").asc()]
    ranked = rank_large_scopes(sources, [], order, "place")
    weight = F.get(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights)).cast("int"))
    weighed = kept(ranked.withColumn("weight", weight).withColumn("limit", most * F.col("source_size")))
    total, of = weighed.agg(F.sum("source_size"), F.sum("weight")).first()
    level, last = (share * total / of if total else 0.0), None
    while level != last:
        last, over = level, F.col("limit") < level * F.col("weight")
        used, of = weighed.agg(F.sum(F.when(over, F.col("limit"))), F.sum(F.when(~over, F.col("weight")))).first()
        level = (share * total - (used or 0)) / of if of else level
    target = F.least(F.col("limit").cast("double"), F.lit(level) * F.col("weight"))
    return weighed.select("source", "source_size", "place", target.alias("target"))


def balanced_tilts(sizes: DataFrame, sources: DataFrame, most: int = MOST) -> DataFrame:
    """Per source (``place``), the tilt that makes its expected words meet ``target``.

    ``sizes`` has ``place``, ``size`` and ``n``, the number of documents. A Newton step that
    would leave the known bounds of a tilt is replaced by halving them.
    """
    mean = F.greatest(F.col("source_size") / F.col("documents"), F.lit(1.0))
    tilts = kept(
        sources.join(sizes.groupBy("place").agg(F.sum("n").alias("documents")), "place").select(
            "place", "target", mean.alias("mean"), F.lit(0.0).alias("tilt"), F.lit(-BOUND).alias("low"), F.lit(BOUND).alias("high"),
            # With every copy taken, or no words at all, there is nothing to solve.
            (F.col("target") >= most * F.col("source_size")).alias("done"),
        )
    )
    total = lambda c: F.sum((F.col("n") * c).cast("decimal(30, 6)")).cast("double")
    x, odds = F.col("size") / F.col("mean"), rate(most) / most
    for _ in range(STEPS):
        if tilts.where("not done").isEmpty():
            break
        sums = sizes.join(tilts.where("not done"), "place").groupBy("place").agg(
            total(most * odds * F.col("size")).alias("words"), total(most * odds * (1 - odds) * F.col("size") * x).alias("slope")
        )
        gap = F.col("words") - F.col("target")
        newton = F.col("tilt") - F.try_divide(gap, F.col("slope"))
        tilts = kept(
            tilts.join(sums, "place", "left")
            .withColumn("low", F.when(gap < 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(gap > 0, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("done", F.col("done") | (F.abs(gap) <= PRECISION * F.col("target")))
            .withColumn("next", F.when(newton.between(F.col("low"), F.col("high")), newton).otherwise((F.col("low") + F.col("high")) / 2))
            .withColumn("tilt", F.when(F.col("done"), F.col("tilt")).otherwise(F.col("next")))
            .select(tilts.columns)
        )
    return tilts


def rate(most: int) -> Column:
    """Expected copies of a document of ``size`` under its source's ``tilt``."""
    return most / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("mean")))


def whole_copies(most: int):
    """Function that turns the rates of one source into copies per size.

    Each size gets the whole part of what it and all smaller sizes should have
    by now. Single copies then move as long as that brings the words nearer to
    the target. A source has few distinct sizes: k of them take k * k / 2 words.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("size")
        n, size, due = (pdf[c].to_numpy() for c in ("n", "size", "rate"))
        copies = np.diff(np.cumsum(n * due) // UNIT, prepend=0)
        gap = pdf["target"].iloc[0] - float((copies * size).sum())
        while True:
            more = np.where((copies < most * n) & (size > 0), np.abs(gap - size), np.inf)
            fewer = np.where((copies > 0) & (size > 0), np.abs(gap + size), np.inf)
            step, nearest = (1, more) if more.min() <= fewer.min() else (-1, fewer)
            i = int(nearest.argmin())
            if nearest[i] >= abs(gap):
                break
            copies[i] += step
            gap -= step * size[i]
        return pdf[["place", "size"]].assign(every=copies // n, extra=copies % n)

    return run


def mix_sources(documents: DataFrame, weights=WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """How many copies of each document a mix takes so that every source nears its target.

    Targets follow :func:`source_targets`. Where a source must shrink, its long
    texts lose copies first; where it must grow, they gain first. Null and empty
    texts have no words; null sources form one source; rows with equal ``doc_id``
    are dealt with one by one; an empty table gives no rows; other columns are
    ignored. The same table always gives the same copies.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``copies`` (0 to ``most``) and ``taken`` (words times copies).
    """
    ship_package()
    sized = kept(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    by_size = kept(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")))
    totals = by_size.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    sources = kept(source_targets(totals, weights, share, most))
    named = F.broadcast(sources) if sources.count() <= FEW_SOURCES else sources
    placed = lambda df: df.withColumnRenamed("source", "name").join(named, F.expr("name <=> source")).drop("name")
    sizes = kept(placed(by_size))

    tilts = balanced_tilts(sizes.select("place", "size", "n"), sources, most)
    full = F.col("target") >= most * F.col("source_size")
    rates = sizes.join(tilts.select("place", "mean", "tilt"), "place").select(
        "place", "size", "n", "target", F.round(F.when(full, most).otherwise(rate(most)) * UNIT).cast("long").alias("rate")
    )
    plan = kept(rates.groupBy("place").applyInPandas(whole_copies(most), "place long, size long, every long, extra long"))
    # Which documents of one size get the copies left over follows from their ids alone.
    drawn = placed(sized).withColumn("draw", F.xxhash64("doc_id"))
    ranked = rank_large_scopes(drawn, ["place", "size"], [F.col("draw"), F.col("doc_id")])
    copies = F.col("every") + (F.col("rank") <= F.col("extra")).cast("long")
    return ranked.join(plan, ["place", "size"]).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of every document in a mix of one and a half times all words, with sources weighed 5, 2 and 1 in turn."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
