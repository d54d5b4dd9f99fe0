"""Cuts a table into shards of nearly equal size, keeping equal texts together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.llm.graph import kept

TRIES = 32
_GROUP = ["hash", "text_crc32", "size"]


def smallest_capacity(ends: DataFrame, total: int, largest: int, shards: int) -> list[int]:
    """Cuts of the smallest capacity with which ``shards`` runs of whole groups hold everything.

    ``ends`` has one running total (``end``) per group, in order. Each round
    tries evenly spaced capacities at once: shard by shard, one aggregation
    finds for every capacity the last group that still fits.
    """
    low, high = max(-(-total // shards), largest) - 1, total
    best = None
    # A greedy cut wastes less than one group per shard, which bounds the search from above.
    high = min(high, -(-total // shards) + largest)
    while best is None or high - low > 1:
        step = max(1, -(-(high - low) // TRIES))
        sizes = [c for c in range(low + step, high, step)] + [high]
        cuts = {c: [0] for c in sizes}
        for _ in range(shards):
            reach = {c: at[-1] + c for c, at in cuts.items()}
            near = ends.where(F.col("end").between(min(total, *reach.values()) - largest, max(reach.values())))
            found = near.agg(*[F.max(F.when(F.col("end") <= r, F.col("end"))) for r in reach.values()]).first()
            for c, end in zip(sizes, found):
                cuts[c].append(max(end or 0, cuts[c][-1]))
            if min(at[-1] for at in cuts.values()) == total:
                break
        fits = [c for c in sizes if cuts[c][-1] == total]
        if not fits:
            low, high = high, min(total, 2 * high)
            continue
        high, best = fits[0], cuts[fits[0]][1:]
        low = max([low, *(c for c in sizes if c < high)])
    return best


def shard_by_size(documents: DataFrame, shards: int) -> DataFrame:
    """Each document's shard and its place within it, with shards near-equal in bytes.

    A document's size is the UTF-8 length of its text plus one; a null text
    counts as empty. Documents with equal texts form a group that stays whole.
    A group larger than a fair share of what is left has one of the last shards
    to itself. The others are ordered by text hash and cut where the smallest
    possible largest shard allows. An empty table gives no rows. Returns
    ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (0, 1, ...
    within the shard).
    """
    text = F.coalesce("text", F.lit(""))
    sized = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("hash"),
    )
    # Position in the order: the partition above, the row within it below.
    placed = kept(
        kept(sized)
        .repartitionByRange(*_GROUP, "doc_id")
        .sortWithinPartitions(*_GROUP, "doc_id")
        .withColumn("at", F.monotonically_increasing_id())
    ).withColumn("part", F.shiftright("at", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes"))
    offsets = parts.select(
        "part",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
    )
    within = Window.partitionBy("part").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = kept(
        placed.withColumn("end", F.sum("size").over(within))
        .join(offsets, "part")
        .select(
            "doc_id", *_GROUP,
            (F.col("end") + F.col("bytes_before")).alias("end"),
            (F.col("at").bitwiseAND((1 << 33) - 1) + F.col("rows_before")).alias("rank"),
        )
    )
    groups = kept(
        running.groupBy(*_GROUP).agg(F.max("end").alias("end"), F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    )
    left = groups.agg(F.sum("bytes")).first()[0] or 0
    largest, alone = groups.orderBy(F.desc("bytes"), "end").select("end", "bytes", "n").take(shards), []
    while largest and len(alone) < shards - 1 and largest[0]["bytes"] * (shards - len(alone)) > left:
        alone.append(largest.pop(0))
        left -= alone[-1]["bytes"]

    def closed_up(column: str, size: str):
        """``column``, a running total, without the groups that stand alone."""
        return sum((F.when(F.col("end") > g["end"], -g[size]).otherwise(0) for g in alone), F.col(column))

    own = F.lit(None).cast("int")
    for i, g in enumerate(alone, shards - len(alone)):
        own = F.when(F.col("end").between(g["end"] - g["bytes"] + 1, g["end"]), i).otherwise(own)
    ends = groups.where(own.isNull()).select(closed_up("end", "bytes").alias("end"))
    cuts = smallest_capacity(kept(ends), left, largest[0]["bytes"], shards - len(alone)) if left else []
    shard = sum((F.when(closed_up("end", "bytes") > c, 1).otherwise(0) for c in cuts[:-1]), F.lit(0))
    sharded = running.withColumn("shard", F.coalesce(own, shard).cast("int")).withColumn("rank", closed_up("rank", "n"))
    first = sharded.groupBy("shard").agg(F.min("rank").alias("first"))
    return sharded.join(first, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rank") - F.col("first")).alias("slot")
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals all documents into 16 shards of nearly equal bytes."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return shard_by_size(documents, 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
