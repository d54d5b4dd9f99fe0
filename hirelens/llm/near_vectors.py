"""Finds near-equal vectors by sorting them along random hashes, several times over.

In each pass a vector's key is a string of bits, each telling on which side of
a random plane it lies. In key order near-equal vectors tend to be neighbours,
so each is compared with a fixed number of those that follow, and pairs whose
cosine is high enough are joined across passes. The number of passes follows
from how crowded the densest directions are, measured on a sample. Within the groups found, all
links are then counted in blocks, so a large group loses none.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.graph import components, kept, runs_of
from hirelens.session import ship_package

NEIGHBOURS = 256
SAMPLE = 1000
# Fewest bits of a key; crowded vectors get more.
BITS = 64
BLOCK = 2000


def passes_for(sample: np.ndarray, count: int, cosine: float, missed: float = 0.002) -> tuple[int, int]:
    """Passes after which a pair just at ``cosine`` stays unseen with probability ``missed`` at most.

    Two such vectors are neighbours in a pass if their keys share enough leading
    bits to leave at most NEIGHBOURS of ``count`` vectors between them. How many
    bits that takes is read from the angles within ``sample``, for its most
    crowded vector. Vectors that link with it do not count as a crowd. Returns
    the passes and the bits that a key needs.
    """
    alike = sample @ sample.T
    same_side = np.where(alike >= cosine, 0, 1 - np.arccos(np.clip(alike, -1, 1)) / np.pi)
    bits, sharing = 0, (alike < cosine).astype(float)
    while sharing.sum(axis=1).max() * count > NEIGHBOURS * len(sample):
        bits, sharing = bits + 1, sharing * same_side
    together = (1 - math.acos(cosine) / math.pi) ** (bits + 1)
    return max(4, math.ceil(math.log(missed) / math.log(1 - min(0.999, together)))), bits + 1


def needed_passes(vectors: DataFrame, cosine: float) -> tuple[int, int, int]:
    """Number of ``vectors``, and the passes and bits that the most crowded length among them needs."""
    count, sample = vectors.count(), {}
    for row in vectors.orderBy(F.xxhash64("node"), "node").select("length", "embedding").take(SAMPLE):
        sample.setdefault(row["length"], []).append(row["embedding"])
    drawn = sum(map(len, sample.values()))
    needs = [passes_for(_unit(pa.array(rows)), count * len(rows) // drawn, cosine) for rows in sample.values()]
    return count, max((n for n, _ in needs), default=4), max((b for _, b in needs), default=1)


def _unit(column) -> np.ndarray:
    """Rows of a list column of equal lengths, in double precision and scaled to length one."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _pairs(names: tuple[str, str], a, b) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names)


def spanning_links(alike: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that connect all that the matrix ``alike`` connects, one less than members in each group."""
    a, b, unseen = [], [], alike.sum(axis=1) > 1
    while unseen.any():
        todo = [int(np.argmax(unseen))]
        unseen[todo] = False
        while todo:
            at = todo.pop()
            found = np.flatnonzero(alike[at] & unseen).tolist()
            unseen[found] = False
            a += [at] * len(found)
            b += found
            todo += found
    return a, b


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Per vector, how many others are at least ``cosine`` alike, and the group they form.

    ``vectors`` has ``vec_id`` and ``embedding``. Equal vectors are compared once
    and counted each. A vector that is null, empty, all zero, or holds null or
    non-finite numbers links with nothing, and vectors of different lengths
    never link. Returns ``vec_id``, ``n_links`` and ``component_id``, the
    smallest ``vec_id`` of the group; rows with a null ``vec_id`` are left out.
    """
    ship_package()
    rows = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), "embedding")
    usable = F.expr(
        "coalesce(size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x)"
        " and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0), false)"
    )
    key = F.struct(F.xxhash64("embedding"), F.hash("embedding"), F.size("embedding"))
    rows = rows.select("vec_id", F.when(usable, key).alias("key"), "embedding")
    distinct = kept(
        rows.where("key is not null")
        .groupBy("key")
        .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding"))
        .withColumn("length", F.size("embedding"))
    )
    number, rounds, needed = needed_passes(distinct, cosine)
    bits = max(BITS, needed)

    def hashed(batches):
        planes = {}
        for table in runs_of(batches, ["length"]):
            for batch in table.combine_chunks().to_batches():
                d = batch.column("length")[0].as_py()
                if d not in planes:
                    planes[d] = np.random.default_rng(d).standard_normal((d, rounds * bits))
                side = _unit(batch.column("embedding")) @ planes[d] > 0
                keys = np.packbits(side.reshape(-1, rounds, bits), axis=2)
                flat = pa.Array.from_buffers(pa.binary(keys.shape[2]), len(batch) * rounds, [None, pa.py_buffer(keys)])
                ends = pa.array(np.arange(0, len(flat) + 1, rounds, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("node", "length", "embedding")), pa.ListArray.from_arrays(ends, flat.cast(pa.binary()))],
                    ["node", "length", "embedding", "keys"],
                )

    kind = distinct.schema["embedding"].dataType.simpleString()
    keyed = (
        distinct.select("node", "length", "embedding")
        .sortWithinPartitions("length")
        .mapInArrow(hashed, f"node long, length int, embedding {kind}, keys array<binary>")
        .select("node", "length", "embedding", F.posexplode("keys").alias("round", "at"))
    )
    order = ["length", "round", "at", "node"]

    def compare(batches):
        for table in runs_of(batches, ["length", "round"]):
            nodes, units = table["node"].to_numpy(), _unit(table["embedding"].combine_chunks())
            # Any two rows up to NEIGHBOURS apart lie in one of these windows.
            for at in range(0, max(1, len(nodes) - NEIGHBOURS), NEIGHBOURS):
                window = units[at : at + 2 * NEIGHBOURS]
                a, b = spanning_links(window @ window.T >= cosine)
                if a:
                    yield _pairs(("a", "b"), nodes[at:][a], nodes[at:][b])

    # Rows at the ends of a task miss neighbours, so tasks hold many windows.
    tasks = max(1, number * rounds // (64 * NEIGHBOURS))
    pairs = keyed.repartitionByRange(tasks, *order).sortWithinPartitions(*order).mapInArrow(compare, "a long, b long")
    groups = components(pairs)
    links = count_links(distinct.join(groups, "node"), cosine)
    classes = (
        distinct.select("key", "node", "copies")
        .join(groups, "node", "left")
        .join(links, "node", "left")
        .select(
            "key",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    return rows.select("vec_id", "key").join(classes, "key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


def count_links(members: DataFrame, cosine: float, most: int = BLOCK) -> DataFrame:
    """Links of each vector within its component, over pairs of parts of ``most`` vectors at the largest."""
    parts = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / most).alias("parts"))
    part = F.pmod(F.xxhash64("node"), "parts")
    ends = "transform(sequence(0L, parts - 1), i -> struct(least(i, part) as i, greatest(i, part) as j))"
    dealt = (
        members.join(parts, "component")
        .withColumn("part", part)
        .withColumn("pair", F.explode(F.expr(ends)))
        .select("component", "pair.i", "pair.j", "part", "node", "copies", "embedding")
    )
    keys = ["component", "i", "j"]

    def count(batches):
        for table in runs_of(batches, keys):
            nodes, copies, part = (table[c].to_numpy() for c in ("node", "copies", "part"))
            units = _unit(table["embedding"].combine_chunks())
            first, second = part == table["i"][0].as_py(), part == table["j"][0].as_py()
            alike = units[first] @ units[second].T >= cosine
            if table["i"][0] == table["j"][0]:
                np.fill_diagonal(alike, False)
                yield _pairs(("node", "links"), nodes, alike @ copies)
            else:
                yield _pairs(("node", "links"), nodes[first], alike @ copies[second])
                yield _pairs(("node", "links"), nodes[second], alike.T @ copies[first])

    counted = dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(count, "node long, links long")
    return counted.groupBy("node").agg(F.sum("links").alias("links"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups all embeddings with a cosine of 0.95 or more; the first of each group is kept."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return near_vectors(vectors).withColumn("kept", F.col("vec_id") == F.col("component_id"))
