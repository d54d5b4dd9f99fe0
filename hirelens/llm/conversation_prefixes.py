"""The tree of shared openings of conversations, for training on each opening once.

Whole conversations are collapsed first: identical ones become one sequence
with a weight and a list of the conversations that end there. Sequences that
open a longer one are no leaves. Each distinct sequence then gives its prefixes,
weighted, and one aggregation per prefix yields the tree. A prefix is known by a
128-bit digest chained over its turns, so no text leaves the first step.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.graph import kept
from hirelens.session import ship_package

# Ids joined in one piece of an end list.
PIECE = 10_000
# A parent with more than this share of all nodes as children is looked up by broadcast.
HEAVY = 1000


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """Per conversation, a digest for each prefix and the bytes of text from each depth on."""
    ship_package()

    def run(batches):
        for batch in batches:
            keys, rest = [], []
            for turns in batch.column("turns"):
                key, path, sizes = b"", [b""], [0]
                for turn in turns.values or ():
                    role, text = ((turn[f].as_py() or "").encode() for f in ("role", "text"))
                    key = hashlib.blake2b(key + len(role).to_bytes(8) + role + text, digest_size=16).digest()
                    path.append(key)
                    sizes.append(len(text))
                for i in range(len(sizes) - 2, -1, -1):
                    sizes[i] += sizes[i + 1]
                keys.append(path)
                rest.append(sizes)
            columns = [batch.column("conv_id"), pa.array(keys, pa.list_(pa.binary())), pa.array(rest, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "keys", "rest"])

    return (
        conversations.where("conv_id is not null")
        .select(F.col("conv_id").cast("long"), "turns")
        .mapInArrow(run, "conv_id long, keys array<binary>, rest array<long>")
    )


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each sequence's conversation ids, ascending and comma-joined.

    ``ends`` has ``key`` and ``conv_id``. Ids are sorted over all tasks and
    joined piece by piece first, so a sequence with very many conversations
    sends few rows to the task that hashes its pieces in order.
    """
    ship_package()
    sha_of = hashlib.sha256

    def join(batches):
        for batch in batches:
            keys, ids = batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()
            out, lo = [], 0
            for hi in range(1, len(ids) + 1):
                if hi == len(ids) or keys[hi] != keys[lo] or hi - lo == PIECE:
                    out.append((keys[lo], ids[lo], ",".join(map(str, ids[lo:hi]))))
                    lo = hi
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.binary(), pa.int64(), pa.string()))], ["key", "first", "piece"]
                )

    def digest(batches):
        key = sha = None
        for batch in batches:
            done = []
            for k, piece in zip(batch.column("key").to_pylist(), batch.column("piece").to_pylist()):
                if k == key:
                    sha.update(b",")
                else:
                    if sha is not None:
                        done.append((key, sha.hexdigest()))
                    key, sha = k, sha_of()
                sha.update(piece.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["key", "ends_sha256"])
        if sha is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([sha.hexdigest()])], ["key", "ends_sha256"])

    pieces = (
        ends.repartitionByRange("key", "conv_id")
        .sortWithinPartitions("key", "conv_id")
        .mapInArrow(join, "key binary, first long, piece string")
    )
    return (
        pieces.repartition("key")
        .sortWithinPartitions("key", "first")
        .select("key", "piece")
        .mapInArrow(digest, "key binary, ends_sha256 string")
    )


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct opening of the given conversations.

    ``conversations`` has ``conv_id`` and ``turns``, an array of structs with
    ``role`` and ``text`` in order; a null role or text counts as empty, null
    turns as none, and rows without ``conv_id`` are left out. Every row counts
    as a conversation, also when ids repeat. Other columns are ignored; no rows
    give an empty tree.

    A node is a distinct sequence of the first ``depth`` turns; depth 0 is the
    root. Its members are the conversations that start with it. Returns
    ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (the parent's;
    null at the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless
    nodes at or below it), ``saved_tokens`` (text bytes saved at or below it when
    each node is read once instead of once per member) and ``ends_sha256`` (digest
    of the members that end there).
    """
    paths = kept(conversation_paths(conversations).withColumn("key", F.element_at("keys", -1)))
    sequences = paths.groupBy("key").agg(
        F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("n"),
        F.any_value("keys").alias("keys"), F.any_value("rest").alias("rest"),
    )
    sequences = kept(sequences)
    openings = sequences.select(F.explode(F.slice("keys", 1, F.size("keys") - 1)).alias("key")).distinct()
    leaves = sequences.join(openings, "key", "left_anti").select("key", F.lit(1).alias("leaf"))

    steps = sequences.select("first", "n", "keys", F.posexplode("keys").alias("depth", "key"))
    nodes = kept(
        steps.groupBy("key").agg(
            F.min("first").alias("conv_id"), F.min("depth").alias("depth"), F.sum("n").alias("n_convs"),
            F.min(F.get("keys", F.col("depth") - 1)).alias("parent"),
        )
    )
    # A node belongs to the sequence of its smallest member, which owns its path from ``top`` down, if anything.
    tops = nodes.groupBy(F.col("conv_id").alias("first")).agg(F.min("depth").alias("top"))
    weighed = sequences.join(leaves, "key", "left").drop("key").join(tops, "first", "left")
    below = weighed.select("n", "top", "leaf", "rest", F.posexplode("keys").alias("depth", "key"))
    every, once = F.get("rest", F.col("depth")), F.when(F.col("top").isNotNull(), F.get("rest", F.greatest("depth", "top")))
    totals = below.groupBy("key").agg(
        F.count("leaf").alias("n_leaves"), F.sum(F.col("n") * every - F.coalesce(once, F.lit(0))).alias("saved_tokens")
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    ends = end_digests(paths.select("key", "conv_id"))
    full = kept(nodes.join(totals, "key").join(children, "key", "left").join(ends, "key", "left"))

    # At most HEAVY parents can have so many children; the others spread evenly.
    heavy = F.col("n_children") > full.count() / HEAVY
    parents = full.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), heavy.alias("heavy"))
    known = full.join(F.broadcast(parents.where("heavy").drop("heavy")), "parent", "left")
    rest = known.where("parent_conv_id is null and parent is not null").drop("parent_conv_id")
    found = known.where("parent_conv_id is not null or parent is null").unionByName(
        rest.join(parents.where("not heavy").drop("heavy"), "parent")
    )
    return found.select(
        "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
