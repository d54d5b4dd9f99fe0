"""Connected components of very large link tables, and tasks over bounded groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.session import shared_dir


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared folder, so lost executors cost nothing."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has columns ``a`` and ``b``; returns ``node`` and ``component``
    for every node that has a link to another. Each round points every node at
    its smallest neighbour, follows those pointers one step further, and
    contracts the links to the nodes pointed at. Links disappear once both
    ends meet, so the table shrinks quickly; minimums combine before the
    shuffle, and joins leave large keys for Spark to split.
    """
    links = kept(links.where("a <> b").select("a", "b").distinct())
    labels = None
    while True:
        both = links.union(links.select(F.col("b"), F.col("a")))
        nearest = both.groupBy("a").agg(F.min("b").alias("near"))
        point = nearest.select(F.col("a").alias("node"), F.least("a", "near").alias("to"))
        further = point.select(F.col("node").alias("to"), F.col("to").alias("next"))
        point = kept(
            point.join(further, "to").select("node", F.least("to", "next").alias("to"))
        )
        if labels is None:
            labels = point.select("node", F.col("to").alias("component"))
        else:
            moved = point.select(F.col("node").alias("component"), "to")
            labels = kept(
                labels.join(moved, "component", "left").select(
                    "node", F.coalesce("to", "component").alias("component")
                )
            )
        links = kept(
            links.join(point.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(point.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
        if links.isEmpty():
            return labels


def runs_of(batches: Iterator, keys: list[str]) -> Iterator:
    """Arrow tables of the rows that share ``keys``, from batches sorted by them."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changed = np.zeros(batch.num_rows, bool)
        for c in columns:
            changed[1:] |= c[1:] != c[:-1]
        if held and any(held[-1].column(k)[-1].as_py() != c[0] for k, c in zip(keys, columns)):
            yield pa.Table.from_batches(held)
            held = []
        cuts = [0, *np.flatnonzero(changed).tolist(), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            if lo:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(lo, hi - lo))
    if held:
        yield pa.Table.from_batches(held)
