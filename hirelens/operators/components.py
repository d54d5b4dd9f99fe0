"""Connected components of a membership graph, as repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.session import shared_dir


def connected_components(members: DataFrame) -> DataFrame:
    """Labels each node with the smallest node of its component.

    ``members`` has columns ``node`` and ``group``: a node belongs to a group,
    and nodes sharing a group are connected, transitively. Returns ``node`` and
    ``component``.

    Groups with a single node link nothing and are set aside first; their
    nodes, if in no other group, are components of their own. On the rest,
    each round gives every group the smallest label of its nodes and every
    node the smallest label of its groups, then lets each node take its
    label's label (pointer jumping), which shortens long chains quickly. The
    minimums combine map-side, so a group holding a large share of all nodes
    never gathers in one task. Rounds run until no label changes; each round's
    labels are checkpointed to the session's checkpoint folder, which keeps
    the plan small and survives lost executors.
    """
    shared_dir(members.sparkSession)
    # Several steps below read these, and computing them can be expensive, as with parsed pages.
    edges = members.select("node", "group").distinct().checkpoint()
    shared = edges.groupBy("group").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    linked = edges.join(shared.select("group"), "group", "left_semi").checkpoint()
    labels = linked.select("node").distinct().withColumn("label", F.col("node"))
    while True:
        group_label = (
            linked.join(labels, "node").groupBy("group").agg(F.min("label").alias("glabel"))
        )
        reached = linked.join(group_label, "group").groupBy("node").agg(
            F.min("glabel").alias("reached")
        )
        step = labels.join(reached, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "reached").alias("label")
        )
        parent = step.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = step.join(parent, "label", "left").select(
            "node", "old", F.least("label", F.coalesce("grand", "label")).alias("label")
        ).checkpoint()
        labels = jumped.select("node", "label")
        if jumped.where(F.col("label") != F.col("old")).limit(1).count() == 0:
            break
    everyone = edges.select("node").distinct()
    return everyone.join(labels, "node", "left").select(
        "node", F.coalesce("label", "node").alias("component")
    )
