"""Grouping postings that are the same job: reposts with equal content and
near-duplicate descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.functions import shingles
from hirelens.operators import cleaning
from hirelens.operators.components import connected_components
from hirelens.operators.similar import similar_pairs
from hirelens.plans.crawl import Crawl
from hirelens.session import shared_dir


def content_key(cols=schemas.REPOST_KEY) -> Column:
    """SHA-256 of the exact repost-key fields; a null field and '' give different keys."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def cluster_reposts(built: DataFrame) -> DataFrame:
    """Clusters of job ids linked, transitively, by rows with equal repost-key content.

    Each cluster is named by its smallest job id in code-point order.
    """
    rows = cleaning.drop_empty_postings(built.where(F.col("job_id").isNotNull()))
    members = rows.select(F.col("job_id").alias("node"), content_key().alias("group"))
    labels = connected_components(members)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("job_id"),
        F.col("component").alias("cluster_id"),
        F.col("cluster_size").cast("long"),
    )


def repost_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job id, its cluster of reposts and edits and the cluster's size."""
    return cluster_reposts(Crawl(spark, tables_dir).postings)


def near_duplicates(built: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """Groups of distinct descriptions whose word-shingle sets nearly match.

    Two descriptions link when they share at least ``percent`` of the distinct
    runs of ``shingle_words`` words that either holds, counted exactly; case and
    punctuation do not matter. Linked descriptions form groups, transitively;
    groups with one distinct description (exact copies only) are left out.

    Returns one row per (job_id, company, description) in a group, with the
    group id (its smallest job id), the number of distinct descriptions in the
    group and the similarity to the group's first description.
    """
    shared_dir(built.sparkSession)
    rows = (
        built.where(F.col("descriptions").isNotNull())
        .select("job_id", "company", "descriptions", F.sha2("descriptions", 256).alias("doc"))
        .distinct()
        .checkpoint()
    )
    runs = shingles.word_runs(shingles.plain_words(F.first("descriptions")), shingle_words)
    docs = rows.groupBy("doc").agg(runs.alias("runs"))
    # Descriptions that differ only in case and punctuation have equal sets, of which one is compared.
    docs = docs.withColumn("set", F.sha2(F.to_json(F.array_sort("runs")), 256)).where("size(runs) > 0").checkpoint()
    sets = docs.groupBy(F.col("set").alias("node")).agg(F.any_value("runs").alias("runs"))
    pairs = similar_pairs(sets, percent).select(F.concat("a", "b").alias("group"), F.explode(F.array("a", "b")).alias("node"))
    alone = docs.select(F.col("set").alias("group"), F.col("set").alias("node"))
    labels = connected_components(pairs.unionByName(alone)).select(F.col("node").alias("set"), "component")
    linked = docs.join(labels, "set")
    groups = linked.groupBy("component").agg(
        F.min(F.struct("doc", "runs"))["runs"].alias("first"), F.count(F.lit(1)).alias("n_variants")
    ).where("n_variants > 1")
    scored = linked.join(groups, "component").select(
        "doc", "component", "n_variants", shingles.jaccard(F.col("runs"), F.col("first")).alias("similarity")
    )
    found = rows.drop("descriptions").join(scored, "doc").checkpoint()
    names = found.groupBy("component").agg(F.min("job_id").alias("group_id"))
    return found.join(names, "component").select(
        "group_id",
        "job_id",
        "company",
        F.col("doc").alias("description_sha256"),
        F.col("n_variants").cast("long"),
        "similarity",
    )


def near_duplicate_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings whose descriptions nearly match others, grouped, with their similarity."""
    return near_duplicates(Crawl(spark, tables_dir).postings)
