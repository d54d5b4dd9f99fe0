"""Rebuilding postings under other settings, and what that would change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.functions import fields, markup
from hirelens.operators import postings
from hirelens.plans.crawl import Crawl, Settings

# For a board that has begun to redesign its pages: one try more, pages that are gone
# count as walls, both layouts are read, and mentions of SQL are collected too.
WIDER = Settings(
    max_attempts=4,
    wall_titles=(*fields.WALL_TITLES, "Page not found | JobBoard"),
    criteria_class=(markup.CRITERIA_CLASS, f"{markup.CRITERIA_CLASS} is-compact"),
    description_class=(markup.DESCRIPTION_CLASS, markup.DESCRIPTION_CLASS.replace(" relative", "")),
    terms=fields.MENTION_TERMS | {"sql": "SQL"},
)
# A posting keeps its place in both builds by these.
SAME_POSTING = ["run_id", "keyword", "link"]


def build_with(crawl: Crawl) -> DataFrame:
    """Posting records with one field for each mention term of the crawl's settings."""
    own = sorted(set(crawl.settings.terms) - set(fields.MENTION_TERMS))
    built = postings.assemble_postings(crawl.links, crawl.detail_pages, crawl.settings.terms)
    return built.select(*schemas.POSTING_COLUMNS[:-1], *own, "link")


def rebuild_with_settings(spark: SparkSession, tables_dir: str, settings: Settings = WIDER) -> DataFrame:
    """Postings as built under the caller's settings; ``Settings()`` gives those of the usual build."""
    return build_with(Crawl(spark, tables_dir, settings))


def differences(present: DataFrame, proposed: DataFrame) -> DataFrame:
    """One row per posting that only one build has, and per field that differs between them."""
    compared = [c for c in schemas.POSTING_COLUMNS if c not in {*SAME_POSTING, "idx"}]
    values = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in compared])
    one, other = (df.select(*SAME_POSTING, values.alias(name)) for df, name in ((present, "old"), (proposed, "new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    nothing = F.lit(None).cast("string")
    pairs = F.zip_with("old", "new", lambda a, b: F.struct(a["field"].alias("field"), a["value"].alias("old_value"), b["value"].alias("new_value")))
    whole = F.array(F.struct(F.lit("").alias("field"), nothing.alias("old_value"), nothing.alias("new_value")))
    unlike = F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    return (
        one.join(other, SAME_POSTING, "full")
        .select(*SAME_POSTING, change.alias("change"), F.inline(F.when(both, unlike).otherwise(whole)))
        .select(*SAME_POSTING, "field", "change", "old_value", "new_value")
    )


def compare_settings(spark: SparkSession, tables_dir: str, settings: Settings = WIDER) -> DataFrame:
    """What the given settings would change in the postings, field by field."""
    return differences(Crawl(spark, tables_dir).postings, rebuild_with_settings(spark, tables_dir, settings))
