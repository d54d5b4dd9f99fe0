"""Cleaning built postings: empty rows, reposts, sorting and report columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.operators.ranking import rank_large_scopes, rank_small_scopes

SCOPE = ["run_id", "keyword"]


def is_empty(df_cols=schemas.EMPTY_FIELDS) -> Column:
    """True when company, job_title, level and descriptions are all null ('' is a value)."""
    cond = F.lit(True)
    for c in df_cols:
        cond = cond & F.col(c).isNull()
    return cond


def drop_empty_postings(postings: DataFrame) -> DataFrame:
    """Removes rows whose company, job_title, level and descriptions are all null."""
    return postings.where(~is_empty())


def keep_order(tiebreak: list[str]) -> list[Column]:
    """Survivor order among reposts: rows with a job id first, then ``tiebreak`` ascending."""
    return [F.col("job_id").isNull().asc()] + [F.col(c).asc() for c in tiebreak]


def sort_order(tiebreak: list[str]) -> list[Column]:
    """Report order: company, job_title, level ascending, nulls last, then the keep order."""
    return [F.col(c).asc_nulls_last() for c in schemas.SORT_KEYS] + keep_order(tiebreak)


def drop_reposts(postings: DataFrame, scope=SCOPE, tiebreak=("idx",)) -> DataFrame:
    """Keeps the first row per scope and repost key; nulls equal nulls.

    For small scopes: one window per key group inside a task.
    """
    w = Window.partitionBy(*scope, *schemas.REPOST_KEY).orderBy(*keep_order(list(tiebreak)))
    return postings.withColumn("_keep", F.row_number().over(w)).where("_keep = 1").drop("_keep")


def drop_reposts_large(postings: DataFrame, scope: list[str], tiebreak: list[str]) -> DataFrame:
    """Keeps the first row per scope and repost key, for scopes of any size.

    The survivor is the minimum of a struct led by the keep order, so the
    grouping combines map-side and a repost key held by a large share of all
    rows never gathers in one task.
    """
    order = [F.col("job_id").isNull().alias("_no_id")] + [F.col(c) for c in tiebreak]
    rest = [c for c in postings.columns if c not in set(scope) | set(schemas.REPOST_KEY)]
    rest = [c for c in rest if c not in tiebreak]
    best = F.min(F.struct(*order, *[F.col(c) for c in rest]))
    kept = postings.groupBy(*scope, *schemas.REPOST_KEY).agg(best.alias("_best"))
    return kept.select(
        *scope,
        *schemas.REPOST_KEY,
        *[F.col("_best")[c].alias(c) for c in tiebreak],
        *[F.col("_best")[c].alias(c) for c in rest],
    ).select(*postings.columns)


def report_columns(postings: DataFrame, keys=("run_id", "keyword", "idx")) -> DataFrame:
    """Identity columns, then the report columns in report order, then rank if present."""
    extra = ["rank"] if "rank" in postings.columns else []
    return postings.select(*keys, *schemas.REPORT_COLUMNS, *extra)


def clean_postings(
    postings: DataFrame,
    remove_nulls: bool = True,
    remove_duplicates: bool = True,
    scope=SCOPE,
) -> DataFrame:
    """Drops empty rows and reposts per (run_id, keyword), ranks and projects the report.

    Both switches are independent. One shuffle on the scope serves the repost
    window and the rank window.
    """
    df = postings.repartition(*scope)
    if remove_nulls:
        df = drop_empty_postings(df)
    if remove_duplicates:
        df = drop_reposts(df, scope)
    ranked = rank_small_scopes(df, list(scope), sort_order(["idx"]))
    return report_columns(ranked)


def clean_postings_large(
    postings: DataFrame,
    scope: list[str],
    tiebreak: list[str],
    remove_nulls: bool = True,
    remove_duplicates: bool = True,
) -> DataFrame:
    """The same cleaning over scopes of any size: one day, or the whole crawl (``scope=[]``)."""
    df = drop_empty_postings(postings) if remove_nulls else postings
    if remove_duplicates:
        df = drop_reposts_large(df, scope, tiebreak)
    return rank_large_scopes(df, scope, sort_order(tiebreak))


def cleaning_flags(postings: DataFrame, scope=SCOPE) -> DataFrame:
    """Adds ``is_empty`` and ``is_repost`` (reposts counted among non-empty rows only)."""
    df = postings.repartition(*scope).withColumn("is_empty", is_empty())
    w = Window.partitionBy(*scope, "is_empty", *schemas.REPOST_KEY).orderBy(*keep_order(["idx"]))
    return df.withColumn(
        "is_repost", ~F.col("is_empty") & (F.row_number().over(w) > 1)
    )
