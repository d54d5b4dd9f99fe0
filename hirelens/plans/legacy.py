"""Jobs over the archive of older per-keyword exports, alone and beside the new crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.functions import times
from hirelens.operators import cleaning
from hirelens.plans.crawl import Crawl
from hirelens.session import new_work_dir
from hirelens.sources import exports, tables

LEGACY_COLUMNS = ["path", "run_date", "keyword", "idx", *schemas.REPORT_COLUMNS]


def legacy_export_validation(
    spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Every archived export: readable or not, record count, date and keyword from its name.

    Files that are not valid JSON objects are copied to ``quarantine_dir``.
    """
    validated = exports.validate_exports(tables.read_export_files(spark, tables_dir))
    exports.quarantine_invalid(validated, quarantine_dir or new_work_dir(spark, "quarantine"))
    return validated.select("path", "status", "n_records", "run_date", "keyword")


def loaded_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived exports as posting rows; null, empty and unparsable files give none."""
    validated = exports.validate_exports(tables.read_export_files(spark, tables_dir))
    return exports.explode_records(validated).select(*LEGACY_COLUMNS)


def load_legacy_exports(
    spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """:func:`loaded_exports`, with unparsable files set aside in ``quarantine_dir``."""
    validated = exports.validate_exports(tables.read_export_files(spark, tables_dir))
    exports.quarantine_invalid(validated, quarantine_dir or new_work_dir(spark, "quarantine"))
    return loaded_exports(spark, tables_dir)


def salvage_broken_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete records of archived exports that are damaged or cut off, up to the first error in each."""
    validated = exports.validate_exports(tables.read_export_files(spark, tables_dir))
    return exports.explode_records(exports.salvage_records(validated)).select(*LEGACY_COLUMNS)


def _clean_files(loaded: DataFrame) -> DataFrame:
    scope = ["path"]
    df = loaded.repartition(*scope)
    df = cleaning.drop_reposts(cleaning.drop_empty_postings(df), scope)
    return cleaning.rank_small_scopes(df, scope, cleaning.sort_order(["idx"]))


def clean_legacy_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each archived file cleaned as one batch: empty rows and reposts dropped, ranked."""
    ranked = _clean_files(loaded_exports(spark, tables_dir))
    return ranked.select("path", "idx", *schemas.REPORT_COLUMNS, "rank")


def legacy_cleaning_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per readable archived file: records in, removed as empty, removed as reposts, kept."""
    validated = exports.validate_exports(tables.read_export_files(spark, tables_dir))
    loaded = exports.explode_records(validated)
    flagged = cleaning.cleaning_flags(loaded, ["path"])
    counts = flagged.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_input"),
        F.count_if("is_empty").alias("n_empty"),
        F.count_if("is_repost").alias("n_duplicates"),
    )
    zero = F.lit(0).cast("long")
    ok = validated.where(F.col("status") == "ok").select("path")
    return (
        ok.join(counts, "path", "left")
        .select(
            "path",
            *[F.coalesce(c, zero).alias(c) for c in ("n_input", "n_empty", "n_duplicates")],
        )
        .withColumn("n_output", F.col("n_input") - F.col("n_empty") - F.col("n_duplicates"))
    )


def legacy_postings_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archived run date and keyword: records, distinct ids, companies and files."""
    loaded = loaded_exports(spark, tables_dir)
    return loaded.groupBy("run_date", "keyword").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("job_id").alias("n_job_ids"),
        F.count_distinct("company").alias("n_companies"),
        F.count_distinct("path").alias("n_files"),
    )


HISTORY_COLUMNS = [
    "source", "origin", "keyword", "idx", "run_date", "run_id", *schemas.REPORT_COLUMNS
]


def merge_batches(*batches: DataFrame) -> DataFrame:
    """Bag union of posting batches by column name; a column missing on one side is null."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def merge_postings_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived and freshly built postings in one history table, nothing removed."""
    legacy = loaded_exports(spark, tables_dir).select(
        F.lit("legacy").alias("source"), F.col("path").alias("origin"), *LEGACY_COLUMNS[1:]
    )
    crawl = Crawl(spark, tables_dir)
    days = crawl.runs.select("run_id", times.utc_date(F.col("started_at")).alias("run_date"))
    built = crawl.postings.join(days, "run_id", "left").select(
        F.lit("crawl").alias("source"),
        F.col("run_id").cast("string").alias("origin"),
        "run_id",
        "run_date",
        *[c for c in schemas.POSTING_COLUMNS if c != "run_id"],
    )
    return merge_batches(legacy, built).select(*HISTORY_COLUMNS)


def company_presence_legacy_vs_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company: rows and first date in the archive and in the new crawl."""
    history = merge_postings_history(spark, tables_dir).where(F.col("company").isNotNull())
    legacy, crawl = F.col("source") == "legacy", F.col("source") == "crawl"
    return history.groupBy("company").agg(
        F.count_if(legacy).alias("n_legacy"),
        F.count_if(crawl).alias("n_crawl"),
        F.min(F.when(legacy, F.col("date_logged"))).alias("first_legacy"),
        F.min(F.when(crawl, F.col("date_logged"))).alias("first_crawl"),
    )
