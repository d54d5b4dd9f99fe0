"""Every job ever collected: mailed report sheets, archived exports and the crawl together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.functions.names import employer_key
from hirelens.operators import cleaning
from hirelens.plans.legacy import merge_batches, merge_postings_history
from hirelens.session import new_work_dir, shared_dir
from hirelens.sources import tables

ORIGIN = ["source", "origin", "keyword", "idx"]


def sheet_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the mailed report sheets as postings, with their sheet as origin."""
    return tables.read_table(spark, tables_dir, "report_sheets").select(
        F.lit("sheet").alias("source"), F.col("sheet").alias("origin"), F.lit(None).cast("string").alias("keyword"),
        F.col("row_id").alias("idx"), *schemas.REPORT_COLUMNS,
    )


def merge_jobs(rows: DataFrame) -> DataFrame:
    """One row per job among posting rows with an origin; equal content makes one job.

    The kept row is the first with a job id, then the earliest logged, then the
    first by source, origin, keyword and place. It travels with the count and the dates in
    one aggregate that combines before the shuffle, so a job with very many
    rows never gathers in one task.
    """
    order = [F.col("job_id").isNull().alias("_no_id"), F.col("date_logged").isNull().alias("_no_date"), "date_logged", *ORIGIN]
    rest = [c for c in schemas.REPORT_COLUMNS if c not in schemas.REPOST_KEY and c != "date_logged"]
    merged = cleaning.drop_empty_postings(rows).groupBy(*schemas.REPOST_KEY).agg(
        F.min(F.struct(*order, *rest)).alias("kept"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("date_logged").alias("first_logged"),
        F.max("date_logged").alias("last_logged"),
    )
    from_key = lambda c: F.col(c if c in schemas.REPOST_KEY else f"kept.{c}").alias(c)
    return merged.select(*map(from_key, ORIGIN + schemas.REPORT_COLUMNS), "n_rows", "first_logged", "last_logged")


def merge_job_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All jobs of the report sheets, the archived exports and the crawl, each once.

    Writes the list as a Parquet table to ``out_dir``, replacing an earlier one, and returns what it holds.
    """
    out = out_dir or new_work_dir(spark, "job_archive")
    merged = merge_jobs(merge_batches(merge_postings_history(spark, tables_dir), sheet_postings(spark, tables_dir)))
    merged.write.mode("overwrite").parquet(out)
    return spark.read.schema(merged.schema).parquet(out)


def count_employers(rows: DataFrame) -> DataFrame:
    """Per employer: its usual spelling, all its spellings, its rows and distinct job ids.

    ``rows`` has ``company`` (not null) and ``job_id``. Only distinct spellings are normalised.
    """
    shared_dir(rows.sparkSession)
    counted = rows.groupBy("company", "job_id").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    spellings = counted.groupBy("company").agg(F.sum("n").alias("n")).withColumn("key", employer_key(F.col("company"))).checkpoint()
    employers = spellings.groupBy("key").agg(
        F.min(F.struct(-F.col("n"), "company"))["company"].alias("employer"),
        F.count(F.lit(1)).alias("n_spellings"),
        F.array_sort(F.collect_list("company")).alias("spellings"),
        F.sum("n").alias("n_rows"),
    )
    ids = (
        counted.where("job_id is not null")
        .join(spellings.select("company", "key"), "company")
        .select("key", "job_id")
        .distinct()
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n_job_ids"))
    )
    return employers.join(ids, "key", "left").select(
        "employer", "n_spellings", "spellings", "n_rows", F.coalesce("n_job_ids", F.lit(0)).cast("long").alias("n_job_ids")
    )


def company_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employers over all sources, with company spellings that differ only in form counted as one."""
    rows = merge_batches(merge_postings_history(spark, tables_dir), sheet_postings(spark, tables_dir))
    return count_employers(rows.where("company is not null").select("company", "job_id"))
