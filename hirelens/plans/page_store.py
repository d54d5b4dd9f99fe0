"""A store of captured pages in even files, divided by the day of their run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens import schemas
from hirelens.functions import times
from hirelens.operators import pages
from hirelens.plans.crawl import Crawl
from hirelens.session import new_work_dir

PAGE_KEY = ["run_id", "url", "attempt"]
STORED = T.StructType([T.StructField("run_date", T.DateType()), *schemas.CAPTURES.fields])


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """All pages of the store at ``path``; a filter on ``run_date`` reads only those days."""
    return spark.read.schema(STORED).parquet(path).select(*STORED.names)


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def add_pages(captures: DataFrame, runs: DataFrame, path: str) -> None:
    """Adds those ``captures`` to the store at ``path`` that it doesn't hold yet.

    Each day is a folder, and adding pages only writes new files to the days
    they belong to. Spark evens out the files: it splits large days and joins small
    pieces, towards ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` each.
    """
    spark = captures.sparkSession
    days = runs.select("run_id", times.utc_date(F.col("started_at")).alias("run_date"))
    fresh = captures
    if _exists(spark, path):
        # Only keys of the store are read, never its pages.
        fresh = captures.join(read_pages(spark, path).select(*PAGE_KEY), PAGE_KEY, "left_anti")
    # Repeated captures are few, so only they are compared; other pages move once, to their day.
    repeated = fresh.groupBy(*PAGE_KEY).count().where("count > 1").select(*PAGE_KEY)
    once = fresh.join(repeated, PAGE_KEY, "left_anti").unionByName(
        pages.distinct_captures(fresh.join(repeated, PAGE_KEY, "left_semi"))
    )
    dated = once.join(days, "run_id", "left").select(*STORED.names)
    dated.hint("rebalance", "run_date").write.mode("append").partitionBy("run_date").parquet(path)


def compact_page_store(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every captured page once, rewritten to a store divided by run day below ``out_dir`` and read back."""
    crawl, path = Crawl(spark, tables_dir), out_dir or new_work_dir(spark, "pages")
    add_pages(crawl.captures, crawl.runs, path)
    return read_pages(spark, path)
