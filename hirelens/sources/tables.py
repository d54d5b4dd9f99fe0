"""Reading the crawl's stored tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table (runs, searches, captures, export_files) read with its schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def scan_captures(spark: SparkSession, path: str) -> DataFrame:
    """Stored page fetches from a Parquet path, with the declared capture schema."""
    return spark.read.schema(schemas.CAPTURES).parquet(path)


def read_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "runs")


def read_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "searches")


def read_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "captures")


def read_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_files")
