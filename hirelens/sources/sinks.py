"""Writing the crawl's outputs: JSON exports and small versioned tables.

Exports are JSON Lines partitioned by run date and keyword. A rerun replaces
only the partitions it writes (dynamic partition overwrite). Every exported
batch carries one marker row with a null ``idx``, so a batch without postings
still writes, and so clears, its partition; readers drop marker rows.

The versioned tables hold job state (a master table, a ledger of processed
runs). A version becomes visible only once a row naming it is appended to the
table's commit log, after all of its data is written, so a job stopped midway
leaves the last committed version in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from hirelens import schemas

EXPORT_KEYS = ["run_date", "keyword"]
EXPORT_COLUMNS = ["run_date", "keyword", "idx", "run_id", *schemas.REPORT_COLUMNS]
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("idx", T.LongType()),
        T.StructField("run_id", T.LongType()),
        *[schemas.POSTINGS[c] for c in schemas.REPORT_COLUMNS],
        T.StructField("run_date", T.DateType()),
        T.StructField("keyword", T.StringType()),
    ]
)


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as a Parquet table, replacing an earlier one, and read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_json(batches: DataFrame, path: str) -> None:
    """Writes postings as JSON per (run_date, keyword), replacing only those partitions.

    ``batches`` holds posting rows plus one marker row per batch (null ``idx``).
    Null fields are left out of the written records.
    """
    body = [c for c in EXPORT_COLUMNS if c not in EXPORT_KEYS]
    (
        batches.select(*body, *EXPORT_KEYS)
        .repartition(*EXPORT_KEYS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*EXPORT_KEYS)
        .json(path)
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Reads an export written by :func:`export_json`, without marker rows."""
    rows = spark.read.schema(EXPORT_SCHEMA).json(path)
    return rows.where(F.col("idx").isNotNull()).select(*EXPORT_COLUMNS)


def fingerprint(df: DataFrame) -> DataFrame:
    """Row count and an order-free checksum of all rows, as one row.

    The hash skips nulls, so each column also counts with whether it is null.
    """
    cells = [x for c in df.columns for x in (F.col(c), F.col(c).isNull())]
    digest = F.xxhash64(*cells).cast("decimal(38,0)")
    return df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(digest), F.lit(0)).alias("digest"))


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when both frames hold the same rows, by count and checksum."""
    fa = fingerprint(a).first()
    fb = fingerprint(b.select(*a.columns)).first()
    return fa["n"] == fb["n"] and fa["digest"] == fb["digest"]


class VersionedTables:
    """Named tables under one folder, replaced together by committing a new version.

    Each version is written to a folder of its own, never written twice; the
    commit log maps version numbers to folders.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _log(self) -> str:
        return f"{self.root}/_commits"

    def _committed(self):
        try:
            log = self.spark.read.schema("version long, folder string").parquet(self._log)
        except AnalysisException:
            return None
        return log.orderBy(F.col("version").desc()).first()

    def current(self) -> int:
        """The last committed version, 0 when nothing is committed yet."""
        top = self._committed()
        return 0 if top is None else int(top["version"])

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """Table ``name`` of the current version; empty before the first commit."""
        top = self._committed()
        if top is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{top['folder']}/{name}")

    def write(self, version: int, tables: dict[str, DataFrame]) -> None:
        """Writes the tables of a new version to a fresh folder, then commits it."""
        folder = f"v{version}-{uuid.uuid4().hex}"
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{self.root}/{folder}/{name}")
        self.spark.createDataFrame([(version, folder)], "version long, folder string").write.mode(
            "append"
        ).parquet(self._log)
