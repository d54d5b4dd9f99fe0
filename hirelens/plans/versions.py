"""A dated history of every posting's content, kept as a stored table that runs extend.

The store is divided by a hash of the job id. ``sightings`` gains one narrow row per job
and run, ``contents`` one row per job and content, and ``history`` holds the versions
that follow from both. A run can arrive late or twice: it adds its
sightings, then the history of the parts it touched is derived afresh. So late
runs split or join versions, repeated ones change nothing, and a job stopped
halfway is mended by running it again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.operators.ranking import previous_in_order, rank_large_scopes
from hirelens.plans.crawl import Crawl
from hirelens.plans.similarity import content_key
from hirelens.session import new_work_dir, shared_dir

FIELDS = ["company", "job_title", "level", "job_type", "industry1", "industry2", "descriptions"]
TEXTS = ", ".join(f"{f} string" for f in FIELDS)
SIGHTINGS = "job_id string, started_at timestamp, run_id long, content string, part int"
CONTENTS = f"job_id string, content string, {TEXTS}, part int"
HISTORY = f"job_id string, version_no long, valid_from timestamp, valid_to timestamp, n_runs long, {TEXTS}, part int"


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def versions_of(sightings: DataFrame) -> DataFrame:
    """Versions from sightings: each lasts as long as a job's runs show equal content.

    A job may be in every run, so its sightings are numbered and compared with
    the one before across tasks; only the first of each version goes on.
    """
    order = ["started_at", "run_id"]
    placed = rank_large_scopes(sightings, ["job_id"], [F.col(c) for c in order], "place")
    compared = previous_in_order(placed, ["job_id"], order, ["content"])
    sizes = sightings.groupBy("job_id").agg(F.count(F.lit(1)).alias("n"))
    starts = compared.where(~F.col("content").eqNullSafe(F.col("prev_content"))).join(sizes, "job_id")
    by_time = Window.partitionBy("job_id").orderBy("place")
    ends_at = F.coalesce(F.lead("place").over(by_time), F.col("n") + 1)
    return starts.select(
        "job_id",
        "content",
        "part",
        F.row_number().over(by_time).cast("long").alias("version_no"),
        F.col("started_at").alias("valid_from"),
        F.lead("started_at").over(by_time).alias("valid_to"),
        (ends_at - F.col("place")).alias("n_runs"),
    )


class VersionHistory:
    """The stored history below ``root``, divided into ``parts`` by job id.

    ``parts`` is fixed when a store is made: as many as keep one part's
    sightings a comfortable size for a few tasks.
    """

    def __init__(self, spark: SparkSession, root: str, parts: int = 32):
        self.spark, self.root, self.parts = spark, root.rstrip("/"), parts
        shared_dir(spark)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")

    def merge(self, postings: DataFrame) -> None:
        """Adds the postings of one or more runs, which carry their run's ``started_at``.

        Rows without a job id or start are left out. Of a job's rows in one run
        the first by keyword and place counts.
        """
        part = F.pmod(F.xxhash64("job_id"), F.lit(self.parts)).cast("int").alias("part")
        first = F.min(F.struct("keyword", "idx", "started_at", content_key(FIELDS).alias("content"), *FIELDS))
        seen = (
            postings.where("job_id is not null and started_at is not null")
            .groupBy("job_id", "run_id")
            .agg(first.alias("f"))
            .select("job_id", "run_id", "f.*", part)
            .checkpoint()
        )
        touched = [r["part"] for r in seen.select("part").distinct().collect()]
        if not touched:
            return
        add = lambda df, name: df.repartition("part").write.mode("append").partitionBy("part").parquet(f"{self.root}/{name}")
        add(seen.select(_names(SIGHTINGS)).distinct(), "sightings")
        add(seen.select(_names(CONTENTS)).dropDuplicates(["job_id", "content"]), "contents")

        here = F.col("part").isin(touched)
        sightings = self._read("sightings", SIGHTINGS).where(here).dropDuplicates(["job_id", "run_id"])
        contents = self._read("contents", CONTENTS).where(here).dropDuplicates(["job_id", "content"]).drop("part")
        (
            versions_of(sightings)
            .join(contents, ["job_id", "content"])
            .select(_names(HISTORY))
            .repartition("part")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("part")
            .parquet(f"{self.root}/history")
        )

    def history(self) -> DataFrame:
        """The current versions of every job."""
        return self._read("history", HISTORY).drop("part")


def posting_version_history(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, n_batches: int = 2
) -> DataFrame:
    """What every posting said at any time, and in how many runs.

    Postings are merged into the stored history in ``n_batches`` groups of runs,
    chosen by a hash of the run id, so groups arrive out of order.
    """
    root = store_dir or new_work_dir(spark, "version_history")
    crawl = Crawl(spark, tables_dir)
    staged = f"{new_work_dir(spark, 'staged')}/{uuid.uuid4().hex}"
    built = crawl.postings.where("job_id is not null").join(crawl.runs.select("run_id", "started_at"), "run_id")
    built.select("run_id", "started_at", "keyword", "idx", "job_id", *FIELDS).write.parquet(staged)
    store = VersionHistory(spark, root)
    for batch in range(n_batches):
        store.merge(spark.read.parquet(staged).where(F.pmod(F.xxhash64("run_id"), F.lit(n_batches)) == batch))
    return store.history()
