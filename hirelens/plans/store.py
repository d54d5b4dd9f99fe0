"""Jobs that write and maintain stored outputs: the scheduled export, the posting
master and the resumable postings build.

Each job works below a folder it is given, or a fresh one below the session's
shared checkpoint folder, and returns what it stored, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from hirelens import schemas
from hirelens.functions import times
from hirelens.operators import postings as P
from hirelens.operators.ranking import rank_large_scopes
from hirelens.plans import stages
from hirelens.plans.crawl import Crawl
from hirelens.session import new_work_dir
from hirelens.sources import sinks


class StopRequested(RuntimeError):
    """Raised by a job asked to stop after a given number of steps."""


def _stage(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` to a new folder at ``path`` and reads it back, cutting the lineage there."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _replace_dates(df: DataFrame, path: str) -> None:
    """Writes ``df`` partitioned by run_date, replacing only the dates it holds.

    Rows of one date go to one task first, so each date gets one file.
    """
    (
        df.repartition("run_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .parquet(path)
    )


# -- scheduled run ---------------------------------------------------------------
def export_winners(crawl: Crawl) -> DataFrame:
    """Per (run_date, keyword), the run whose batch the export holds.

    Among runs of that UTC start date that fetched the keyword's search URL
    (any attempt, walls included), the latest start wins, then the larger run
    id, as a same-day rerun replaces the earlier export.
    """
    fetched = (
        crawl.captures.where(F.col("kind") == "search")
        .select("run_id", F.col("url").alias("search_url"))
        .distinct()
    )
    runs = crawl.runs.select(
        "run_id", "started_at", times.utc_date(F.col("started_at")).alias("run_date")
    )
    candidates = (
        crawl.keyed_searches.join(fetched, ["run_id", "search_url"], "left_semi")
        .join(runs, "run_id", "inner")
    )
    w = Window.partitionBy("run_date", "keyword").orderBy(
        F.col("started_at").desc(), F.col("run_id").desc()
    )
    return (
        candidates.withColumn("_n", F.row_number().over(w))
        .where("_n = 1")
        .select("run_date", "keyword", "run_id")
    )


def export_batches(built: DataFrame, winners: DataFrame) -> DataFrame:
    """Posting rows of each winning batch plus one marker row (null idx) per batch."""
    rows = built.join(winners, ["run_id", "keyword"], "inner").select(*sinks.EXPORT_COLUMNS)
    markers = winners.select(
        "run_date",
        "keyword",
        F.lit(None).cast("long").alias("idx"),
        "run_id",
        *[F.lit(None).cast("string").alias(c) for c in schemas.REPORT_COLUMNS],
    )
    return rows.unionByName(markers)


def scheduled_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The scheduled job: build every run's postings and export them per run date and keyword.

    Writes ``export/`` (uncleaned postings as JSON, one partition per run date
    and keyword), ``summary/`` (postings per run) and ``issues/`` (extraction
    problems). The parsed postings are staged once and feed all three. The
    export is read back and checked against what was written; the read-back
    export is returned.
    """
    out = (out_dir or new_work_dir(spark, "scheduled_run")).rstrip("/")
    staged = f"{out}/staged/{uuid.uuid4().hex}"
    crawl = Crawl(spark, tables_dir)
    assembled = _stage(crawl.assembled, f"{staged}/assembled")
    built = P.posting_columns(assembled)
    winners = _stage(export_winners(crawl), f"{staged}/winners")

    sinks.export_json(export_batches(built, winners), f"{out}/export")
    run_dates = crawl.runs.select(
        "run_id", times.utc_date(F.col("started_at")).alias("run_date")
    )
    summary = stages.summarise_runs(crawl.runs, built).join(run_dates, "run_id", "left")
    _replace_dates(summary, f"{out}/summary")
    issues = P.extraction_issues(assembled).join(run_dates, "run_id", "left")
    # A row without an issue for every date makes sure that a date's old issues go.
    dates = run_dates.select("run_date").distinct()
    _replace_dates(issues.unionByName(dates, allowMissingColumns=True), f"{out}/issues")

    written = export_batches(built, winners).where(F.col("idx").isNotNull())
    exported = sinks.read_export(spark, f"{out}/export")
    current = exported.join(winners, ["run_date", "keyword", "run_id"], "left_semi")
    if not sinks.same_rows(written.select(*sinks.EXPORT_COLUMNS), current):
        raise RuntimeError(f"export under {out} does not read back as written")
    return exported


def read_issues(spark: SparkSession, out_dir: str) -> DataFrame:
    """Extraction issues that the scheduled job stored, by run date."""
    return spark.read.parquet(f"{out_dir}/issues").where(F.col("issue").isNotNull())


# -- posting master ------------------------------------------------------------
MASTER_FIELDS = [
    "company",
    "job_title",
    "level",
    "job_type",
    "industry1",
    "industry2",
    "descriptions",
    "degree",
    "experience",
    "link",
]
MASTER_COLUMNS = ["job_id", "first_seen", "last_seen", "n_runs", *MASTER_FIELDS]
_LATEST = T.StructType(
    [
        T.StructField("neg_started", T.LongType()),
        T.StructField("neg_run_id", T.LongType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("idx", T.LongType()),
    ]
)
MASTER_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField("first_seen", T.DateType()),
        T.StructField("last_seen", T.DateType()),
        T.StructField("n_runs", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in MASTER_FIELDS],
        T.StructField("_latest", _LATEST),
    ]
)
LEDGER_SCHEMA = T.StructType([T.StructField("run_id", T.LongType())])


def latest_key(started_at: F.Column, run_id: F.Column) -> F.Column:
    """Ascending key of a sighting: latest start, then larger run id, keyword, idx."""
    return F.struct(
        (-F.unix_micros(started_at)).alias("neg_started"),
        (-run_id).alias("neg_run_id"),
        F.col("keyword").alias("keyword"),
        F.col("idx").alias("idx"),
    )


def summarise_sightings(sightings: DataFrame) -> DataFrame:
    """One master row per job id from posting rows carrying their run's ``started_at``.

    All aggregates combine map-side, so a job id seen in a large share of all
    rows never gathers in one task.
    """
    best = F.min(
        F.struct(
            latest_key(F.col("started_at"), F.col("run_id")).alias("k"),
            F.struct(*[F.col(c) for c in MASTER_FIELDS]).alias("v"),
        )
    )
    per_job = sightings.groupBy("job_id").agg(
        F.min("date_logged").alias("first_seen"),
        F.max("date_logged").alias("last_seen"),
        F.count_distinct("run_id").alias("n_runs"),
        best.alias("_best"),
    )
    return per_job.select(
        "job_id",
        "first_seen",
        "last_seen",
        F.col("n_runs").cast("long").alias("n_runs"),
        *[F.col("_best.v")[c].alias(c) for c in MASTER_FIELDS],
        F.col("_best.k").alias("_latest"),
    )


def combine_masters(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merges two master tables of disjoint run sets on job_id (insert or update)."""
    o, n = old.alias("o"), new.alias("n")
    joined = o.join(n, F.col("o.job_id") == F.col("n.job_id"), "full")
    take_new = F.col("o.job_id").isNull() | (
        F.col("n.job_id").isNotNull() & (F.col("n._latest") < F.col("o._latest"))
    )

    def pick(c: str) -> F.Column:
        return F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c)

    return joined.select(
        F.coalesce("o.job_id", "n.job_id").alias("job_id"),
        F.least("o.first_seen", "n.first_seen").alias("first_seen"),
        F.greatest("o.last_seen", "n.last_seen").alias("last_seen"),
        (F.coalesce("o.n_runs", F.lit(0)) + F.coalesce("n.n_runs", F.lit(0)))
        .cast("long")
        .alias("n_runs"),
        *[pick(c) for c in MASTER_FIELDS],
        pick("_latest"),
    )


def merge_into_master(store: sinks.VersionedTables, sightings: DataFrame, run_ids: DataFrame):
    """Merges the postings of ``run_ids`` into the stored master and commits a new version.

    ``sightings`` are posting rows with ``started_at``. Runs already in the
    master's ledger are skipped, so merging a run again changes nothing.
    Returns the committed version.
    """
    version = store.current()
    master = store.read("master", MASTER_SCHEMA)
    ledger = store.read("ledger", LEDGER_SCHEMA)
    fresh_runs = run_ids.select("run_id").distinct().join(ledger, "run_id", "left_anti")
    fresh = (
        sightings.where(F.col("job_id").isNotNull())
        .join(fresh_runs, "run_id", "left_semi")
    )
    merged = combine_masters(master, summarise_sightings(fresh))
    store.write(
        version + 1, {"master": merged, "ledger": ledger.unionByName(fresh_runs).distinct()}
    )
    return version + 1


def read_master(store: sinks.VersionedTables) -> DataFrame:
    """The current master table, without its bookkeeping column."""
    return store.read("master", MASTER_SCHEMA).select(*MASTER_COLUMNS)


def upsert_posting_master(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Builds postings and merges them into a stored master table, batch of runs by batch.

    Runs are split into ``n_batches`` groups by a hash of their id; each group
    is one merge, as a scheduled run would merge its own postings.
    """
    root = (store_dir or new_work_dir(spark, "posting_master")).rstrip("/")
    crawl = Crawl(spark, tables_dir)
    sightings = _stage(
        crawl.postings.join(crawl.runs.select("run_id", "started_at"), "run_id", "left"),
        f"{root}/staged/{uuid.uuid4().hex}",
    )
    store = sinks.VersionedTables(spark, f"{root}/master")
    runs = crawl.searches.select("run_id").distinct()
    for b in range(n_batches):
        part = runs.where(F.pmod(F.xxhash64("run_id"), F.lit(n_batches)) == b)
        merge_into_master(store, sightings, part)
    return read_master(store)


# -- resumable build -------------------------------------------------------------
# New runs are split into at most this many chunks, since each chunk is a pass over the stored
# pages. A stop then loses at most this fraction of the work.
MOST_CHUNKS = 4
PLAN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("gen", T.LongType()),
        T.StructField("chunk", T.LongType()),
    ]
)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


class ResumableBuild:
    """Postings built chunk of runs by chunk, resumable after a stop at any point.

    Layout below ``root``: ``plan/`` assigns each run to a (generation, chunk);
    ``out/`` holds postings partitioned by generation and chunk; ``ledger/``
    lists runs whose chunk is complete. A chunk's output is replaced as a whole
    partition and counts only once its ledger rows are written, so output of
    an interrupted chunk is never read and is replaced when the chunk reruns.
    A chunk has at least ``runs_per_chunk`` runs, and more where many runs are new,
    so the number of passes over the pages does not grow with the crawl.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, root: str, runs_per_chunk: int):
        self.spark = spark
        self.crawl = Crawl(spark, tables_dir)
        self.root = root.rstrip("/")
        self.runs_per_chunk = runs_per_chunk
        self.steps = 0

    def _step(self, stop_after: int | None) -> None:
        self.steps += 1
        if stop_after is not None and self.steps >= stop_after:
            raise StopRequested(f"stopped after {self.steps} steps")

    def plan(self) -> DataFrame:
        return _read_or_empty(self.spark, f"{self.root}/plan", PLAN_SCHEMA)

    def ledger(self) -> DataFrame:
        return _read_or_empty(self.spark, f"{self.root}/ledger", PLAN_SCHEMA)

    def _new_generation(self, stop_after: int | None) -> None:
        plan = self.plan()
        pending = (
            self.crawl.searches.select("run_id").distinct().join(plan, "run_id", "left_anti")
        )
        n_runs = pending.count()
        if n_runs == 0:
            return
        per_chunk = max(self.runs_per_chunk, -(-n_runs // MOST_CHUNKS))
        gen = int(plan.agg(F.coalesce(F.max("gen"), F.lit(0))).first()[0]) + 1
        ranked = rank_large_scopes(pending, [], [F.col("run_id")])
        chunked = ranked.select(
            "run_id",
            F.lit(gen).cast("long").alias("gen"),
            F.floor((F.col("rank") - 1) / F.lit(per_chunk)).cast("long").alias("chunk"),
        )
        chunked.write.mode("append").parquet(f"{self.root}/plan")
        self._step(stop_after)

    def _open_chunks(self) -> list:
        """(gen, chunk, lo, hi) of planned chunks not yet complete; one row per chunk."""
        missing = self.plan().join(self.ledger(), ["run_id", "gen", "chunk"], "left_anti")
        # A stop can leave part of a chunk's ledger, but the chunk is rebuilt as a whole.
        open_runs = self.plan().join(missing.select("gen", "chunk"), ["gen", "chunk"], "left_semi")
        bounds = open_runs.groupBy("gen", "chunk").agg(
            F.min("run_id").alias("lo"), F.max("run_id").alias("hi")
        )
        return bounds.orderBy("gen", "chunk").collect()

    def _build_chunk(self, row, stop_after: int | None) -> None:
        members = self.plan().where(
            (F.col("gen") == row["gen"]) & (F.col("chunk") == row["chunk"])
        )
        built = self.crawl.restricted(members, row["lo"], row["hi"]).postings
        (
            built.withColumn("gen", F.lit(row["gen"]).cast("long"))
            .withColumn("chunk", F.lit(row["chunk"]).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("gen", "chunk")
            .parquet(f"{self.root}/out")
        )
        self._step(stop_after)
        members.write.mode("append").parquet(f"{self.root}/ledger")
        self._step(stop_after)

    def run(self, stop_after: int | None = None) -> DataFrame:
        """Completes open chunks, plans runs not planned yet, builds them; returns the output.

        ``stop_after`` stops the job after that many steps, for exercising restarts.
        """
        self.steps = 0
        for row in self._open_chunks():
            self._build_chunk(row, stop_after)
        self._new_generation(stop_after)
        for row in self._open_chunks():
            self._build_chunk(row, stop_after)
        return self.output()

    def output(self) -> DataFrame:
        """Postings of completed chunks only."""
        schema = T.StructType(
            [*schemas.POSTINGS.fields, PLAN_SCHEMA["gen"], PLAN_SCHEMA["chunk"]]
        )
        out = _read_or_empty(self.spark, f"{self.root}/out", schema)
        done = self.ledger().select("gen", "chunk").distinct()
        return out.join(F.broadcast(done), ["gen", "chunk"], "left_semi").select(
            *schemas.POSTING_COLUMNS
        )


def resume_after_stop(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    runs_per_chunk: int = 5000,
    stop_after: int | None = None,
) -> DataFrame:
    """Incremental postings build over runs; a rerun resumes where a stopped one ended."""
    root = root or new_work_dir(spark, "resumable_build")
    return ResumableBuild(spark, tables_dir, root, runs_per_chunk).run(stop_after)
