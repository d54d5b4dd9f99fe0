"""Health of the capture store and of the runs: repeats, walls, retries, timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.functions import markup, times
from hirelens.operators import pages, ranking
from hirelens.plans.crawl import Crawl
from hirelens.sources import tables

KEY = ["run_id", "url", "attempt"]


def _titled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.flag_auth_walls(pages.parse_titles(tables.read_captures(spark, tables_dir)))


def retry_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and kind: URLs resolved at once, after walls, or never; wall pages seen."""
    titled = _titled(spark, tables_dir)
    usable = (F.col("attempt") < pages.MAX_ATTEMPTS) & ~F.col("is_wall")
    per_url = titled.groupBy("run_id", "kind", "url").agg(
        F.min(F.when(usable, F.col("attempt"))).alias("chosen"),
        F.size(F.collect_set(F.when(F.col("is_wall"), F.col("attempt")))).alias("walls"),
    )
    chosen = F.col("chosen")
    return per_url.groupBy("run_id", "kind").agg(
        F.count(F.lit(1)).alias("n_urls"),
        F.count_if(chosen == 0).alias("n_first_try"),
        F.count_if(chosen.isin(1, 2)).alias("n_after_walls"),
        F.count_if(chosen.isNull()).alias("n_unresolved"),
        F.sum("walls").cast("long").alias("n_wall_pages"),
    )


def wall_rate_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of stored pages that were login walls, by page kind."""
    once = _titled(spark, tables_dir).dropDuplicates(KEY)
    return (
        once.groupBy(times.utc_date(F.col("captured_at")).alias("day"), "kind")
        .agg(F.count(F.lit(1)).alias("n_pages"), F.count_if("is_wall").alias("n_walls"))
        .withColumn("wall_share", F.col("n_walls") / F.col("n_pages"))
    )


def capture_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: stored rows, distinct rows, repeats, keys and keys with differing rows.

    Rows are compared through a SHA-256 digest of the page, so the html itself
    never moves; the shuffle on (run_id, url, attempt) serves both groupings.
    """
    captures = tables.read_captures(spark, tables_dir)
    narrow = captures.select(
        *KEY, "kind", "captured_at", F.sha2(F.col("html"), 256).alias("digest")
    ).repartition(*KEY)
    versions = narrow.groupBy(*KEY, "kind", "captured_at", "digest").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_key = versions.groupBy(*KEY).agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return (
        per_key.groupBy("run_id")
        .agg(
            F.sum("n_rows").cast("long").alias("n_rows"),
            F.sum("n_versions").cast("long").alias("n_distinct"),
            F.count(F.lit(1)).alias("n_keys"),
            F.count_if(F.col("n_versions") > 1).alias("n_conflicting"),
        )
        .select(
            "run_id",
            "n_rows",
            "n_distinct",
            (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"),
            "n_keys",
            "n_conflicting",
        )
    )


def late_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pages captured outside their run's window, or of an unknown run."""
    captures = tables.read_captures(spark, tables_dir).select(*KEY, "captured_at")
    once = captures.dropDuplicates(KEY)
    runs = tables.read_runs(spark, tables_dir).select(
        "run_id", "started_at", "ended_at", F.lit(True).alias("_known")
    )
    cap, start, end = F.col("captured_at"), F.col("started_at"), F.col("ended_at")
    micros = F.unix_micros
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_run"))
        .when(cap < start, F.lit("before_start"))
        .when(end.isNotNull() & (cap > end), F.lit("after_end"))
    )
    off = (
        F.when(F.col("reason") == "before_start", micros(start) - micros(cap))
        .when(F.col("reason") == "after_end", micros(cap) - micros(end))
    )
    return (
        once.join(runs, "run_id", "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*KEY, "captured_at", "reason", F.floor(off / 1_000_000).cast("long").alias("seconds_off"))
    )


def page_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and kind: stored pages, their total and largest UTF-8 size, empty pages."""
    captures = tables.read_captures(spark, tables_dir).select(
        *KEY,
        "kind",
        "captured_at",
        F.octet_length("html").alias("bytes"),
    )
    once = captures.dropDuplicates(KEY)
    return once.groupBy(times.utc_date(F.col("captured_at")).alias("day"), "kind").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.sum("bytes").cast("long").alias("total_bytes"),
        F.max("bytes").cast("long").alias("max_bytes"),
        F.count_if(F.col("bytes") == 0).alias("n_empty"),
    )


def retry_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from the first attempt to the usable capture, for pages that needed retries."""
    titled = _titled(spark, tables_dir)
    first_try = F.min(F.when(F.col("attempt") == 0, F.col("captured_at"))).over(
        Window.partitionBy("run_id", "url")
    )
    chosen = pages.first_usable_capture(titled.withColumn("_t0", first_try))
    return chosen.where(F.col("attempt").isin(1, 2) & F.col("_t0").isNotNull()).select(
        "run_id",
        "url",
        "kind",
        "attempt",
        times.seconds_between(F.col("_t0"), F.col("captured_at")).alias("delay_s"),
    )


def wall_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: its pages, its login walls and the longest sequence of walls with no other page between.

    Pages follow each other by capture time, then url, then attempt. The walls of
    a streak have equally many other pages before them, a count that carries over
    from task to task, so one run may span many tasks.
    """
    titled = pages.parse_titles(tables.read_captures(spark, tables_dir)).dropDuplicates(KEY)
    flagged = pages.flag_auth_walls(titled).select("run_id", "captured_at", "url", "attempt", "is_wall")
    order = [F.col("captured_at"), F.col("url"), F.col("attempt")]
    counted = ranking.running_total(flagged, ["run_id"], order, (~F.col("is_wall")).cast("long"), "others")
    streaks = counted.groupBy("run_id", "others").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_if("is_wall").alias("n_walls"),
        F.min(F.when(F.col("is_wall"), F.col("captured_at"))).alias("start"),
        F.max(F.when(F.col("is_wall"), F.col("captured_at"))).alias("end"),
    )
    longest = F.max(F.when(F.col("n_walls") > 0, F.struct("n_walls", -F.col("others"), "start", "end")))
    per_run = streaks.groupBy("run_id").agg(
        F.sum("n_pages").alias("n_pages"), F.sum("n_walls").alias("n_walls"), longest.alias("longest")
    )
    return per_run.select(
        "run_id",
        "n_pages",
        "n_walls",
        F.coalesce("longest.n_walls", F.lit(0)).cast("long").alias("longest_streak"),
        F.col("longest.start").alias("streak_start"),
        F.col("longest.end").alias("streak_end"),
    )


def layout_drift_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and field, how many posting pages carried its element under which class list.

    A page without the element counts under an empty list. ``is_read`` tells
    whether the page reader takes elements with exactly that list.
    """
    tried = tables.read_captures(spark, tables_dir).where(F.col("attempt") < pages.MAX_ATTEMPTS)
    usable = pages.first_usable_capture(pages.parse_layouts(tried))
    month = times.utc_text(F.col("captured_at"), "yyyy-MM").alias("month")
    lists = lambda field: F.when(F.size(field) > 0, F.col(field)).otherwise(F.array(F.lit("")))
    fields = F.array(*[F.struct(F.lit(f).alias("field"), lists(f).alias("found")) for f in markup.LAYOUT_MARKS])
    counted = (
        usable.select(month, F.inline(fields))
        .select("month", "field", F.explode("found").alias("class_list"))
        .groupBy("month", "field", "class_list")
        .agg(F.count(F.lit(1)).alias("n_pages"))
    )
    read = {"criteria": markup.CRITERIA_CLASS, "description": markup.DESCRIPTION_CLASS}
    is_read = F.lit(False)
    for field, classes in read.items():
        is_read = is_read | ((F.col("field") == field) & (F.col("class_list") == classes))
    return counted.withColumn("is_read", is_read)


def run_schedule_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's previous run by start time and the seconds since it started."""
    runs = tables.read_runs(spark, tables_dir)
    ordered = ranking.previous_in_order(
        runs, [], ["started_at", "run_id"], ["run_id", "started_at"]
    )
    return ordered.select(
        "run_id",
        "started_at",
        "prev_run_id",
        times.seconds_between(F.col("prev_started_at"), F.col("started_at")).alias("gap_s"),
        F.col("ended_at").isNull().alias("stopped"),
    )


def run_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: finished or not, duration, failed searches, postings, unresolved links."""
    crawl = Crawl(spark, tables_dir, materialise=True)
    keyed = crawl.keyed_searches
    with_page = keyed.join(
        crawl.search_pages.select("run_id", F.col("url").alias("search_url"), F.lit(1).alias("_ok")),
        ["run_id", "search_url"],
        "left",
    )
    searches = with_page.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_searches"),
        F.count_if(F.col("_ok").isNull()).alias("n_failed_searches"),
    )
    n_posts = crawl.postings.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_postings"))
    distinct_links = crawl.links.select("run_id", "link").distinct()
    unresolved = (
        distinct_links.join(
            crawl.detail_pages.select("run_id", F.col("url").alias("link")), ["run_id", "link"], "left_anti"
        )
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("n_detail_unresolved"))
    )
    zero = F.lit(0).cast("long")
    return (
        crawl.runs.join(searches, "run_id", "left")
        .join(n_posts, "run_id", "left")
        .join(unresolved, "run_id", "left")
        .select(
            "run_id",
            F.col("ended_at").isNull().alias("stopped"),
            times.seconds_between(F.col("started_at"), F.col("ended_at")).alias("duration_s"),
            F.coalesce("n_searches", zero).alias("n_searches"),
            F.coalesce("n_failed_searches", zero).alias("n_failed_searches"),
            F.coalesce("n_postings", zero).alias("n_postings"),
            F.coalesce("n_detail_unresolved", zero).alias("n_detail_unresolved"),
        )
    )


# Reference SQL (DuckDB, tables as views) stating what the capture checks return.
RUN_SCHEDULE_GAPS_SQL = """
SELECT run_id, started_at,
       lag(run_id) OVER w AS prev_run_id,
       (epoch_us(started_at) - epoch_us(lag(started_at) OVER w)) / 1e6 AS gap_s,
       ended_at IS NULL AS stopped
FROM runs
WINDOW w AS (ORDER BY started_at, run_id)
"""

PAGE_SIZE_STATS_SQL = """
SELECT CAST(timezone('UTC', captured_at) AS DATE) AS day, kind,
       count(*) AS n_pages, sum(strlen(html)) AS total_bytes, max(strlen(html)) AS max_bytes,
       count(*) FILTER (WHERE html = '') AS n_empty
FROM (SELECT DISTINCT * FROM captures)
GROUP BY ALL
"""

CAPTURE_DUPLICATES_SQL = """
WITH d AS (SELECT DISTINCT * FROM captures),
keys AS (SELECT run_id, url, attempt, count(*) AS n FROM d GROUP BY ALL)
SELECT r.run_id, r.n_rows, x.n_distinct, r.n_rows - x.n_distinct AS n_repeated,
       k.n_keys, k.n_conflicting
FROM (SELECT run_id, count(*) AS n_rows FROM captures GROUP BY run_id) r
JOIN (SELECT run_id, count(*) AS n_distinct FROM d GROUP BY run_id) x USING (run_id)
JOIN (SELECT run_id, count(*) AS n_keys, count(*) FILTER (WHERE n > 1) AS n_conflicting
      FROM keys GROUP BY run_id) k USING (run_id)
"""

LATE_CAPTURES_SQL = """
WITH c AS (SELECT DISTINCT run_id, url, attempt, captured_at FROM captures)
SELECT c.run_id, c.url, c.attempt, c.captured_at,
       CASE WHEN r.run_id IS NULL THEN 'unknown_run'
            WHEN c.captured_at < r.started_at THEN 'before_start'
            ELSE 'after_end' END AS reason,
       CASE WHEN r.run_id IS NULL THEN NULL
            WHEN c.captured_at < r.started_at
              THEN (epoch_us(r.started_at) - epoch_us(c.captured_at)) // 1000000
            ELSE (epoch_us(c.captured_at) - epoch_us(r.ended_at)) // 1000000 END AS seconds_off
FROM c LEFT JOIN runs r USING (run_id)
WHERE r.run_id IS NULL OR c.captured_at < r.started_at
   OR (r.ended_at IS NOT NULL AND c.captured_at > r.ended_at)
"""
