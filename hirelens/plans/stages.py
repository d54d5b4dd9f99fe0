"""Each stage of the crawl exposed as its own job over the stored tables.

Every function takes (spark, tables_dir) and returns a lazy DataFrame, so a
stage can be inspected, tested or materialised on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions import fields as FF
from hirelens.functions import times, urls
from hirelens.operators import cleaning, links, pages, postings
from hirelens.plans.crawl import Crawl
from hirelens.session import new_work_dir, shared_dir
from hirelens.sources import sinks, tables


# -- pages ------------------------------------------------------------------
def flag_auth_walls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored page, once per (run_id, url, attempt), classified as login wall or not."""
    titled = pages.parse_titles(tables.read_captures(spark, tables_dir))
    flagged = pages.flag_auth_walls(pages.distinct_captures(titled))
    return flagged.select("run_id", "url", "attempt", "kind", "is_wall")


def first_usable_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (run_id, url), the first non-wall attempt among the first three."""
    tried = tables.read_captures(spark, tables_dir).where(F.col("attempt") < pages.MAX_ATTEMPTS)
    return pages.first_usable_capture(pages.parse_titles(tried)).select(
        "run_id", "url", "kind", "attempt", "captured_at", "walls_before"
    )


def extract_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every anchor href of each usable search page, in document order."""
    return Crawl(spark, tables_dir).search_pages.select(
        "run_id", "url", F.posexplode("hrefs").alias("pos", "href")
    )


def extract_page_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, first heading, criteria texts and description blocks of each usable detail page."""
    return Crawl(spark, tables_dir).detail_pages.select(
        "run_id", "url", "title", "h1", "criteria", "blocks"
    )


def map_criteria(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Criteria texts of each usable detail page assigned by position."""
    detail = Crawl(spark, tables_dir).detail_pages
    return detail.select("run_id", "url", *FF.map_criteria(F.col("criteria")))


def render_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rendered description and its experience and degree lines, per usable detail page."""
    detail = Crawl(spark, tables_dir).detail_pages
    blocks = F.col("blocks")
    return detail.select(
        "run_id",
        "url",
        FF.render_description(blocks).alias("descriptions"),
        FF.extract_mentions(blocks, FF.MENTION_TERMS["experience"]).alias("experience"),
        FF.extract_mentions(blocks, FF.MENTION_TERMS["degree"]).alias("degree"),
    )


# -- searches and links -----------------------------------------------------
def search_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slug and search URL of every distinct configured search."""
    searches = tables.read_searches(spark, tables_dir).distinct()
    return urls.search_keys(searches).select(
        "run_id", "keyword", "scroll_steps", "slug", "search_url"
    )


def parse_job_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting id of every distinct discovered link."""
    distinct = Crawl(spark, tables_dir).links.select("link").distinct()
    job_id = urls.extract_job_id(F.col("link"))
    return distinct.select("link", job_id.alias("job_id"), job_id.isNull().alias("bad_id"))


def _keyword_anchors(crawl: Crawl) -> DataFrame:
    """Anchors of usable search pages joined to their searches, before any filter."""
    return links.extract_anchors(links.attach_search_pages(crawl.keyed_searches, crawl.search_pages))


def dropped_login_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links that matched a keyword but were dropped because they contain 'login'."""
    kept = links.filter_keyword_links(_keyword_anchors(Crawl(spark, tables_dir)))
    cleaned = kept.withColumn("link", urls.clean_url(F.col("href")))
    dropped = cleaned.where(F.col("link").contains(urls.LOGIN_MARKER))
    return dropped.groupBy("run_id", "keyword", "link").agg(
        F.count(F.lit(1)).alias("n_occurrences")
    )


def case_missed_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anchors the case-sensitive keyword filter missed though they hold the slug in lower case."""
    anchors = _keyword_anchors(Crawl(spark, tables_dir))
    href, slug = F.col("href"), F.col("slug")
    missed = anchors.where(~href.contains(slug) & F.lower(href).contains(slug))
    return (
        missed.withColumn("link", urls.clean_url(href))
        .groupBy("run_id", "keyword", "link")
        .agg(F.count(F.lit(1)).alias("n_occurrences"))
    )


def count_unique_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct links found per configured search; 0 when none or when the search failed."""
    crawl = Crawl(spark, tables_dir)
    counts = crawl.links.groupBy("run_id", "keyword").agg(F.count(F.lit(1)).alias("n"))
    return crawl.keyed_searches.join(counts, ["run_id", "keyword"], "left").select(
        "run_id", "keyword", F.coalesce("n", F.lit(0)).cast("long").alias("n_unique_links")
    )


def unresolved_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches and discovered links without a usable stored page."""
    crawl = Crawl(spark, tables_dir, materialise=True)
    searches = postings.unresolved_urls(
        crawl.keyed_searches, crawl.search_pages, "search_url"
    ).select(
        F.lit("search").alias("kind"),
        "run_id",
        "keyword",
        F.col("search_url").alias("url"),
        F.lit(None).cast("long").alias("idx"),
    )
    details = postings.unresolved_urls(crawl.links, crawl.detail_pages, "link").select(
        F.lit("detail").alias("kind"), "run_id", "keyword", F.col("link").alias("url"), "idx"
    )
    return searches.unionByName(details)


# -- postings and cleaning --------------------------------------------------
def drop_empty_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Built postings without those whose company, title, level and description are all null."""
    return cleaning.drop_empty_postings(Crawl(spark, tables_dir).postings)


def drop_reposts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty postings with reposts removed within each run and keyword."""
    non_empty = cleaning.drop_empty_postings(Crawl(spark, tables_dir).postings)
    return cleaning.drop_reposts(non_empty.repartition(*cleaning.SCOPE))


def sort_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of each cleaned posting within its run and keyword."""
    return Crawl(spark, tables_dir).clean().select(
        "run_id", "keyword", "idx", "company", "job_title", "level", "rank"
    )


def extraction_issues(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Problems found while extracting each built posting.

    Writes the tables ``postings`` and ``issues`` below ``out_dir``, from one build,
    and returns the issues.
    """
    out = out_dir or new_work_dir(spark, "crawl")
    shared_dir(spark)
    assembled = Crawl(spark, tables_dir).assembled.checkpoint()
    sinks.stored(postings.posting_columns(assembled), f"{out}/postings")
    return sinks.stored(postings.extraction_issues(assembled), f"{out}/issues")


def cleaning_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search: postings in, dropped as empty, dropped as reposts, kept."""
    crawl = Crawl(spark, tables_dir)
    return cleaning_counts(crawl.keyed_searches, crawl.postings)


def cleaning_counts(searches: DataFrame, built: DataFrame) -> DataFrame:
    """Cleaning tallies of ``built`` per distinct search, zeros for searches without postings."""
    flagged = cleaning.cleaning_flags(built)
    counts = flagged.groupBy("run_id", "keyword").agg(
        F.count(F.lit(1)).alias("n_input"),
        F.count_if("is_empty").alias("n_empty"),
        F.count_if("is_repost").alias("n_duplicates"),
    )
    zero = F.lit(0).cast("long")
    return (
        searches.select("run_id", "keyword")
        .join(counts, ["run_id", "keyword"], "left")
        .select(
            "run_id",
            "keyword",
            F.coalesce("n_input", zero).alias("n_input"),
            F.coalesce("n_empty", zero).alias("n_empty"),
            F.coalesce("n_duplicates", zero).alias("n_duplicates"),
        )
        .withColumn("n_output", F.col("n_input") - F.col("n_empty") - F.col("n_duplicates"))
    )


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: uncleaned postings over all its keywords, start and end as text."""
    crawl = Crawl(spark, tables_dir)
    return summarise_runs(crawl.runs, crawl.postings)


def summarise_runs(runs: DataFrame, built: DataFrame) -> DataFrame:
    counts = built.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
    pattern = "yyyy-MM-dd:HHmm"
    return runs.join(counts, "run_id", "left").select(
        "run_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("jobs_retrieved"),
        times.utc_text(F.col("started_at"), pattern).alias("started"),
        times.utc_text(F.col("ended_at"), pattern).alias("ended"),
    )


def link_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search: counts at each stage from page anchors to clean postings."""
    crawl = Crawl(spark, tables_dir, materialise=True)
    anchors = _keyword_anchors(crawl)
    href, slug = F.col("href"), F.col("slug")
    with_slug = href.contains(slug)
    kept = with_slug & ~urls.clean_url(href).contains(urls.LOGIN_MARKER)
    anchor_counts = anchors.groupBy("run_id", "keyword").agg(
        F.count(F.lit(1)).alias("n_anchors"),
        F.count_if(with_slug).alias("n_keyword_anchors"),
        F.count_if(kept).alias("n_kept_anchors"),
    )
    has_page = crawl.search_pages.select(
        "run_id", F.col("url").alias("search_url"), F.lit(True).alias("has_page")
    )
    n_links = crawl.links.groupBy("run_id", "keyword").agg(F.count(F.lit(1)).alias("n_links"))
    n_posts = crawl.postings.groupBy("run_id", "keyword").agg(
        F.count(F.lit(1)).alias("n_postings")
    )
    n_clean = crawl.clean().groupBy("run_id", "keyword").agg(F.count(F.lit(1)).alias("n_clean"))
    out = (
        crawl.keyed_searches.join(has_page, ["run_id", "search_url"], "left")
        .join(anchor_counts, ["run_id", "keyword"], "left")
        .join(n_links, ["run_id", "keyword"], "left")
        .join(n_posts, ["run_id", "keyword"], "left")
        .join(n_clean, ["run_id", "keyword"], "left")
    )
    zero = F.lit(0).cast("long")
    counts = ["n_anchors", "n_keyword_anchors", "n_kept_anchors", "n_links", "n_postings", "n_clean"]
    return out.select(
        "run_id",
        "keyword",
        F.coalesce("has_page", F.lit(False)).alias("has_page"),
        *[F.coalesce(c, zero).alias(c) for c in counts],
    )


# Reference SQL (DuckDB, tables as views) stating what search_keys returns.
SEARCH_KEYS_SQL = """
SELECT DISTINCT run_id, keyword, scroll_steps,
       replace(lower(keyword), ' ', '-') AS slug,
       'https://jobs.example.com/jobs/search/?distance=25&keywords='
         || replace(lower(keyword), ' ', '%20') || '&location=Anywhere&start=0' AS search_url
FROM searches
"""
