"""Link discovery on stored search pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions import urls


def searched(searches: DataFrame, template: str = urls.SEARCH_URL_TEMPLATE) -> DataFrame:
    """Distinct (run_id, keyword) searches with their slug and search URL."""
    return urls.search_keys(searches.select("run_id", "keyword").distinct(), template)


def attach_search_pages(keyed: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Pairs each search with its usable page; searches with no usable page drop out."""
    pages = search_pages.select("run_id", F.col("url").alias("search_url"), "hrefs")
    return keyed.join(pages, ["run_id", "search_url"], "inner")


def extract_anchors(with_pages: DataFrame) -> DataFrame:
    """One row per anchor of a search page: ``pos`` in document order and ``href``."""
    return with_pages.select(
        "run_id", "search_url", "keyword", "slug", F.posexplode("hrefs").alias("pos", "href")
    )


def filter_keyword_links(anchors: DataFrame) -> DataFrame:
    """Anchors whose raw href, query included, contains the slug (case-sensitive)."""
    return anchors.where(F.col("href").contains(F.col("slug")))


def drop_login_links(anchors: DataFrame) -> DataFrame:
    """Adds the cleaned ``link`` and drops links that contain 'login'."""
    linked = anchors.withColumn("link", urls.clean_url(F.col("href")))
    return linked.where(~F.col("link").contains(urls.LOGIN_MARKER))


def count_links(anchors: DataFrame) -> DataFrame:
    """Collapses equal links per search: occurrences and first position.

    The search URL is part of the key so that the grouping, and the indexing
    after it, reuse the (run_id, url) partitioning of the page selection.
    """
    return anchors.groupBy("run_id", "search_url", "keyword", "link").agg(
        F.count(F.lit(1)).alias("n_occurrences"), F.min("pos").alias("first_pos")
    )


def index_links(links: DataFrame) -> DataFrame:
    """Numbers each search's distinct links from 0 in first-seen order."""
    w = Window.partitionBy("run_id", "search_url", "keyword").orderBy("first_pos")
    return links.withColumn("idx", (F.row_number().over(w) - 1).cast("long"))


def discover_links(keyed: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Distinct listing links per (run_id, keyword), counted and indexed in page order."""
    anchors = extract_anchors(attach_search_pages(keyed, search_pages))
    kept = drop_login_links(filter_keyword_links(anchors))
    return index_links(count_links(kept)).select(
        "run_id", "keyword", "link", "n_occurrences", "first_pos", "idx"
    )
