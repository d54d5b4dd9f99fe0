"""Assembling posting records from discovered links and their detail pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.functions import fields as FF
from hirelens.functions import times, urls


def attach_pages(requests: DataFrame, pages: DataFrame, url_col: str = "link") -> DataFrame:
    """Pairs each request with the usable page of (run_id, url); requests without one drop out."""
    renamed = pages.withColumnRenamed("url", url_col)
    return requests.join(renamed, ["run_id", url_col], "inner")


def unresolved_urls(requests: DataFrame, pages: DataFrame, url_col: str = "link") -> DataFrame:
    """Requests whose (run_id, url) has no usable page."""
    keys = pages.select("run_id", F.col("url").alias(url_col))
    return requests.join(keys, ["run_id", url_col], "left_anti")


def page_fields(pages: DataFrame, terms: dict[str, str] = FF.MENTION_TERMS) -> list:
    """Posting fields computed from one parsed detail page, in record order.

    ``terms`` maps field names to the word whose description blocks each collects.
    """
    title, blocks = F.col("title"), F.col("blocks")
    return [
        times.utc_date(F.col("captured_at")).alias("date_logged"),
        FF.extract_company(title).alias("company"),
        F.col("h1").alias("job_title"),
        *FF.map_criteria(F.col("criteria")),
        FF.render_description(blocks).alias("descriptions"),
        *[FF.extract_mentions(blocks, term).alias(name) for name, term in sorted(terms.items())],
    ]


def assemble_postings(
    links: DataFrame, detail_pages: DataFrame, terms: dict[str, str] = FF.MENTION_TERMS
) -> DataFrame:
    """Postings with diagnostic flags ``has_title``, ``has_h1`` and ``has_description``.

    ``links`` carries (run_id, keyword, link, idx); ``detail_pages`` are the
    usable parsed detail captures, whose ``prose``, if read, comes along. A missing
    field never drops a row.
    """
    joined = attach_pages(links.select("run_id", "keyword", "link", "idx"), detail_pages)
    extra = ["prose"] if "prose" in detail_pages.columns else []
    return joined.select(
        "run_id",
        "keyword",
        "idx",
        urls.extract_job_id(F.col("link")).alias("job_id"),
        *page_fields(joined, terms),
        "link",
        F.col("title").isNotNull().alias("has_title"),
        F.col("h1").isNotNull().alias("has_h1"),
        F.col("blocks").isNotNull().alias("has_description"),
        *extra,
    )


def posting_columns(assembled: DataFrame) -> DataFrame:
    """The public posting columns, in schema order."""
    return assembled.select(*schemas.POSTING_COLUMNS)


# Issue labels and the column whose falsehood raises each.
ISSUES = (
    ("bad_job_id", "has_job_id"),
    ("missing_company", "has_title"),
    ("missing_job_title", "has_h1"),
    ("missing_description", "has_description"),
)


def extraction_issues(assembled: DataFrame) -> DataFrame:
    """One row per (posting, issue) for ids, titles, headings and descriptions not found."""
    flags = assembled.withColumn("has_job_id", F.col("job_id").isNotNull())
    found = F.array_compact(F.array(*[F.when(~F.col(c), F.lit(name)) for name, c in ISSUES]))
    return flags.select(
        "run_id", "keyword", "idx", "link", F.explode(found).alias("issue")
    )
