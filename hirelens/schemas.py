"""Declared schemas of the crawl's stored tables and of the tables it builds."""

from __future__ import annotations

from pyspark.sql import types as T

RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
    ]
)

SEARCHES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("scroll_steps", T.IntegerType()),
    ]
)

CAPTURES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

EXPORT_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

REPORT_SHEETS = T.StructType(
    [T.StructField("row_id", T.LongType()), T.StructField("sheet", T.StringType())]
    + [
        T.StructField(f, T.DateType() if f == "date_logged" else T.StringType())
        for f in (
            "job_id date_logged company job_title level job_type experience degree descriptions industry1 industry2 link"
        ).split()
    ]
)

TABLES = {
    "runs": RUNS,
    "searches": SEARCHES,
    "captures": CAPTURES,
    "export_files": EXPORT_FILES,
    "report_sheets": REPORT_SHEETS,
}

BLOCK = T.StructType([T.StructField("tag", T.StringType()), T.StructField("text", T.StringType())])

# Parsed search page: its title and every anchor href in document order.
SEARCH_PAGE = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("hrefs", T.ArrayType(T.StringType())),
    ]
)

# Parsed posting page: title, first heading, criteria texts, description blocks.
DETAIL_PAGE = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("h1", T.StringType()),
        T.StructField("criteria", T.ArrayType(T.StringType())),
        T.StructField("blocks", T.ArrayType(BLOCK)),
    ]
)

# The text fields of one posting record, as exported.
RECORD_FIELDS = [
    "job_id",
    "date_logged",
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
RECORD = T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS])

# Columns of a built posting, keyed by (run_id, keyword, idx).
POSTING_COLUMNS = ["run_id", "keyword", "idx"] + RECORD_FIELDS
POSTINGS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("idx", T.LongType()),
    ]
    + [
        T.StructField(f, T.DateType() if f == "date_logged" else T.StringType())
        for f in RECORD_FIELDS
    ]
)

# Report columns of a cleaned batch, in report order.
REPORT_COLUMNS = [
    "job_id",
    "date_logged",
    "company",
    "job_title",
    "level",
    "job_type",
    "experience",
    "degree",
    "descriptions",
    "industry1",
    "industry2",
    "link",
]

# Fields that must all be null for a posting to count as empty.
EMPTY_FIELDS = ["company", "job_title", "level", "descriptions"]
# Fields whose equality marks a repost of the same job.
REPOST_KEY = ["company", "job_title", "level", "job_type", "descriptions", "industry1"]
# Sort keys of the report.
SORT_KEYS = ["company", "job_title", "level"]
