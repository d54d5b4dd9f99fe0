"""Search keys, link cleaning and posting ids as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Search URL of a keyword; {q} is the lowercased keyword with spaces as %20.
SEARCH_URL_TEMPLATE = (
    "https://jobs.example.com/jobs/search/?distance=25&keywords={q}&location=Anywhere&start=0"
)
# A posting id is a run of 8 or more decimal digits after a hyphen.
JOB_ID_PATTERN = r"-(\p{Nd}{8,})"
# Cleaned links containing this text are sign-in links, not postings.
LOGIN_MARKER = "login"


def keyword_slug(keyword: Column) -> Column:
    """Lowercased keyword with each space replaced by '-'; matched against hrefs."""
    return F.replace(F.lower(keyword), F.lit(" "), F.lit("-"))


def search_url(keyword: Column, template: str = SEARCH_URL_TEMPLATE) -> Column:
    """The search page URL of a keyword: lowercased, each space as %20, nothing else escaped."""
    head, _, tail = template.partition("{q}")
    query = F.replace(F.lower(keyword), F.lit(" "), F.lit("%20"))
    return F.concat(F.lit(head), query, F.lit(tail))


def search_keys(searches: DataFrame, template: str = SEARCH_URL_TEMPLATE) -> DataFrame:
    """Adds ``slug`` and ``search_url`` to each searches row."""
    return searches.withColumn("slug", keyword_slug(F.col("keyword"))).withColumn(
        "search_url", search_url(F.col("keyword"), template)
    )


def clean_url(href: Column) -> Column:
    """The href up to its first '?'; a fragment without a '?' before it stays."""
    return F.substring_index(href, "?", 1)


def extract_job_id(link: Column) -> Column:
    """The digits of the single hyphen-led run of 8+ digits; null for none or several."""
    ids = F.regexp_extract_all(link, F.lit(JOB_ID_PATTERN), 1)
    return F.when(F.size(ids) == 1, F.get(ids, 0))
