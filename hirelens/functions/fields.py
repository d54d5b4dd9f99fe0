"""Posting fields derived from parsed page parts, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Titles of the login walls that stand in for a page.
WALL_TITLES = ("Sign Up | LinkedIn", "LinkedIn: Log In or Sign Up")
# The page title ends the company name at this marker.
COMPANY_MARKER = " hiring"
# Criteria are assigned by position to these fields.
CRITERIA_FIELDS = ("level", "job_type", "industry1", "industry2")
# Bullet put before list blocks and mention lines.
BULLET = "•"
# Description blocks containing these words are collected as mentions.
MENTION_TERMS = {"experience": "experience", "degree": "degree"}


def is_wall(title: Column, titles=WALL_TITLES) -> Column:
    """True when the first title is exactly one of the wall titles; a missing title is no wall."""
    return F.coalesce(title.isin(*titles), F.lit(False))


def extract_company(title: Column) -> Column:
    """Title text before the first ' hiring', or the whole title; untrimmed."""
    return F.substring_index(title, COMPANY_MARKER, 1)


def criteria_item(criteria: Column, i: int) -> Column:
    """Item ``i`` (0-based) stripped of spaces and newlines at both ends, null past the end."""
    return F.btrim(F.get(criteria, i), F.lit(" \n"))


def map_criteria(criteria: Column) -> list[Column]:
    """level, job_type, industry1, industry2 by position."""
    return [criteria_item(criteria, i).alias(name) for i, name in enumerate(CRITERIA_FIELDS)]


def _kept_blocks(blocks: Column) -> Column:
    """Non-br blocks as (tag, t) with t stripped of newlines at both ends."""
    kept = F.filter(blocks, lambda b: ~b["tag"].eqNullSafe(F.lit("br")))
    return F.transform(
        kept,
        lambda b: F.struct(b["tag"].alias("tag"), F.btrim(b["text"], F.lit("\n")).alias("t")),
    )


def render_description(blocks: Column) -> Column:
    """Each non-br block as its text plus a newline, lists with one leading bullet; null if none."""
    kept = _kept_blocks(blocks)
    lines = F.transform(
        kept,
        lambda b: F.concat(
            F.when(b["tag"].isin("ul", "ol"), F.lit(BULLET)).otherwise(F.lit("")),
            b["t"],
            F.lit("\n"),
        ),
    )
    return F.when(F.size(kept) > 0, F.array_join(lines, ""))


def extract_mentions(blocks: Column, term: str) -> Column:
    """Bulleted lines of the non-br blocks containing ``term``; '' if none, null with no description."""
    kept = _kept_blocks(blocks)
    hits = F.filter(kept, lambda b: b["t"].contains(term))
    lines = F.transform(hits, lambda b: F.concat(F.lit(BULLET), b["t"], F.lit("\n")))
    return F.when(F.size(kept) > 0, F.array_join(lines, ""))
