"""Parsing stored pages and choosing the usable capture of each URL."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from hirelens import schemas
from hirelens.functions import fields as FF
from hirelens.functions import markup
from hirelens.session import ship_package

# A URL gets at most this many attempts; later ones are never used.
MAX_ATTEMPTS = 3
_META = ["run_id", "url", "kind", "attempt", "captured_at"]
# Pages that a task holds in parsed form at once, however many rows the session puts into a batch.
PAGES_AT_ONCE = 128
TITLE = schemas.SEARCH_PAGE["title"]


def small_parts(batches: Iterable, most: int = PAGES_AT_ONCE) -> Iterator:
    """The rows of Arrow batches in parts of at most ``most`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, most):
            yield batch.slice(start, most)


def _read(captures: DataFrame, read: Callable[[str | None], dict], fields: list[T.StructField]) -> DataFrame:
    """Each capture without its page, but with the ``fields`` that ``read`` finds in it."""
    ship_package()
    found = to_arrow_schema(T.StructType(fields))

    def walk(batches):
        import pyarrow as pa

        for part in small_parts(batches):
            parsed = [read(page) for page in part.column("html").to_pylist()]
            columns = [pa.array([p[f.name] for p in parsed], f.type) for f in found]
            yield pa.RecordBatch.from_arrays([*map(part.column, _META), *columns], [*_META, *found.names])

    schema = T.StructType([*schemas.SEARCH_PAGE.fields[: len(_META)], *fields])
    return captures.select(*_META, "html").mapInArrow(walk, schema)


def parse_pages(
    captures: DataFrame,
    kind: str,
    criteria_class: str | tuple[str, ...] = markup.CRITERIA_CLASS,
    description_class: str | tuple[str, ...] = markup.DESCRIPTION_CLASS,
    prose: bool = False,
) -> DataFrame:
    """Parses every capture of one kind once, dropping the raw html.

    ``search`` pages give ``title`` and ``hrefs``; ``detail`` pages give
    ``title``, ``h1``, ``criteria`` and ``blocks``, and with ``prose`` also the
    description as running text. The kind filter and the
    column list reach the Parquet scan, so other pages are never read.
    """
    detail = kind == "detail"
    fields = (schemas.DETAIL_PAGE if detail else schemas.SEARCH_PAGE).fields[len(_META) :]
    read = lambda page: markup.parse_page(page, detail, criteria_class, description_class, anchors=not detail)
    if detail and prose:
        fields = [*fields, T.StructField("prose", T.StringType())]
        read = lambda page: markup.parse_posting(page, criteria_class, description_class)
    return _read(captures.where(F.col("kind") == F.lit(kind)), read, fields)


def parse_anchors(captures: DataFrame, kind: str) -> DataFrame:
    """Title and anchor hrefs of every capture of one kind; posting pages have anchors too."""
    return _read(
        captures.where(F.col("kind") == F.lit(kind)),
        lambda page: markup.parse_page(page, False),
        schemas.SEARCH_PAGE.fields[len(_META) :],
    )


def parse_layouts(captures: DataFrame) -> DataFrame:
    """Title and class lists of each posting page's criteria and description elements."""
    fields = [T.StructField(f, T.ArrayType(T.StringType())) for f in markup.LAYOUT_MARKS]
    return _read(captures.where(F.col("kind") == "detail"), markup.parse_layout, [TITLE, *fields])


def parse_presence(captures: DataFrame) -> DataFrame:
    """Per posting page its title, whether the page is blank, and whether it shows a posting.

    Criteria or a description element show one.
    """

    def read(page):
        parsed = markup.parse_page(page, anchors=False)
        shown = parsed["criteria"] is not None or parsed["blocks"] is not None
        return {"title": parsed["title"], "is_blank": not page, "has_posting": shown}

    flags = [T.StructField(f, T.BooleanType()) for f in ("is_blank", "has_posting")]
    return _read(captures.where(F.col("kind") == "detail"), read, [TITLE, *flags])


def parse_titles(captures: DataFrame) -> DataFrame:
    """Parses every capture's title, for wall checks over both kinds."""
    return _read(captures, lambda page: {"title": markup.parse_title(page)}, [TITLE])


def flag_auth_walls(pages: DataFrame, titles=FF.WALL_TITLES) -> DataFrame:
    """Adds ``is_wall``: the title is exactly a login-wall title."""
    return pages.withColumn("is_wall", FF.is_wall(F.col("title"), titles))


def distinct_captures(pages: DataFrame) -> DataFrame:
    """One row per (run_id, url, attempt); rows sharing that key are copies."""
    w = Window.partitionBy("run_id", "url", "attempt").orderBy("captured_at")
    return pages.withColumn("_copy", F.row_number().over(w)).where("_copy = 1").drop("_copy")


def first_usable_capture(
    pages: DataFrame, max_attempts: int = MAX_ATTEMPTS, titles=FF.WALL_TITLES
) -> DataFrame:
    """Per (run_id, url), the non-wall capture with the smallest attempt below ``max_attempts``.

    Adds ``walls_before``, the number of distinct attempts before it; all of
    them are walls, or the earlier one would have been chosen. One shuffle on
    (run_id, url); the result stays partitioned that way, so a later join on
    (run_id, url) moves only the other side.
    """
    if "is_wall" not in pages.columns:
        pages = flag_auth_walls(pages, titles)
    w = Window.partitionBy("run_id", "url").orderBy("attempt")
    return (
        pages.withColumn("_seen", F.dense_rank().over(w))
        .where((F.col("attempt") < max_attempts) & ~F.col("is_wall"))
        .withColumn("_pick", F.row_number().over(w))
        .where("_pick = 1")
        .withColumn("walls_before", (F.col("_seen") - 1).cast("int"))
        .drop("_seen", "_pick", "is_wall")
    )
