"""The crawl's three entry points over stored tables: links, postings, clean report."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions import fields, markup, urls
from hirelens.operators import cleaning, links, pages, postings
from hirelens.session import new_work_dir, shared_dir
from hirelens.sources import sinks, tables


@dataclass(frozen=True)
class Settings:
    """What a crawl looks for: its search address, page layout, login walls and mentions.

    The defaults fit the board's present pages. ``template`` is the search
    address with ``{q}`` for the keyword; a class is one class list or several that
    may mark the field; ``terms`` maps field names to the word that a description
    block must contain.
    """

    template: str = urls.SEARCH_URL_TEMPLATE
    max_attempts: int = pages.MAX_ATTEMPTS
    wall_titles: tuple[str, ...] = fields.WALL_TITLES
    criteria_class: str | tuple[str, ...] = markup.CRITERIA_CLASS
    description_class: str | tuple[str, ...] = markup.DESCRIPTION_CLASS
    terms: dict[str, str] = field(default_factory=lambda: dict(fields.MENTION_TERMS))


@dataclass
class Crawl:
    """Lazily built stages of one crawl over a folder of stored tables.

    Each stage is a DataFrame; nothing runs until an action. With
    ``materialise``, the usable parsed pages of each kind are checkpointed to
    the shared folder when first used, so a job that reads them in several
    branches (which prune different columns, so Spark cannot share the work)
    parses every page once. With ``prose``, posting pages and ``assembled`` also
    carry the description as running text.
    """

    spark: SparkSession
    tables_dir: str
    settings: Settings = Settings()
    materialise: bool = False
    prose: bool = False

    def __post_init__(self):
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def over(
        cls, spark: SparkSession, runs: DataFrame, searches: DataFrame, captures: DataFrame
    ) -> "Crawl":
        """A crawl over given tables, such as a subset of runs or a stream's micro-batch."""
        crawl = cls(spark, "")
        crawl._cache.update(runs=runs, searches=searches, captures=captures)
        return crawl

    @classmethod
    def from_pages(
        cls,
        spark: SparkSession,
        searches: DataFrame,
        search_pages: DataFrame,
        detail_pages: DataFrame,
    ) -> "Crawl":
        """A crawl over already parsed usable pages, such as a store kept by a stream."""
        crawl = cls(spark, "")
        crawl._cache.update(
            searches=searches, search_pages=search_pages, detail_pages=detail_pages
        )
        return crawl

    def restricted(self, run_ids: DataFrame, lo: int | None = None, hi: int | None = None):
        """The same crawl limited to the runs in ``run_ids`` (one column, run_id).

        ``lo`` and ``hi`` bound those run ids; the range reaches the Parquet
        scans, so row groups of other runs are skipped before the exact
        semi-join. ``run_ids`` is broadcast, so it must fit in memory.
        """
        keys = F.broadcast(run_ids.select("run_id").distinct())

        def cut(df: DataFrame) -> DataFrame:
            if lo is not None:
                df = df.where(F.col("run_id").between(lo, hi))
            return df.join(keys, "run_id", "left_semi")

        return Crawl.over(self.spark, cut(self.runs), cut(self.searches), cut(self.captures))

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def runs(self) -> DataFrame:
        return self._get("runs", lambda: tables.read_runs(self.spark, self.tables_dir))

    @property
    def searches(self) -> DataFrame:
        return self._get("searches", lambda: tables.read_searches(self.spark, self.tables_dir))

    @property
    def captures(self) -> DataFrame:
        return self._get("captures", lambda: tables.read_captures(self.spark, self.tables_dir))

    @property
    def keyed_searches(self) -> DataFrame:
        """Distinct (run_id, keyword) with slug and search URL."""
        return self._get("keyed", lambda: links.searched(self.searches, self.settings.template))

    def _kept(self, df: DataFrame) -> DataFrame:
        if not self.materialise:
            return df
        shared_dir(self.spark)
        return df.checkpoint()

    def _usable(self, kind: str) -> DataFrame:
        s = self.settings
        # Attempts that can't be used are dropped in the scan, before any parsing.
        tried = self.captures.where(F.col("attempt") < s.max_attempts)
        parsed = pages.parse_pages(tried, kind, s.criteria_class, s.description_class, self.prose)
        return self._kept(pages.first_usable_capture(parsed, s.max_attempts, s.wall_titles))

    @property
    def search_pages(self) -> DataFrame:
        """Usable parsed search pages, one per (run_id, url)."""
        return self._get(
            "search_pages",
            lambda: self._usable("search"),
        )

    @property
    def detail_pages(self) -> DataFrame:
        """Usable parsed detail pages, one per (run_id, url)."""
        return self._get(
            "detail_pages",
            lambda: self._usable("detail"),
        )

    @property
    def links(self) -> DataFrame:
        """discover_search_links: (run_id, keyword, link, n_occurrences, first_pos, idx)."""
        return self._get(
            "links", lambda: links.discover_links(self.keyed_searches, self.search_pages)
        )

    @property
    def assembled(self) -> DataFrame:
        """Postings with diagnostic flags."""
        return self._get(
            "assembled", lambda: postings.assemble_postings(self.links, self.detail_pages, self.settings.terms)
        )

    @property
    def postings(self) -> DataFrame:
        """build_postings: one sparse record per (run_id, keyword, idx)."""
        return self._get("postings", lambda: postings.posting_columns(self.assembled))

    def clean(self, remove_nulls: bool = True, remove_duplicates: bool = True) -> DataFrame:
        """clean_postings_report: per (run_id, keyword) cleaning with a rank."""
        return cleaning.clean_postings(self.postings, remove_nulls, remove_duplicates)


def discover_search_links(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct listing links of each run's keyword searches, in first-seen order.

    Writes them as the table ``links`` below ``out_dir`` and returns what it holds.
    """
    return sinks.stored(Crawl(spark, tables_dir).links, f"{out_dir or new_work_dir(spark, 'crawl')}/links")


def build_postings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One posting record per discovered link that has a usable detail page.

    Writes them as the table ``postings`` below ``out_dir`` and returns what it holds.
    """
    return sinks.stored(Crawl(spark, tables_dir).postings, f"{out_dir or new_work_dir(spark, 'crawl')}/postings")


def clean_postings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and keyword: empty rows and reposts removed, ranked report columns."""
    return Crawl(spark, tables_dir).clean()
