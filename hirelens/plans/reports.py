"""Reports over built and cleaned postings, links and searches of the whole crawl."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.functions import times, urls
from hirelens.operators import cleaning, ranking
from hirelens.plans import stages
from hirelens.plans.crawl import Crawl
from hirelens.session import shared_dir
from hirelens.sources import tables



def _zero():
    return F.lit(0).cast("long")


def _with_run_start(built: DataFrame, runs: DataFrame) -> DataFrame:
    return built.join(runs.select("run_id", "started_at"), "run_id", "left")


def postings_by_company_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and company: posting rows built and distinct posting ids."""
    built = Crawl(spark, tables_dir).postings
    return built.groupBy("date_logged", "company").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("job_id").alias("n_job_ids")
    )


def top_hiring_companies(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` companies with the most distinct posting ids, ties by name."""
    built = Crawl(spark, tables_dir).postings.where(
        F.col("company").isNotNull() & F.col("job_id").isNotNull()
    )
    counts = built.select("company", "job_id").distinct().groupBy("company").agg(
        F.count(F.lit(1)).alias("n_job_ids")
    )
    top = counts.orderBy(F.col("n_job_ids").desc(), F.col("company").asc()).limit(k)
    w = Window.orderBy(F.col("n_job_ids").desc(), F.col("company").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "company", "n_job_ids")


def keyword_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting ids a run found under two or more keywords."""
    built = Crawl(spark, tables_dir).postings.where(F.col("job_id").isNotNull())
    grouped = built.groupBy("run_id", "job_id").agg(
        F.array_sort(F.collect_set("keyword")).alias("keywords")
    )
    return grouped.select(
        "run_id", "job_id", F.size("keywords").cast("long").alias("n_keywords"), "keywords"
    ).where(F.col("n_keywords") >= 2)


def posting_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per posting id: first and last run start, runs, keywords and company names."""
    crawl = Crawl(spark, tables_dir)
    built = _with_run_start(crawl.postings.where(F.col("job_id").isNotNull()), crawl.runs)
    return built.groupBy("job_id").agg(
        F.min("started_at").alias("first_run_start"),
        F.max("started_at").alias("last_run_start"),
        F.count_distinct("run_id").alias("n_runs"),
        F.count_distinct("keyword").alias("n_keywords"),
        F.count_distinct("company").alias("n_companies"),
    )


def new_postings_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: distinct posting ids, those never built by an earlier run, and returning ones."""
    crawl = Crawl(spark, tables_dir)
    shared_dir(spark)
    sightings = _with_run_start(
        crawl.postings.where(F.col("job_id").isNotNull()).select("run_id", "job_id").distinct(),
        crawl.runs,
    ).checkpoint()
    first = sightings.groupBy("job_id").agg(
        F.min(F.struct("started_at", "run_id"))["run_id"].alias("first_run")
    )
    flagged = sightings.join(first, "job_id").withColumn(
        "is_new", F.col("run_id") == F.col("first_run")
    )
    per_run = flagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_job_ids"), F.count_if("is_new").alias("n_new")
    )
    return crawl.runs.join(per_run, "run_id", "left").select(
        "run_id",
        F.coalesce("n_job_ids", _zero()).alias("n_job_ids"),
        F.coalesce("n_new", _zero()).alias("n_new"),
        (F.coalesce("n_job_ids", _zero()) - F.coalesce("n_new", _zero())).alias("n_returning"),
    )


def repost_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical posting content published under two or more ids across the crawl."""
    non_empty = cleaning.drop_empty_postings(Crawl(spark, tables_dir).postings)
    groups = non_empty.groupBy(*schemas.REPOST_KEY).agg(
        F.array_sort(F.collect_set("job_id")).alias("job_ids"),
        F.min("date_logged").alias("first_seen"),
        F.max("date_logged").alias("last_seen"),
    )
    return groups.select(
        *schemas.REPOST_KEY,
        F.size("job_ids").cast("long").alias("n_job_ids"),
        "job_ids",
        "first_seen",
        "last_seen",
    ).where(F.col("n_job_ids") >= 2)


VERSION_FIELDS = ["company", "job_title", "level", "job_type", "industry1", "industry2", "descriptions"]


def job_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting ids seen with two or more different contents."""
    built = Crawl(spark, tables_dir).postings.where(F.col("job_id").isNotNull())
    versions = built.groupBy("job_id", *VERSION_FIELDS).agg(
        F.min("date_logged").alias("first_seen"), F.max("date_logged").alias("last_seen")
    )
    return (
        versions.groupBy("job_id")
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .where(F.col("n_versions") >= 2)
    )


def _links_with_ids(crawl: Crawl) -> DataFrame:
    return crawl.links.withColumn("job_id", urls.extract_job_id(F.col("link"))).where(
        F.col("job_id").isNotNull()
    )


def link_variants_per_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting ids reached through two or more distinct links within one run."""
    linked = _links_with_ids(Crawl(spark, tables_dir))
    grouped = linked.groupBy("run_id", "job_id").agg(
        F.array_sort(F.collect_set("link")).alias("links")
    )
    return grouped.select(
        "run_id", "job_id", F.size("links").cast("long").alias("n_links"), "links"
    ).where(F.col("n_links") >= 2)


def posting_visibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword and posting id: appearances, runs, best and mean position."""
    linked = _links_with_ids(Crawl(spark, tables_dir))
    return linked.groupBy("keyword", "job_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("run_id").alias("n_runs"),
        F.min("idx").alias("best_idx"),
        F.avg("idx").alias("avg_idx"),
    )


def criteria_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct value of each criteria field, with rows and distinct posting ids."""
    built = Crawl(spark, tables_dir).postings
    pairs = F.array(
        *[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in
          ("level", "job_type", "industry1", "industry2")]
    )
    long = built.select("job_id", F.inline(pairs)).where(F.col("value").isNotNull())
    return long.groupBy("field", "value").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("job_id").alias("n_job_ids")
    )


def company_repost_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company: non-empty postings and the share of them removed as reposts."""
    flagged = cleaning.cleaning_flags(Crawl(spark, tables_dir).postings)
    kept = flagged.where(F.col("company").isNotNull() & ~F.col("is_empty"))
    return (
        kept.groupBy("company")
        .agg(F.count(F.lit(1)).alias("n_nonempty"), F.count_if("is_repost").alias("n_reposts"))
        .withColumn("repost_share", F.col("n_reposts") / F.col("n_nonempty"))
    )


def level_mix_by_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword and level: clean postings and the runs they came from."""
    clean = Crawl(spark, tables_dir).clean()
    return clean.groupBy("keyword", "level").agg(
        F.count(F.lit(1)).alias("n_postings"), F.count_distinct("run_id").alias("n_runs")
    )


def mention_share_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and keyword: share of described postings mentioning experience and a degree."""
    built = Crawl(spark, tables_dir).postings.where(F.col("descriptions").isNotNull())
    return (
        built.groupBy(F.date_format("date_logged", "yyyy-MM").alias("month"), "keyword")
        .agg(
            F.count(F.lit(1)).alias("n_described"),
            F.count_if(F.col("experience") != "").alias("n_experience"),
            F.count_if(F.col("degree") != "").alias("n_degree"),
        )
        .withColumn("experience_share", F.col("n_experience") / F.col("n_described"))
        .withColumn("degree_share", F.col("n_degree") / F.col("n_described"))
    )


def description_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword: count, shortest, longest and mean description length in characters."""
    built = Crawl(spark, tables_dir).postings.where(F.col("descriptions").isNotNull())
    length = F.char_length("descriptions")
    return built.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(length).cast("long").alias("min_len"),
        F.max(length).cast("long").alias("max_len"),
        F.avg(length).alias("avg_len"),
    )


def new_companies_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: companies advertising and those advertising for the first time."""
    shared_dir(spark)
    built = (
        Crawl(spark, tables_dir)
        .postings.where(F.col("company").isNotNull())
        .select("company", "date_logged")
        .checkpoint()
    )
    month = F.date_format("date_logged", "yyyy-MM")
    monthly = built.select("company", month.alias("month")).distinct()
    first = built.groupBy("company").agg(
        F.date_format(F.min("date_logged"), "yyyy-MM").alias("first_month")
    )
    return (
        monthly.join(first, "company")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_companies"),
            F.count_if(F.col("month") == F.col("first_month")).alias("n_new"),
        )
    )


def clean_whole_crawl(built: DataFrame) -> DataFrame:
    """Postings of all runs and keywords cleaned as one batch; further columns of ``built`` stay."""
    return cleaning.clean_postings_large(built, [], ["run_id", "keyword", "idx"])


def global_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole crawl cleaned as one batch, so each repost survives once overall."""
    return cleaning.report_columns(clean_whole_crawl(Crawl(spark, tables_dir).postings))


def daily_clean_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's postings cleaned together across runs and keywords."""
    crawl = Crawl(spark, tables_dir)
    days = crawl.runs.select("run_id", times.utc_date(F.col("started_at")).alias("day"))
    built = crawl.postings.join(days, "run_id", "inner")
    clean = cleaning.clean_postings_large(built, ["day"], ["run_id", "keyword", "idx"])
    return clean.select("day", "run_id", "keyword", "idx", *schemas.REPORT_COLUMNS, "rank")


def date_logged_vs_run_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: postings whose logged date differs from the run's start date."""
    crawl = Crawl(spark, tables_dir)
    runs = crawl.runs.select("run_id", times.utc_date(F.col("started_at")).alias("run_date"))
    built = crawl.postings.join(runs, "run_id").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("date_logged") != F.col("run_date")).alias("n_other"),
    )
    return runs.join(built, "run_id", "left").select(
        "run_id",
        "run_date",
        F.coalesce("n", _zero()).alias("n_postings"),
        F.coalesce("n_other", _zero()).alias("n_other_day"),
    )


def search_config_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose search list maps several rows to one search page."""
    searches = tables.read_searches(spark, tables_dir).withColumn(
        "search_url", urls.search_url(F.col("keyword"))
    )
    grouped = searches.groupBy("run_id", "search_url").agg(
        F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set("keyword")).alias("keywords")
    )
    return grouped.where(F.col("n_rows") > 1).select(
        "run_id", "search_url", "n_rows", F.size("keywords").cast("long").alias("n_keywords"), "keywords"
    )


def search_coverage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and keyword: searches, failures and distinct links found on average."""
    crawl = Crawl(spark, tables_dir)
    counts = stages.count_unique_links(spark, tables_dir)
    pages = crawl.search_pages.select(
        "run_id", F.col("url").alias("search_url"), F.lit(True).alias("has_page")
    )
    searches = crawl.keyed_searches.join(pages, ["run_id", "search_url"], "left").select(
        "run_id", "keyword", F.coalesce("has_page", F.lit(False)).alias("has_page")
    )
    funnel = searches.join(counts.withColumnRenamed("n_unique_links", "n_links"), ["run_id", "keyword"])
    days = crawl.runs.select("run_id", times.utc_date(F.col("started_at")).alias("day"))
    return (
        funnel.join(days, "run_id", "inner")
        .groupBy("day", "keyword")
        .agg(
            F.count(F.lit(1)).alias("n_searches"),
            F.count_if(~F.col("has_page")).alias("n_failed"),
            F.avg("n_links").alias("avg_unique_links"),
            F.max("n_links").alias("max_unique_links"),
        )
    )


def keyword_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword over the crawl: searches, failures, links, postings and clean postings."""
    funnel = stages.link_funnel(spark, tables_dir)
    return funnel.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("n_searches"),
        F.count_if(~F.col("has_page")).alias("n_failed"),
        F.sum("n_links").cast("long").alias("n_links"),
        F.sum("n_postings").cast("long").alias("n_postings"),
        F.sum("n_clean").cast("long").alias("n_clean"),
    )


def link_churn_between_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword: links kept, new and gone between consecutive runs that searched it."""
    crawl = Crawl(spark, tables_dir, materialise=True)
    searched = crawl.keyed_searches.select("run_id", "keyword").join(
        crawl.runs.select("run_id", "started_at"), "run_id", "inner"
    )
    ordered = ranking.previous_in_order(
        searched, ["keyword"], ["started_at", "run_id"], ["run_id"]
    ).where(F.col("prev_run_id").isNotNull())
    found = crawl.links.select("run_id", "keyword", "link")
    n_links = found.groupBy("run_id", "keyword").agg(F.count(F.lit(1)).alias("n"))
    prev_links = ordered.select("keyword", "run_id", "prev_run_id").join(
        found.withColumnRenamed("run_id", "prev_run_id"), ["keyword", "prev_run_id"], "inner"
    )
    kept = prev_links.join(found, ["keyword", "run_id", "link"], "left_semi").groupBy(
        "keyword", "run_id"
    ).agg(F.count(F.lit(1)).alias("n_kept"))
    prev_n = n_links.select(
        F.col("run_id").alias("prev_run_id"), "keyword", F.col("n").alias("n_prev")
    )
    out = (
        ordered.join(n_links, ["run_id", "keyword"], "left")
        .join(kept, ["keyword", "run_id"], "left")
        .join(prev_n, ["prev_run_id", "keyword"], "left")
    )
    n, k, p = (F.coalesce(c, _zero()) for c in ("n", "n_kept", "n_prev"))
    return out.select(
        "keyword",
        "run_id",
        "prev_run_id",
        n.alias("n_links"),
        k.alias("n_kept"),
        (n - k).alias("n_new"),
        (p - k).alias("n_gone"),
    )


# Reference SQL (DuckDB, tables as views) stating what search_config_conflicts returns.
SEARCH_CONFIG_CONFLICTS_SQL = """
SELECT run_id,
       'https://jobs.example.com/jobs/search/?distance=25&keywords='
         || replace(lower(keyword), ' ', '%20') || '&location=Anywhere&start=0' AS search_url,
       count(*) AS n_rows, count(DISTINCT keyword) AS n_keywords,
       list_sort(list_distinct(list(keyword))) AS keywords
FROM searches
GROUP BY ALL
HAVING count(*) > 1
"""


def posting_churn_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company and month: postings that appeared, stayed and disappeared from one run to the next.

    A posting stayed when the run just before has it too. Those that a run no
    longer has are counted as all it had before less those that stayed.
    """
    crawl = Crawl(spark, tables_dir)
    shared_dir(spark)
    before = ranking.previous_in_order(crawl.runs.select("run_id", "started_at"), [], ["started_at", "run_id"], ["run_id"])
    month = times.utc_text(F.col("started_at"), "yyyy-MM").alias("month")
    steps = before.where("prev_run_id is not null").select("run_id", "prev_run_id", month).checkpoint()
    shown = crawl.postings.where("company is not null and job_id is not null").select("run_id", "company", "job_id").distinct()
    shown = shown.checkpoint()
    later = shown.join(steps, "run_id").select("run_id", "month", "company", "job_id", F.lit(1).alias("now"), F.lit(0).alias("then"))
    earlier = shown.withColumnRenamed("run_id", "prev_run_id").join(steps, "prev_run_id").select(
        "run_id", "month", "company", "job_id", F.lit(0).alias("now"), F.lit(1).alias("then")
    )
    both = later.unionByName(earlier).groupBy("run_id", "month", "company", "job_id").agg(
        F.max("now").alias("now"), F.max("then").alias("then")
    )
    return both.groupBy("company", "month").agg(
        F.count_if(F.col("then") == 0).alias("n_appeared"),
        F.count_if((F.col("now") == 1) & (F.col("then") == 1)).alias("n_stayed"),
        F.count_if(F.col("now") == 0).alias("n_disappeared"),
    )


# A number of one or two digits before 'year', or the first of a range such as '3-5 years'.
YEARS_PATTERN = r"(?i)(?<![0-9])([0-9]{1,2})(?![0-9])(?=(?:{s}*[-\u2013]{s}*[0-9]{1,2}(?![0-9]))?{s}*\+?{s}*year)"


def fewest_years(experience: Column) -> Column:
    """The smallest number of years that a text asks for; null when it names none."""
    space = r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
    figures = F.regexp_extract_all(experience, F.lit(YEARS_PATTERN.replace("{s}", space)), 1)
    return F.array_min(F.transform(figures, lambda f: f.cast("int")))


def experience_required_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct jobs per seniority level and fewest years of experience asked for."""
    jobs = global_dedup_report(spark, tables_dir)
    return jobs.groupBy("level", fewest_years(F.col("experience")).alias("min_years")).agg(F.count(F.lit(1)).alias("n_jobs"))
