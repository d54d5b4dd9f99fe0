"""What collected jobs ask for and how long they stay: skills, keyword scores, new keywords, link status, survival."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.functions import urls
from hirelens.operators import pages
from hirelens.plans.crawl import Crawl
from hirelens.plans.discovery import undiscovered_postings
from hirelens.plans.reports import clean_whole_crawl
from hirelens.session import shared_dir

SKILLS = (
    "SQL", "Python", "R", "Spark", "Tableau", "Power BI", "Excel", "Airflow",
    "dbt", "Kafka", "Scala", "Looker", "SAS", "Go", "C++", "Java",
)
LEAST_SHARE = 0.01
MOST_KEYWORDS = 20
# Weight of repeated words and of text length in a keyword's score.
K1, B = 1.2, 0.75


def usable(captures: DataFrame, parse) -> DataFrame:
    """The usable posting page of each (run_id, url), read by ``parse``."""
    return pages.first_usable_capture(parse(captures.where(F.col("attempt") < pages.MAX_ATTEMPTS)))


def job_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every job of the whole crawl, each once, with its page's ``description`` as running text.

    The text is read together with the posting's fields, so each page is parsed once. Only fields that
    name a job or tell reposts apart come along.
    """
    assembled = Crawl(spark, tables_dir, prose=True).assembled
    fields = ["run_id", "keyword", "idx", "job_id", "link", *schemas.REPOST_KEY]
    return clean_whole_crawl(assembled.select(*fields, F.col("prose").alias("description")))


def asked_skills(text: Column, skills: Sequence[str]) -> Column:
    """Those of ``skills`` that a text names as words of their own, in this case, in code-point order."""
    edge = r"[\p{L}\p{Nd}&]"
    named = [F.when(text.rlike(rf"(?<!{edge})\Q{s}\E(?!{edge})"), F.lit(s)) for s in sorted(set(skills))]
    return F.array_compact(F.array(*named))


def skills_asked_together(
    spark: SparkSession, tables_dir: str, skills: Sequence[str] = SKILLS, least_share: float = LEAST_SHARE
) -> DataFrame:
    """Sets of skills that at least ``least_share`` of all jobs with a description ask for together."""
    shared_dir(spark)
    jobs = job_texts(spark, tables_dir).where("description is not null")
    asked = jobs.select(asked_skills(F.col("description"), skills).alias("items")).checkpoint()
    n = asked.count()
    # The miner rounds its limit up, so it gets a slightly lower one and the exact test follows.
    found = FPGrowth(itemsCol="items", minSupport=max(0.0, least_share - 1e-9)).fit(asked).freqItemsets
    return found.where(F.col("freq") >= F.lit(least_share) * n - 1e-6).select(
        F.array_join(F.array_sort("items"), ", ").alias("skills"),
        F.size("items").alias("n_skills"),
        F.col("freq").alias("n_jobs"),
        (F.col("freq") / n).alias("share"),
    )


def words(text: Column) -> Column:
    """Longest runs of letters and decimal digits, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0), F.lower)


def score_jobs_by_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each job's title and description fit each search keyword (BM25), where they share a word.

    Words that no keyword has are dropped before any shuffle by a join with the
    keywords' words, so only counts of those move.
    """
    shared_dir(spark)
    text = F.concat_ws(" ", F.coalesce("job_title", F.lit("")), F.coalesce("description", F.lit("")))
    key = ["run_id", "keyword", "idx"]
    jobs = job_texts(spark, tables_dir).select(
        *key, "job_id", "company", "job_title", "link", words(text).alias("words")
    ).checkpoint()
    n, mean = jobs.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()
    searched = Crawl(spark, tables_dir).searches.select(F.col("keyword").alias("search_keyword")).distinct()
    asked = searched.select("search_keyword", F.explode(F.array_distinct(words(F.col("search_keyword")))).alias("word"))
    held = (
        jobs.select(*key, F.size("words").alias("length"), F.explode("words").alias("word"))
        .join(asked.select("word").distinct(), "word", "left_semi")
        .groupBy(*key, "length", "word")
        .agg(F.count(F.lit(1)).alias("f"))
        .checkpoint()
    )
    known = held.groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    rarity = F.log(1 + (n - F.col("d") + 0.5) / (F.col("d") + 0.5))
    often = (K1 + 1) * F.col("f") / (F.col("f") + K1 * (1 - B + B * F.col("length") / F.lit(mean)))
    scores = held.join(known, "word").join(asked, "word").groupBy("search_keyword", *key).agg(F.sum(rarity * often).alias("score"))
    return scores.join(jobs.drop("words"), key).select(
        "search_keyword", *key, "job_id", "company", "job_title", "link", "score"
    )


def title_pairs(link: Column) -> Column:
    """Distinct pairs of successive title words in a posting link; none without '-at-' after the title."""
    name = F.substring_index(link, "/", -1)
    title = F.when(name.contains("-at-"), F.substring_index(name, "-at-", 1))
    parts = F.filter(F.split(title, "-"), lambda w: w != "")
    pairs = F.zip_with(parts, F.slice(parts, 2, F.greatest(F.size(parts), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.array_compact(pairs))


def suggest_keywords(spark: SparkSession, tables_dir: str, most: int = MOST_KEYWORDS) -> DataFrame:
    """Up to ``most`` keywords to add, each finding the most postings that no keyword before it finds.

    Each turn counts the candidates of what is left in one aggregation; only the
    chosen keywords, which ``most`` bounds, are held outside of Spark's tables.
    """
    shared_dir(spark)
    slugs = urls.search_keys(Crawl(spark, tables_dir).searches).where("slug <> ''").select("slug").distinct()
    links = undiscovered_postings(spark, tables_dir).select(F.lower("link").alias("link"))
    unfindable = links.join(slugs, F.col("link").contains(F.col("slug")), "left_anti")
    postings = unfindable.select(title_pairs(F.col("link")).alias("pairs")).where("size(pairs) > 0").checkpoint()
    chosen: list[tuple[str, int]] = []
    while len(chosen) < most:
        taken = F.array(*[F.lit(k) for k, _ in chosen]).cast("array<string>")
        left = postings.where(~F.arrays_overlap("pairs", taken)).select(F.explode("pairs").alias("keyword"))
        best = left.groupBy("keyword").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "keyword").first()
        if best is None:
            break
        chosen.append((best["keyword"], best["n"]))
    turns = [(i + 1, k, n) for i, (k, n) in enumerate(chosen)]
    picked = spark.createDataFrame(turns, "rank long, keyword string, n_new long")
    covered = postings.select(F.explode("pairs").alias("keyword")).groupBy("keyword").agg(F.count(F.lit(1)).alias("n_postings"))
    return picked.join(covered, "keyword").select("rank", "keyword", "n_new", "n_postings")


def link_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link ever found, and whether its posting is open, closed, no posting at all, or unread.

    Its latest page decides, in order of capture and run; blank pages tell nothing.
    """
    crawl = Crawl(spark, tables_dir)
    found = crawl.links.groupBy("link").agg(F.count_distinct("run_id").alias("n_runs_found"))
    read = usable(crawl.captures, pages.parse_presence).where("not is_blank")
    state = read.groupBy(F.col("url").alias("link")).agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.max("captured_at").alias("last_page_at"),
        F.max(F.when(F.col("has_posting"), F.col("captured_at"))).alias("last_posting_at"),
        F.max_by("has_posting", F.struct("captured_at", "run_id")).alias("is_open"),
    )
    status = (
        F.when(F.col("n_pages").isNull(), "unread")
        .when(F.col("is_open"), "open")
        .when(F.col("last_posting_at").isNotNull(), "closed")
        .otherwise("other")
    )
    return found.join(state, "link", "left").select(
        "link", status.alias("status"), "n_runs_found",
        F.coalesce("n_pages", F.lit(0)).cast("long").alias("n_pages"), "last_page_at", "last_posting_at",
    )


def posting_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword, the share of postings still listed after so many days (Kaplan-Meier estimate).

    A posting has ended when its keyword has a later run that found other links;
    postings in the last one count as still open. First and last sightings come from
    aggregates that combine before the shuffle; the running product is over
    distinct numbers of days, which the crawl's age bounds.
    """
    crawl = Crawl(spark, tables_dir)
    links = crawl.links.join(crawl.runs.select("run_id", "started_at"), "run_id")
    seen = links.select("keyword", urls.extract_job_id(F.col("link")).alias("job_id"), F.struct("started_at", "run_id").alias("at"))
    # Postings without an id still show that their keyword's run took place.
    spans = seen.groupBy("keyword", "job_id").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    final = spans.groupBy("keyword").agg(F.max("last").alias("final"))
    days = F.expr("(unix_micros(last.started_at) - unix_micros(first.started_at)) div 86400000000")
    ended = (
        spans.where("job_id is not null")
        .join(final, "keyword")
        .groupBy("keyword", days.alias("days"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("last") < F.col("final")).alias("n_ended"))
    )
    by_days = Window.partitionBy("keyword").orderBy("days")
    longer = by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = ended.withColumn("n_at_risk", F.sum("n").over(longer))
    return at_risk.select(
        "keyword", "days", "n_at_risk", "n_ended",
        F.product(1 - F.col("n_ended") / F.col("n_at_risk")).over(by_days).alias("survival"),
    )
