"""What a crawl missed or met for the first time: lost postings, new jobs, links never searched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions import urls
from hirelens.operators import cleaning, pages, postings
from hirelens.operators.ranking import nearest_known, rank_small_scopes
from hirelens.plans.crawl import Crawl
from hirelens.plans.similarity import content_key
from hirelens.session import new_work_dir, shared_dir


def recover_lost_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings of links whose own run has no usable page, read from another run's page of the same link.

    The nearest earlier run with a usable page stands in, else the nearest later
    one, in order of start and id. Links without any such page give no row; runs
    that the runs table doesn't list take no part.
    """
    crawl = Crawl(spark, tables_dir, materialise=True)
    shared_dir(spark)
    runs = crawl.runs.select("run_id", "started_at")
    links = crawl.links.select("run_id", "keyword", "idx", "link").checkpoint()
    lost = postings.unresolved_urls(links, crawl.detail_pages, "link")
    asked = lost.select("run_id", "link", F.lit(None).cast("long").alias("source_run_id")).distinct()
    stored = crawl.detail_pages.select("run_id", F.col("url").alias("link"), F.col("run_id").alias("source_run_id"))
    # Only pages of links that some run lost are of use.
    wanted = stored.join(asked.select("link").distinct(), "link", "left_semi")
    timeline = asked.unionByName(wanted).join(runs, "run_id")
    found = nearest_known(timeline, ["link"], ["started_at", "run_id"], "source_run_id")
    stand_ins = found.where("source_run_id is null").select(
        "run_id", "link", F.coalesce("before", "after").alias("source_run_id")
    ).where("source_run_id is not null")
    pages_ = crawl.detail_pages.withColumnsRenamed({"run_id": "source_run_id", "url": "link"})
    built = lost.join(stand_ins, ["run_id", "link"]).join(pages_, ["source_run_id", "link"])
    return built.select(
        "run_id", "keyword", "idx", "source_run_id", urls.extract_job_id(F.col("link")).alias("job_id"),
        *postings.page_fields(built), "link",
    )


def first_shown(rows: DataFrame) -> DataFrame:
    """Rows whose job id and content no earlier run has; ``rows`` carry ``started_at`` and ``content``.

    Each key's first run comes from a minimum that combines before the shuffle,
    and joins on key and run, so a job in every run doesn't gather in one task.
    """
    seen = F.min(F.struct("started_at", "run_id"))["run_id"].alias("run_id")
    by_content = rows.groupBy("content").agg(seen)
    by_id = rows.where("job_id is not null").groupBy("job_id").agg(seen)
    fresh = rows.join(by_content, ["content", "run_id"], "left_semi")
    known = fresh.where("job_id is not null").join(by_id, ["job_id", "run_id"], "left_semi")
    return fresh.where("job_id is null").unionByName(known.select(fresh.columns))


def new_jobs_digest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per run, the jobs that no earlier run has shown, each once, in report order.

    Also writes each run's list as a CSV file of its own, ``run_id=<id>/*.csv``
    below ``out_dir``, ready to be attached to the run's mail.
    """
    crawl = Crawl(spark, tables_dir)
    out = out_dir or new_work_dir(spark, "new_jobs")
    built = cleaning.drop_empty_postings(crawl.postings).join(crawl.runs.select("run_id", "started_at"), "run_id")
    rows = built.withColumn("content", content_key()).checkpoint()
    fresh, order = first_shown(rows), cleaning.keep_order(["keyword", "idx"])
    once = rank_small_scopes(fresh, ["run_id", "job_id"], order, "nth").where("job_id is null or nth = 1")
    once = rank_small_scopes(once, ["run_id", "content"], order, "nth").where("nth = 1")
    ranked = rank_small_scopes(once, ["run_id"], cleaning.sort_order(["keyword", "idx"]))
    digest = cleaning.report_columns(ranked).checkpoint()
    (
        digest.repartition("run_id")
        .sortWithinPartitions("run_id", "rank")
        .write.partitionBy("run_id")
        .option("header", True)
        .option("escape", '"')
        .csv(out)
    )
    return digest


def undiscovered_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting ids that stored posting pages link to, though no search of any run ever found them.

    Each page names an id once, with its smallest link, so a link repeated on
    nearly every page combines before the shuffle.
    """
    crawl = Crawl(spark, tables_dir)
    detail = pages.first_usable_capture(pages.parse_anchors(crawl.captures.where(F.col("attempt") < pages.MAX_ATTEMPTS), "detail"))
    links = F.filter(F.transform("hrefs", urls.clean_url), lambda link: ~link.contains(urls.LOGIN_MARKER))
    named = F.transform(links, lambda link: F.struct(urls.extract_job_id(link).alias("job_id"), link.alias("link")))
    sorted_ = F.array_sort(F.array_distinct(F.filter(named, lambda n: n["job_id"].isNotNull())))
    first = F.filter("named", lambda n, i: (i == 0) | (n["job_id"] != F.get("named", i - 1)["job_id"]))
    linked = (
        detail.select("captured_at", sorted_.alias("named"))
        .select("captured_at", F.inline(first))
        .groupBy("job_id")
        .agg(
            F.min("link").alias("link"), F.count(F.lit(1)).alias("n_pages"),
            F.min("captured_at").alias("first_linked_at"), F.max("captured_at").alias("last_linked_at"),
        )
    )
    found = crawl.links.select(urls.extract_job_id(F.col("link")).alias("job_id")).distinct()
    return linked.join(found, "job_id", "left_anti")
