"""Plan shapes: pages parsed once per kind, filters at the scan, no cartesian products."""

import re

import pytest

from hirelens.operators import ranking
from hirelens.plans import crawl, market, quality, reports, stages


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_build_parses_each_kind_once_after_pushed_scan(spark, tiny):
    plan = planned(crawl.Crawl(spark, tiny).postings)
    assert len(re.findall(r"MapInArrow", plan)) == 2
    for kind in ("search", "detail"):
        assert re.search(rf"PushedFilters: \[[^]]*LessThan\(attempt,3\)[^]]*EqualTo\(kind,{kind}\)", plan)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize(
    "query",
    [stages.link_funnel, quality.run_health, stages.unresolved_requests, reports.link_churn_between_runs],
)
def test_multi_branch_jobs_read_parsed_pages_once(spark, tiny, query):
    plan = executed_plan(query(spark, tiny))
    # The parsed pages come from a checkpoint, so the final plan parses nothing.
    assert "MapInPandas" not in plan and "MapInArrow" not in plan
    assert "CartesianProduct" not in plan


def test_global_ranking_gathers_only_per_partition_counts(spark, tiny, monkeypatch):
    """Ranking the whole crawl moves rows by range; only a table of one row per
    partition is gathered into one task, to turn counts into offsets. The range
    shuffle runs in the checkpoint of the numbered rows, so its plan is read there."""
    stored, keep = [], ranking._materialised
    monkeypatch.setattr(ranking, "_materialised", lambda df: stored.append(planned(df)) or keep(df))
    lines = executed_plan(reports.global_dedup_report(spark, tiny)).splitlines()
    gathered = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert gathered
    assert all("keys=[_part" in lines[i + 1] for i in gathered)
    assert any("rangepartitioning" in plan for plan in stored)
    assert not any("SinglePartition" in plan for plan in stored)


def test_job_texts_parse_each_posting_page_once(spark, tiny, monkeypatch):
    stored, keep = [], ranking._materialised
    monkeypatch.setattr(ranking, "_materialised", lambda df: stored.append(planned(df)) or keep(df))
    final = planned(market.job_texts(spark, tiny))
    # One step reads search pages, the other posting pages with their running text.
    assert sum(plan.count("MapInArrow") for plan in [*stored, final]) == 2
