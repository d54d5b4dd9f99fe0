"""The crawl's entry points against a plain-Python rebuild over the stored tables."""

import re
from collections import defaultdict

import pandas as pd
import pytest

from hirelens.functions import markup
from hirelens.plans import crawl, stages

WALLS = {"Sign Up | LinkedIn", "LinkedIn: Log In or Sign Up"}
TEMPLATE = "https://jobs.example.com/jobs/search/?distance=25&keywords={q}&location=Anywhere&start=0"


def usable_pages(captures: pd.DataFrame, kind: str) -> dict:
    """(run_id, url) -> (capture row, parsed page) of the first non-wall attempt below 3."""
    out = {}
    rows = captures[(captures.kind == kind) & (captures.attempt < 3)]
    for (run_id, url), group in rows.groupby(["run_id", "url"]):
        for _, row in group.sort_values("attempt").iterrows():
            parsed = markup.parse_page(row.html, kind == "detail")
            if parsed["title"] not in WALLS:
                out[(run_id, url)] = (row, parsed)
                break
    return out


def rebuild(tables_dir: str):
    searches = pd.read_parquet(f"{tables_dir}/searches.parquet").drop_duplicates(["run_id", "keyword"])
    captures = pd.read_parquet(f"{tables_dir}/captures.parquet")
    search_pages = usable_pages(captures, "search")
    detail_pages = usable_pages(captures, "detail")
    links, postings = [], []
    for s in searches.itertuples():
        q = s.keyword.lower()
        page = search_pages.get((s.run_id, TEMPLATE.format(q=q.replace(" ", "%20"))))
        if page is None:
            continue
        slug = q.replace(" ", "-")
        counts, first = defaultdict(int), {}
        for pos, href in enumerate(page[1]["hrefs"]):
            if slug not in href:
                continue
            link = href.split("?", 1)[0]
            if "login" in link:
                continue
            counts[link] += 1
            first.setdefault(link, pos)
        for idx, link in enumerate(sorted(first, key=first.get)):
            links.append((s.run_id, s.keyword, link, counts[link], first[link], idx))
            detail = detail_pages.get((s.run_id, link))
            if detail is not None:
                postings.append(posting(s.run_id, s.keyword, idx, link, *detail))
    return links, postings


def utc_day(ts):
    ts = pd.Timestamp(ts)
    return (ts.tz_convert("UTC") if ts.tzinfo else ts).date()


def posting(run_id, keyword, idx, link, row, page):
    ids = re.findall(r"-(\d{8,})", link)
    crit = [c.strip(" \n") for c in page["criteria"] or []] + [None] * 4
    blocks = page["blocks"]
    kept = [(b["tag"], b["text"].strip("\n")) for b in blocks or [] if b["tag"] != "br"]
    def lines(term):
        return "".join("•" + t + "\n" for _, t in kept if term in t) if kept else None
    desc = "".join(("•" if tag in ("ul", "ol") else "") + t + "\n" for tag, t in kept) or None
    title = page["title"]
    return (
        run_id, keyword, idx,
        ids[0] if len(ids) == 1 else None,
        utc_day(row.captured_at),
        title.split(" hiring", 1)[0] if title is not None else None,
        page["h1"], *crit[:4], desc, lines("degree"), lines("experience"), link,
    )


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    tables_dir = str(data_root / request.param)
    return tables_dir, rebuild(tables_dir)


def test_discovered_links_match(spark, case):
    tables_dir, (links, _) = case
    got = crawl.discover_search_links(spark, tables_dir).collect()
    assert sorted(map(tuple, got)) == sorted(links)


def test_built_postings_match(spark, case):
    tables_dir, (_, postings) = case
    got = crawl.build_postings(spark, tables_dir).collect()
    assert len(got) == len(postings)
    assert sorted(map(tuple, got), key=repr) == sorted(postings, key=repr)


def test_counts_agree(spark, case):
    tables_dir, (links, postings) = case
    unique = {(r.run_id, r.keyword): r.n_unique_links for r in stages.count_unique_links(spark, tables_dir).collect()}
    per_search = defaultdict(int)
    for run_id, keyword, *_ in links:
        per_search[(run_id, keyword)] += 1
    assert all(unique[k] == per_search.get(k, 0) for k in unique)
    summary = {r.run_id: r.jobs_retrieved for r in stages.run_summary(spark, tables_dir).collect()}
    per_run = defaultdict(int)
    for p in postings:
        per_run[p[0]] += 1
    assert all(summary[r] == per_run.get(r, 0) for r in summary)
    for r in stages.cleaning_stats(spark, tables_dir).collect():
        assert r.n_input == r.n_empty + r.n_duplicates + r.n_output


def test_funnel_narrows_and_health_agrees(spark, case):
    tables_dir, (links, postings) = case
    for r in stages.link_funnel(spark, tables_dir).collect():
        counts = [r.n_anchors, r.n_keyword_anchors, r.n_kept_anchors, r.n_links, r.n_postings, r.n_clean]
        assert counts == sorted(counts, reverse=True)
        assert r.has_page or counts == [0] * 6
    from hirelens.plans import quality

    summary = {r.run_id: r.jobs_retrieved for r in stages.run_summary(spark, tables_dir).collect()}
    for r in quality.run_health(spark, tables_dir).collect():
        assert r.n_postings == summary[r.run_id]
        assert r.n_failed_searches <= r.n_searches


def test_results_ignore_partitioning(spark, tiny):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    results = []
    try:
        for n in ("3", "13"):
            spark.conf.set(key, n)
            results.append(sorted(map(tuple, crawl.clean_postings_report(spark, tiny).collect()), key=repr))
    finally:
        spark.conf.set(key, before)
    assert results[0] == results[1]
