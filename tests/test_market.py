"""Link status, survival, skills, keyword scores and suggestions against plain-Python versions."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import pandas as pd
import pytest
from test_crawl import rebuild, usable_pages

from hirelens.functions import markup
from hirelens.plans import discovery, market, reports


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    tables_dir = str(data_root / request.param)
    pages = usable_pages(pd.read_parquet(f"{tables_dir}/captures.parquet"), "detail")
    return tables_dir, rebuild(tables_dir)[0], pages


def job_id(link):
    ids = re.findall(r"-(\d{8,})", link)
    return ids[0] if len(ids) == 1 else None


def test_link_status_follows_the_latest_page(spark, case):
    tables_dir, links, pages = case
    runs, read = defaultdict(set), defaultdict(list)
    for run_id, _, link, *_ in links:
        runs[link].add(run_id)
    for (run_id, url), (row, page) in pages.items():
        if row.html:
            read[url].append((row.captured_at, run_id, page["criteria"] is not None or page["blocks"] is not None))
    want = set()
    for link, found in runs.items():
        shown = [p[2] for p in sorted(read[link])]
        status = "unread" if not shown else "open" if shown[-1] else "closed" if any(shown) else "other"
        want.add((link, status, len(found), len(shown)))
    rows = market.link_status(spark, tables_dir).collect()
    assert {tuple(r)[:4] for r in rows} == want and len(rows) == len(want)
    for r in rows:
        assert (r["last_page_at"] is None) == (r["status"] == "unread")
        assert (r["last_posting_at"] is None) == (r["status"] in ("unread", "other"))
        assert r["status"] != "open" or r["last_posting_at"] == r["last_page_at"]


def test_survival_is_the_kaplan_meier_estimate(spark, case):
    tables_dir, links, _ = case
    started = {r.run_id: r.started_at for r in pd.read_parquet(f"{tables_dir}/runs.parquet").itertuples()}
    seen, last = defaultdict(set), {}
    for run_id, keyword, link, *_ in links:
        if run_id in started:
            at = (started[run_id], run_id)
            last[keyword] = max(last.get(keyword, at), at)
            if job_id(link):
                seen[keyword, job_id(link)].add(at)
    spans = defaultdict(list)
    for (keyword, _), times in seen.items():
        spans[keyword].append(((max(times)[0] - min(times)[0]).days, max(times) < last[keyword]))
    want = {}
    for keyword, known in spans.items():
        left = 1.0
        for days in sorted({d for d, _ in known}):
            risk, ended = sum(d >= days for d, _ in known), sum(d == days and e for d, e in known)
            left *= 1 - ended / risk
            want[keyword, days] = (risk, ended, pytest.approx(left))
    got = {(r["keyword"], r["days"]): (r["n_at_risk"], r["n_ended"], r["survival"]) for r in market.posting_survival(spark, tables_dir).collect()}
    assert want and got == want


def test_skills_and_scores_match(spark, case):
    tables_dir, _, pages = case
    jobs = []
    for job in reports.global_dedup_report(spark, tables_dir).collect():
        jobs.append((job, markup.parse_prose(pages[job["run_id"], job["link"]][0].html)["description"]))

    sets, texts = Counter(), [t for _, t in jobs if t is not None]
    for text in texts:
        asked = []
        for skill in sorted(market.SKILLS):
            spots = [m.start() for m in re.finditer(re.escape(skill), text)]
            ends = [(text[max(0, i - 1) : i], text[i + len(skill) :][:1]) for i in spots]
            if any(not any(c == "&" or c.isalpha() or c.isdecimal() for c in pair if c) for pair in ends):
                asked.append(skill)
        sets.update(c for n in range(1, len(asked) + 1) for c in combinations(asked, n))
    want = {(", ".join(s), len(s), n, n / len(texts)) for s, n in sets.items() if 100 * n >= len(texts)}
    assert {tuple(r) for r in market.skills_asked_together(spark, tables_dir).collect()} == want

    words = lambda t: [w.lower() for w in re.findall(r"[^\W_]+", t)]
    counts = [(job, Counter(words(f"{job['job_title'] or ''} {text or ''}"))) for job, text in jobs]
    mean = sum(c.total() for _, c in counts) / len(counts)
    holding = Counter(w for _, c in counts for w in c)
    want = {}
    for keyword in set(pd.read_parquet(f"{tables_dir}/searches.parquet").keyword):
        for job, held in counts:
            if shared := set(words(keyword)) & set(held):
                want[keyword, job["run_id"], job["keyword"], job["idx"]] = pytest.approx(sum(
                    math.log(1 + (len(counts) - holding[w] + 0.5) / (holding[w] + 0.5))
                    * 2.2 * held[w] / (held[w] + 1.2 * (0.25 + 0.75 * held.total() / mean))
                    for w in shared
                ))
    got = market.score_jobs_by_keyword(spark, tables_dir).collect()
    assert want and {tuple(r)[:4]: r["score"] for r in got} == want


def test_suggested_keywords_are_chosen_greedily(spark, case):
    tables_dir, _, _ = case
    slugs = {k.lower().replace(" ", "-") for k in pd.read_parquet(f"{tables_dir}/searches.parquet").keyword} - {""}
    left = []
    for row in discovery.undiscovered_postings(spark, tables_dir).collect():
        link = row["link"].lower()
        title, found, _ = link.rsplit("/", 1)[-1].partition("-at-")
        parts = [w for w in title.split("-") if w] if found else []
        if not any(s in link for s in slugs):
            left.append({f"{a} {b}" for a, b in zip(parts, parts[1:])})
    everywhere, want = Counter(k for pairs in left for k in pairs), []
    while len(want) < 20 and (counts := Counter(k for pairs in left for k in pairs)):
        best = min(counts, key=lambda k: (-counts[k], k))
        want.append((len(want) + 1, best, counts[best], everywhere[best]))
        left = [pairs for pairs in left if best not in pairs]
    assert sorted(map(tuple, market.suggest_keywords(spark, tables_dir).collect())) == want


def test_running_text_has_a_space_for_every_tag():
    # A page made up for the test.
    page = (
        f'<title>T</title>before<div class="{markup.DESCRIPTION_CLASS}">SQL<br>and<b>R</b>\n\xa0x<!-- no -->y'
        "<script>Go</script><style>Java</style>&amp;Co</div>after"
    )
    assert markup.parse_prose(page) == {"title": "T", "description": "SQL and R x y &Co"}
    assert markup.parse_prose("<p>none</p>") == markup.parse_prose(None) == {"title": None, "description": None}
