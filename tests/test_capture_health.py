"""Wall streaks, layouts and imported page files against plain-Python versions."""

import json
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F
from test_crawl import WALLS, usable_pages

from hirelens.functions import markup
from hirelens.plans import quality
from hirelens.sources.page_files import import_page_files


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_streaks_match_whatever_the_partitioning(spark, data_root, folder):
    tables_dir = str(data_root / folder)
    captures = pd.read_parquet(f"{tables_dir}/captures.parquet").drop_duplicates(["run_id", "url", "attempt"])
    captures["wall"] = [markup.parse_title(h) in WALLS for h in captures.html]
    want = {}
    for run_id, rows in captures.sort_values(["captured_at", "url", "attempt"]).groupby("run_id"):
        best, now = [], []
        for row in rows.itertuples():
            now = [*now, row.captured_at] if row.wall else []
            best = now if len(now) > len(best) else best
        ends = (best[0], best[-1]) if best else (None, None)
        want[run_id] = (len(rows), int(rows.wall.sum()), len(best), *ends)
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "97")  # More partitions than runs, so runs and streaks cross their borders.
        got = quality.wall_streaks(spark, tables_dir).toPandas()
    finally:
        spark.conf.set(key, before)
    utc = lambda t: None if pd.isna(t) else pd.Timestamp(t).tz_localize(None)
    rows = {r.run_id: (r.n_pages, r.n_walls, r.longest_streak, utc(r.streak_start), utc(r.streak_end)) for r in got.itertuples()}
    assert rows == {k: (*w[:3], utc(w[3]), utc(w[4])) for k, w in want.items()} and max(w[2] for w in want.values()) > 1


def test_layouts_of_made_up_pages():
    # Made-up markup: a comment and a script hold no elements, and a repeated class counts once.
    page = """<title>T</title><!-- <span class="description__job-criteria-text x"> --><script>"<p>"</script>
      <span class="description__job-criteria-text\n b">1</span><span class="description__job-criteria-text b">2</span>
      <p class="description__job-criteria-text">3</p><SPAN CLASS="Description__job-criteria-text">4</SPAN>
      <section class="z show-more-less-html__markup"></section>"""
    assert markup.parse_layout(page) == {
        "title": "T", "criteria": ["description__job-criteria-text b"], "description": ["z show-more-less-html__markup"]
    }
    assert markup.parse_layout(None) == {"title": None, "criteria": [], "description": []}


def test_layout_counts_cover_every_page(spark, tiny):
    pages = usable_pages(pd.read_parquet(f"{tiny}/captures.parquet"), "detail")
    want = Counter()
    for row, _ in pages.values():
        layout = markup.parse_layout(row.html)
        for field in ("criteria", "description"):
            for classes in layout[field] or [""]:
                want[pd.Timestamp(row.captured_at).strftime("%Y-%m"), field, classes] += 1
    got = quality.layout_drift_monthly(spark, tiny).collect()
    assert {(r.month, r.field, r.class_list): r.n_pages for r in got} == want
    read = {(r.field, r.class_list) for r in got if r.is_read}
    assert read == {("criteria", markup.CRITERIA_CLASS), ("description", markup.DESCRIPTION_CLASS)}


def test_page_files_come_back_unchanged(spark, tmp_path):
    # Made-up pages with odd urls and line breaks; one file isn't listed.
    pages = {
        "a.html": ("https://x.example/é b?q=1#%2F", "<p>é\r\n\n</p>\t \n"),
        "b.html": ("HTTPS://x.example/'\"\\", ""),
        "c.html": ("https://x.example/", "\ufeff one line"),
    }
    (tmp_path / "pages" / "sub").mkdir(parents=True)
    (tmp_path / "list").mkdir()
    listed = []
    for i, (name, (url, html)) in enumerate(pages.items()):
        (tmp_path / "pages" / ("sub" if i else "") / name).write_bytes(html.encode())
        at = f"2025-01-02T03:04:05.00000{i}+00:00"
        listed.append({"file": name, "run_id": i, "kind": "detail", "url": url, "attempt": 0, "captured_at": at})
    (tmp_path / "pages" / "other.html").write_text("not listed")
    (tmp_path / "list" / "1.json").write_text("\n".join(map(json.dumps, listed)))
    got = import_page_files(spark, str(tmp_path)).orderBy("run_id")
    assert [(r.url, r.html) for r in got.collect()] == list(pages.values())
    assert [r[0] for r in got.select(F.unix_micros("captured_at") % 1_000_000).collect()] == [0, 1, 2]


def test_page_files_are_found_whatever_their_name_and_depth(spark, tmp_path):
    # Made-up pages; Spark's own readers skip names that begin with '_' or '.'.
    names = ["_a.html", ".b.html", "c d%20é.html"]
    (tmp_path / "list").mkdir()
    for i, name in enumerate(names):
        folder = tmp_path.joinpath("pages", *["_deep"] * i)
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(f"page {i}")
    (tmp_path / "list" / "1.json").write_text("\n".join(json.dumps({"file": n, "run_id": i}) for i, n in enumerate(names)))
    got = import_page_files(spark, str(tmp_path)).orderBy("run_id").collect()
    assert [r.html for r in got] == ["page 0", "page 1", "page 2"]
