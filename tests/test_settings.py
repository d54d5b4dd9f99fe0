"""Builds under other settings, and their differences from the usual build."""

import pandas as pd
import pytest

from hirelens.functions import markup
from hirelens.plans import settings
from hirelens.plans.crawl import Crawl, Settings

SEARCH = "https://board.example/find?words={q}&all=1"
CARD = '<a href="/jobs/view/data-analyst-at-{c}-{i}?ref=1">x</a>'


def page(title, criteria_class, description_class):
    return (
        f'<title>{title}</title><h1>Data Analyst</h1><span class="{criteria_class}">Senior</span>'
        f'<div class="{description_class}"><p>SQL and experience</p><p>a degree</p></div>'
    )


@pytest.fixture
def pages(spark):
    """A made-up crawl of one run: a usual page, a redesigned one and one that the fourth try got."""
    links = {c: f"/jobs/view/data-analyst-at-{c}-1000000{i:03d}" for i, c in enumerate(["usual", "new", "late", "gone"])}
    usual = (markup.CRITERIA_CLASS, markup.DESCRIPTION_CLASS)
    compact = (f"{markup.CRITERIA_CLASS} is-compact", markup.DESCRIPTION_CLASS.replace(" relative", ""))
    anchors = "".join(f'<a href="{link}?ref=1">x</a>' for link in links.values())
    rows = [(SEARCH.replace("{q}", "data%20analyst"), 0, "search", f"<title>Jobs</title>{anchors}")]
    rows += [(links["usual"], 0, "detail", page("Usual hiring", *usual)), (links["new"], 0, "detail", page("New hiring", *compact))]
    rows += [(links["late"], i, "detail", "<title>Sign Up | LinkedIn</title>") for i in range(3)]
    rows += [(links["late"], 3, "detail", page("Late hiring", *usual))]
    rows += [(links["gone"], 0, "detail", "<title>Page not found | JobBoard</title>")]
    frame = pd.DataFrame(rows, columns=["url", "attempt", "kind", "html"]).assign(run_id=1, captured_at=pd.Timestamp("2025-01-01"))
    captures = spark.createDataFrame(frame).selectExpr("run_id", "kind", "url", "int(attempt) attempt", "captured_at", "html")
    runs = spark.createDataFrame([], "run_id long, started_at timestamp, ended_at timestamp")
    searches = spark.createDataFrame([(1, "Data Analyst", 10)], "run_id long, keyword string, scroll_steps int")

    def crawl(chosen: Settings) -> Crawl:
        made = Crawl.over(spark, runs, searches, captures)
        made.settings = chosen
        return made

    return crawl


def test_every_setting_takes_effect(pages):
    usual = {r["company"]: r for r in pages(Settings(template=SEARCH)).postings.collect()}
    assert set(usual) == {"Usual", "New", "Page not found | JobBoard"}
    assert (usual["New"]["level"], usual["New"]["descriptions"]) == (None, None)

    wider = Settings(SEARCH, *[getattr(settings.WIDER, f) for f in list(Settings.__dataclass_fields__)[1:]])
    built = {r["company"]: r for r in settings.build_with(pages(wider)).collect()}
    assert set(built) == {"Usual", "New", "Late"}
    assert all((r["level"], r["sql"], r["degree"]) == ("Senior", "•SQL and experience\n", "•a degree\n") for r in built.values())
    assert list(built["New"].asDict())[-3:] == ["experience", "sql", "link"]

    changes = settings.differences(pages(Settings(template=SEARCH)).postings, settings.build_with(pages(wider))).collect()
    seen = {(r["link"].split("-")[-2], r["change"], r["field"], r["old_value"], r["new_value"]) for r in changes}
    text = "SQL and experience\na degree\n"
    assert seen == {
        ("late", "added", "", None, None), ("gone", "removed", "", None, None), ("new", "changed", "level", None, "Senior"),
        ("new", "changed", "descriptions", None, text), ("new", "changed", "degree", None, "•a degree\n"),
        ("new", "changed", "experience", None, "•SQL and experience\n"),
    }


def test_usual_settings_give_the_usual_build(spark, tiny):
    assert settings.compare_settings(spark, tiny, Settings()).count() == 0
    with_sql = settings.rebuild_with_settings(spark, tiny, Settings(terms=settings.WIDER.terms))
    usual = Crawl(spark, tiny).postings
    assert sorted(map(tuple, with_sql.drop("sql").collect()), key=repr) == sorted(map(tuple, usual.collect()), key=repr)
    assert settings.compare_settings(spark, tiny).count() > 0
