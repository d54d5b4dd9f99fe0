"""The page reader on small hand-written pages (all markup made up for the tests)."""

import pytest

from hirelens.functions import markup

CRIT = markup.CRITERIA_CLASS
DESC = markup.DESCRIPTION_CLASS


def page(body: str, title: str | None = "Acme hiring Analyst in Paris | JobBoard") -> str:
    head = f"<title>{title}</title>" if title is not None else ""
    return f"<html><head>{head}</head><body>{body}</body></html>"


def test_title_h1_and_missing_parts():
    got = markup.parse_page(page("<h1></h1>"))
    assert got["title"] == "Acme hiring Analyst in Paris | JobBoard"
    assert got["h1"] == ""
    assert got["criteria"] is None
    assert got["blocks"] is None
    none = markup.parse_page(page("<p>x</p>", title=None))
    assert none["title"] is None and none["h1"] is None


def test_first_title_and_first_h1_win():
    html = "<title>A</title><title>B</title><h1> One</h1><h1>Two</h1>"
    got = markup.parse_page(html)
    assert got["title"] == "A"
    assert got["h1"] == " One"
    assert markup.parse_title(html) == "A"


def test_entities_are_decoded_and_scripts_comments_skipped():
    html = page("<h1>R&amp;D <!-- hidden --><script>var p='</p>';</script>Lead</h1>")
    assert markup.parse_page(html)["h1"] == "R&D Lead"


def test_anchor_hrefs_in_document_order_with_last_repeated_attribute():
    html = page('<a href="/a?x=1&amp;y=2">1</a><a>no href</a><a href="/b" href="/c">2</a>')
    assert markup.parse_page(html, fields=False)["hrefs"] == ["/a?x=1&y=2", "/c"]


def test_criteria_need_the_exact_class_list():
    spans = (
        f'<span class="{CRIT}">\n  Mid-Senior level\n</span>'
        f'<span class="{CRIT} extra">Ignored</span>'
        f'<span class="{CRIT}">Full-time</span>'
    )
    assert markup.parse_page(page(spans))["criteria"] == ["\n  Mid-Senior level\n", "Full-time"]


def test_description_children_keep_text_nodes_and_lists():
    body = (
        f'<div class="{DESC}">\n  <p>Intro</p><br><ul><li>SQL</li><li>5 years experience</li></ul>'
        "tail</div>"
    )
    blocks = markup.parse_page(page(body))["blocks"]
    assert blocks == [
        {"tag": None, "text": "\n"},
        {"tag": "p", "text": "Intro"},
        {"tag": "br", "text": ""},
        {"tag": "ul", "text": "SQL5 years experience"},
        {"tag": None, "text": "tail"},
    ]


def test_unclosed_tags_and_stray_end_tags():
    body = f'<div class="{DESC}"><p>one<p>two</span></div>'
    blocks = markup.parse_page(page(body))["blocks"]
    assert blocks[0]["tag"] == "p"
    assert blocks[0]["text"] == "onetwo"


def test_empty_page():
    got = markup.parse_page("")
    assert got["title"] is None and got["hrefs"] == [] and got["blocks"] is None


def test_usual_pages_are_read_without_the_full_parser():
    html = "<!DOCTYPE html>" + page(
        "<script>var p='</p>';</script><!-- card --><h1>Analyst</h1><img src=\"/x.png\"/>"
        f'<span class="{CRIT}">Full-time</span><div class="{DESC}"><p>R&amp;D</p><br>tail</div>'
    )
    rules = True, frozenset([CRIT]), frozenset([DESC])
    assert markup._read_plain(html, *rules) == markup._read_fully(html, *rules)
    assert markup._read_plain(html + "<P>", *rules) is None


@pytest.mark.parametrize("odd", ["", "<P>"])
def test_hrefs_can_be_left_out(odd):
    html = page(f'<a href="/a">x</a><h1>Analyst</h1>{odd}')
    full = markup.parse_page(html)
    assert full["hrefs"] == ["/a"]
    assert markup.parse_page(html, anchors=False) == full | {"hrefs": []}


@pytest.mark.parametrize("piece", ["<script>", "<style>", "<!--", "<a b", '<a b="', "<a", "</", "<p><script>x"])
def test_broken_pages_are_given_up_early(piece):
    # Long pages of unclosed markup, made up for the test; looking for every end anew would take minutes.
    assert markup._read_plain(piece * 100_000, True, frozenset([CRIT]), frozenset([DESC])) is None
