"""Properties of the page reader on generated markup (made up for the tests)."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from hirelens.functions import markup
from hirelens.functions.names import WHITE_SPACE

PIECES = st.sampled_from(
    [
        "<title>", "</title>", "<h1>", "</h1>", "<p>", "</p>", "<br>", "<ul>", "<li>", "</ul>",
        "<script>", "</script>", "<!--", "-->", "&amp;", "&#8226;", "\n", "  ", "Sign Up | LinkedIn",
        '<a href="/jobs/view/x-1234567890?a=1">', "</a>", "<A HREF='/B'>", "<TITLE>",
        f'<span class="{markup.CRITERIA_CLASS}">', "</span>",
        f'<div class="{markup.DESCRIPTION_CLASS}">', "</div>", "text", "é", "<",
    ]
)
PAGES = st.lists(PIECES, max_size=40).map("".join)
PLAIN_PIECES = st.sampled_from(
    [
        "<title>", "</title>", "<h1>", "</h1>", "<p>", "</p>", "<br>", "<br/>", "</br>", "<ul>", "</ul>", "<p />",
        "<!-- a -->", "<!DOCTYPE html>", "<script>'</p>'</script>", "&amp;", "&nbsp", "&#1;", "\n", "  ", "text", "é",
        '<a href="/a?x=1&amp;y=2" class="b">', '<a data-href="/b" disabled>', '<a href>', "</a>", "</span>", "</div>",
        f'<span id="1" class=" {markup.CRITERIA_CLASS}">', f'<div class="{markup.DESCRIPTION_CLASS}">', "<pre>", "&",
    ]
)
PLAIN_PAGES = st.lists(PLAIN_PIECES, max_size=40).map("".join)
RULES = frozenset([markup.CRITERIA_CLASS]), frozenset([markup.DESCRIPTION_CLASS])


@settings(max_examples=300, deadline=None)
@given(PAGES)
def test_title_reader_agrees_with_full_parse(html):
    full = markup.parse_page(html)
    assert markup.parse_title(html) == full["title"]
    assert markup.parse_page(html, fields=False)["hrefs"] == full["hrefs"]


@settings(max_examples=300, deadline=None)
@given(PAGES)
def test_parse_shapes(html):
    got = markup.parse_page(html)
    assert got["title"] is None or isinstance(got["title"], str)
    assert all(isinstance(h, str) for h in got["hrefs"])
    if got["criteria"] is not None:
        assert got["criteria"] and all(isinstance(c, str) for c in got["criteria"])
    if got["blocks"] is not None:
        assert all(b["tag"] is None or b["tag"] == b["tag"].lower() for b in got["blocks"])


@settings(max_examples=1500, deadline=None)
@given(st.one_of(PAGES, PLAIN_PAGES), st.booleans())
def test_plain_reader_agrees_with_full_parser(html, fields):
    plain = markup._read_plain(html, fields, *RULES)
    assert plain is None or plain == markup._read_fully(html, fields, *RULES)


@settings(max_examples=500, deadline=None)
@given(PLAIN_PAGES)
def test_plain_running_text_agrees_with_full_parser(html):
    walker = markup._ProseWalker()
    walker.feed(html)
    walker.finish()
    text = re.sub(WHITE_SPACE, " ", "".join(walker.prose))
    assert markup.parse_prose(html)["description"] == (None if walker.blocks is None else text)
