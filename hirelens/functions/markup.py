"""Reading stored job-board pages.

The tree rules follow a forgiving, non-validating HTML builder on top of the
standard library's ``html.parser``:

* tag and attribute names are case-insensitive; a repeated attribute keeps its
  last value and a value-less attribute reads as ``""``;
* ``<script>`` and ``<style>`` hold raw text only; comments hold no elements;
* void elements (``<br>``, ``<img>``, ...) close at once, no other end tag is
  implied, and an end tag with no open element of that name is ignored;
* the text of an element is its descendant text joined with no separator,
  character references decoded, leaving out comments, scripts, styles and
  template contents;
* a text node made only of ASCII white space reads as a single newline when it
  holds one, else as a single space (not inside ``<pre>`` or ``<textarea>``).

One call walks a page once and returns everything the crawl needs from it:
the first ``<title>`` text, the anchors' hrefs and, for posting pages, the
first ``<h1>``, the criteria texts and the description's child blocks.
Spark runs it per Arrow batch inside :mod:`hirelens.operators.pages`.

Nearly all pages are written plainly: lower-case names, double-quoted values, closed
comments. :func:`_read_plain` reads those several times faster by the same rules, and
leaves any page with other markup to the full parser.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from html import unescape
from html.parser import HTMLParser

from hirelens.functions.names import WHITE_SPACE

# Default class attribute of a criteria <span> (level, type, function, industry).
CRITERIA_CLASS = "description__job-criteria-text description__job-criteria-text--criteria"
# Default class attribute of the element holding the posting description.
DESCRIPTION_CLASS = (
    "show-more-less-html__markup show-more-less-html__markup--clamp-after-5 relative overflow-hidden"
)

# Elements that never take content and close as soon as they open.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
# Elements whose strings are not part of the surrounding text.
STRING_CONTAINERS = frozenset(["script", "style", "template"])
# Elements inside which white space is kept as written.
PRESERVE_WHITESPACE = frozenset(["pre", "textarea"])
ASCII_SPACE = " \n\t\f\r"


class _Capture:
    """Collects the text of one element while it is open."""

    __slots__ = ("kind", "parts")

    def __init__(self, kind: str):
        self.kind = kind
        self.parts: list[str] = []

    def text(self) -> str:
        return "".join(self.parts)


def _class_lists(one_or_more: str | Iterable[str]) -> frozenset[str]:
    """Class lists as a set, from one list or several."""
    return frozenset([one_or_more] if isinstance(one_or_more, str) else one_or_more)


class _TitleClosed(Exception):
    """Raised to stop reading once the first title is complete."""


class _PageWalker(HTMLParser):
    def __init__(
        self, fields: bool, criteria_class, description_class, title_only=False
    ):
        super().__init__(convert_charrefs=True)
        self.fields = fields
        self.title_only = title_only
        self.criteria_classes = _class_lists(criteria_class)
        self.description_classes = _class_lists(description_class)
        # Open elements: [name, captures opened by it, is_description].
        self.stack: list[list] = []
        self.active: list[_Capture] = []
        self.pending: list[str] = []
        self.title: _Capture | None = None
        self.h1: _Capture | None = None
        self.hrefs: list[str] = []
        self.criteria: list[_Capture] = []
        self.blocks: list[tuple[str | None, _Capture | None]] | None = None
        self.desc_depth = -1  # stack depth of the open description element

    # -- text nodes ---------------------------------------------------------
    def _string_kind(self) -> str:
        for name, _caps, _d in reversed(self.stack):
            if name in STRING_CONTAINERS:
                return name
        return "text"

    def _flush(self) -> None:
        if not self.pending:
            return
        data = "".join(self.pending)
        self.pending = []
        if not data:
            return
        if data.strip(ASCII_SPACE) == "" and not any(
            f[0] in PRESERVE_WHITESPACE for f in self.stack
        ):
            data = "\n" if "\n" in data else " "
        kind = self._string_kind()
        for cap in self.active:
            if cap.kind == kind:
                cap.parts.append(data)
        if self._at_description_child():
            self.blocks.append((None, data if kind == "text" else ""))

    def _at_description_child(self) -> bool:
        return self.desc_depth >= 0 and len(self.stack) == self.desc_depth + 1

    def _other_node(self) -> None:
        """A comment, declaration or processing instruction."""
        self._flush()
        if self._at_description_child():
            self.blocks.append((None, ""))

    # -- parser callbacks ---------------------------------------------------
    def handle_data(self, data):
        self.pending.append(data)

    def handle_comment(self, data):
        self._other_node()

    def handle_decl(self, decl):
        self._other_node()

    def handle_pi(self, data):
        self._other_node()

    def unknown_decl(self, data):
        if data.upper().startswith("CDATA["):
            self._flush()
            self.pending.append(data[len("CDATA["):])
            self._flush()
        else:
            self._other_node()

    def handle_starttag(self, tag, attrs):
        self._start(tag, attrs)
        if tag in VOID_ELEMENTS:
            self._pop_to(tag)

    def handle_startendtag(self, tag, attrs):
        self._start(tag, attrs)
        self._pop_to(tag)

    def handle_endtag(self, tag):
        self._flush()
        if tag in VOID_ELEMENTS:
            return
        self._pop_to(tag)

    def _start(self, tag, attrs):
        self._flush()
        values: dict[str, str] = {}
        for key, value in attrs:
            values[key] = "" if value is None else value
        if tag == "a" and "href" in values:
            self.hrefs.append(values["href"])
        caps: list[_Capture] = []
        own_kind = tag if tag in STRING_CONTAINERS else "text"
        is_desc = False
        if tag == "title" and self.title is None:
            self.title = _Capture(own_kind)
            caps.append(self.title)
        if self.fields:
            if self._at_description_child():
                block = _Capture(own_kind)
                self.blocks.append((tag, block))
                caps.append(block)
            if tag == "h1" and self.h1 is None:
                self.h1 = _Capture(own_kind)
                caps.append(self.h1)
            cls = values.get("class")
            if cls is not None:
                normal = " ".join(cls.split())
                if tag == "span" and normal in self.criteria_classes:
                    cap = _Capture(own_kind)
                    self.criteria.append(cap)
                    caps.append(cap)
                if self.blocks is None and normal in self.description_classes:
                    self.blocks = []
                    is_desc = True
        self.stack.append([tag, caps, is_desc])
        if is_desc:
            self.desc_depth = len(self.stack) - 1
        self.active.extend(caps)

    def _pop_to(self, tag) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                while len(self.stack) > i:
                    _name, caps, is_desc = self.stack.pop()
                    for cap in caps:
                        self.active.remove(cap)
                        if self.title_only and cap is self.title:
                            raise _TitleClosed()
                    if is_desc:
                        self.desc_depth = -1
                return

    def finish(self) -> None:
        self.close()
        self._flush()


# One attribute as plain pages write it, and one piece of a plain page: text up to a tag,
# comment or declaration. "odd" takes the rest of the page where anything else follows.
# Quantifiers that never need to give back what they took are possessive.
_NAME = r"[a-z][a-z0-9]*+(?:-[a-z0-9]++)*+"
_ATTRIBUTE = re.compile(rf'[ \t\n\r\f]+({_NAME})(?:="([^"]*)")?')
_ATTRIBUTES = rf'(?:[ \t\n\r\f]++{_NAME}(?:="[^"]*+")?+)*+'
_PIECE = re.compile(
    rf"""([^<]*+)(?:
      </(?P<end>{_NAME})>
      |<(?P<raw>script|style)(?:[ ]type="[^"]*")?>[^<]*(?:<(?!!--|/[ \t\n\r\f]*(?i:script|style))[^<]*)*</(?P=raw)>
      |<(?!(?:script|style)[^a-z0-9-])(?P<tag>{_NAME})({_ATTRIBUTES})[ \t\n\r\f]*(/?)>
      |(?P<other><!--(?!-|>)[^-]*(?:-[^-]+)*-->|<!(?i:doctype)[ ][^<>]*>)
      |(?P<odd>(?s:<.*)?)
    )""",
    re.VERBOSE,
)
# Elements whose contents follow rules of their own.
_SPECIAL = STRING_CONTAINERS | PRESERVE_WHITESPACE | frozenset("iframe noembed noframes noscript plaintext xmp".split())


def _read_plain(
    html: str,
    fields: bool,
    criteria_classes: frozenset,
    description_classes: frozenset,
    prose: list | None = None,
    anchors: bool = True,
) -> dict | None:
    """What :func:`parse_page` returns for a plainly written page; None for any other page.

    Adds the description's text to ``prose``, with a space for every tag and comment.
    """
    stack: list[str] = []
    active: list[tuple[int, list[str]]] = []  # depth of an open element and its text so far
    title = h1 = blocks = None
    hrefs: list[str] = []
    criteria: list[list[str]] = []
    child = -1  # stack depth at which the description's children stand, while it is open
    for text, end, raw, tag, attributes, slash, other, odd in _PIECE.findall(html):
        if text and (active or child >= 0):
            if "&" in text:
                text = unescape(text)
            if prose is not None and child >= 0:
                prose.append(text)
            if text and not text.strip(ASCII_SPACE):
                text = "\n" if "\n" in text else " "
            if text:
                for _, parts in active:
                    parts.append(text)
                if len(stack) == child:
                    blocks.append((None, [text]))
        if tag:
            if tag in _SPECIAL or (active and active[-1][1] is title):
                return None
            depth = len(stack)
            if prose is not None and child >= 0:
                prose.append(" ")
            if tag == "title" and title is None:
                title = []
                active.append((depth, title))
            if anchors and tag == "a" and "href" in attributes:
                href = dict(_ATTRIBUTE.findall(attributes)).get("href")
                if href is not None:
                    hrefs.append(unescape(href))
            if fields:
                if depth == child:
                    blocks.append((tag, []))
                    active.append((depth, blocks[-1][1]))
                if tag == "h1" and h1 is None:
                    h1 = []
                    active.append((depth, h1))
                if "class" in attributes and (blocks is None or tag == "span"):
                    classes = dict(_ATTRIBUTE.findall(attributes)).get("class")
                    if classes is not None:
                        classes = " ".join(unescape(classes).split())
                        if tag == "span" and classes in criteria_classes:
                            criteria.append([])
                            active.append((depth, criteria[-1]))
                        if blocks is None and classes in description_classes:
                            blocks = []
                            child = depth + 1
            stack.append(tag)
            if not slash and tag not in VOID_ELEMENTS:
                continue
            end = tag
        elif end:
            if end in VOID_ELEMENTS or end not in stack:
                if prose is not None and child >= 0:
                    prose.append(" ")
                continue
        elif other:
            if active and active[-1][1] is title:
                return None
            if prose is not None and child >= 0:
                prose.append(" ")
            if len(stack) == child:
                blocks.append((None, []))
            continue
        elif raw:
            if active or child >= 0:
                return None
            continue
        elif odd:
            return None
        else:
            break
        # Close the last open element of this name and all within it.
        while stack.pop() != end:
            pass
        depth = len(stack)
        while active and active[-1][0] >= depth:
            active.pop()
        if child > depth:
            child = -1
        elif prose is not None and child >= 0:
            prose.append(" ")
    out = {"title": None if title is None else "".join(title), "hrefs": hrefs}
    if fields:
        out["h1"] = None if h1 is None else "".join(h1)
        out["criteria"] = ["".join(c) for c in criteria] or None
        out["blocks"] = None if blocks is None else [{"tag": t, "text": "".join(parts)} for t, parts in blocks]
    return out


def _read_fully(
    html: str,
    fields: bool,
    criteria_classes: frozenset,
    description_classes: frozenset,
    prose: list | None = None,
    anchors: bool = True,
) -> dict:
    """What :func:`parse_page` returns, for any page; ``prose`` then holds the description's text."""
    kind = _PageWalker if prose is None else _ProseWalker
    walker = kind(fields, criteria_classes, description_classes)
    walker.feed(html)
    walker.finish()
    if prose is not None:
        prose[:] = walker.prose
    out = {
        "title": walker.title.text() if walker.title is not None else None,
        "hrefs": walker.hrefs if anchors else [],
    }
    if fields:
        out["h1"] = walker.h1.text() if walker.h1 is not None else None
        out["criteria"] = [c.text() for c in walker.criteria] if walker.criteria else None
        out["blocks"] = (
            None
            if walker.blocks is None
            else [
                {"tag": tag, "text": cap if tag is None else cap.text()}
                for tag, cap in walker.blocks
            ]
        )
    return out


def parse_title(html: str | None) -> str | None:
    """Text of the first ``<title>`` of a page, reading no further than its end."""
    walker = _PageWalker(False, CRITERIA_CLASS, DESCRIPTION_CLASS, title_only=True)
    try:
        if html:
            walker.feed(html)
        walker.finish()
    except _TitleClosed:
        pass
    return walker.title.text() if walker.title is not None else None


def parse_page(
    html: str | None,
    fields: bool = True,
    criteria_class: str | Iterable[str] = CRITERIA_CLASS,
    description_class: str | Iterable[str] = DESCRIPTION_CLASS,
    anchors: bool = True,
) -> dict:
    """Walk one page and return its title, hrefs and, with ``fields``, posting fields.

    Without ``anchors`` the hrefs are left out, which saves a fifth of the time on posting pages.

    Each class is one class list, or several of which any may mark the field.

    ``criteria`` is None when no criteria span matched and ``blocks`` is None when
    there is no description element; ``title`` and ``h1`` are None when absent.
    """
    rules = fields, _class_lists(criteria_class), _class_lists(description_class), None, anchors
    return _read_plain(html or "", *rules) or _read_fully(html or "", *rules)


# Class that marks criteria spans and description elements under every known layout.
LAYOUT_MARKS = {"criteria": CRITERIA_CLASS.split()[0], "description": DESCRIPTION_CLASS.split()[0]}


class _LayoutWalker(_PageWalker):
    """Notes the class lists of elements that carry a layout mark."""

    def __init__(self):
        super().__init__(False, CRITERIA_CLASS, DESCRIPTION_CLASS)
        self.layouts: dict[str, dict[str, None]] = {field: {} for field in LAYOUT_MARKS}

    def _start(self, tag, attrs):
        super()._start(tag, attrs)
        classes = (dict(attrs).get("class") or "").split()
        for field, mark in LAYOUT_MARKS.items():
            if mark in classes and (field != "criteria" or tag == "span"):
                self.layouts[field][" ".join(classes)] = None


def parse_layout(html: str | None) -> dict:
    """A page's title and, per field, the distinct class lists of the elements that may hold it."""
    walker = _LayoutWalker()
    if html:
        walker.feed(html)
    walker.finish()
    title = walker.title.text() if walker.title is not None else None
    return {"title": title} | {field: list(found) for field, found in walker.layouts.items()}


class _ProseWalker(_PageWalker):
    """Joins the description's text with a space for every tag and comment in it."""

    def __init__(self, fields=True, criteria_class=CRITERIA_CLASS, description_class=DESCRIPTION_CLASS):
        super().__init__(fields, criteria_class, description_class)
        self.prose: list[str] = []

    def _flush(self):
        if self.desc_depth >= 0 and self._string_kind() == "text":
            self.prose += self.pending
        super()._flush()

    def _gap(self, inside: bool) -> None:
        if inside and self.desc_depth >= 0:
            self.prose.append(" ")

    def _other_node(self):
        super()._other_node()
        self._gap(True)

    def _start(self, tag, attrs):
        inside = self.desc_depth >= 0
        super()._start(tag, attrs)
        self._gap(inside)

    def handle_endtag(self, tag):
        super().handle_endtag(tag)
        self._gap(True)


def parse_posting(
    html: str | None,
    criteria_class: str | Iterable[str] = CRITERIA_CLASS,
    description_class: str | Iterable[str] = DESCRIPTION_CLASS,
) -> dict:
    """What :func:`parse_page` returns with fields but no anchors, and ``prose`` from the same walk.

    That is the description as running text, with single spaces; None without one.
    """
    parts: list[str] = []
    rules = True, _class_lists(criteria_class), _class_lists(description_class), parts, False
    page = _read_plain(html or "", *rules) or _read_fully(html or "", *rules)
    return page | {"prose": None if page["blocks"] is None else re.sub(WHITE_SPACE, " ", "".join(parts))}


def parse_prose(html: str | None) -> dict:
    """A page's title and its description as running text, as :func:`parse_posting` reads them."""
    page = parse_posting(html)
    return {"title": page["title"], "description": page["prose"]}
