"""Extracting review records from one page of review HTML.

A record is an element matching the record selector (by default a ``div`` whose class
list holds ``review``) outside scripts, styles and comments. Each field comes from the
record's first matching descendant in document order: text fields as their text with
tags dropped, entities decoded and outer white space trimmed; attribute fields as the
attribute's value; ratings as numbers (null when not numeric, e.g. ``N/A``); the date
as ISO 8601 rounded to the nearest minute (30 seconds round up). Unclosed tags close
at their parent's end. Missing fields are null.

Pages in plain markup are read tag by tag with one pattern; any other page goes to the
standard library's ``html.parser``, which gives the same elements, only slower.
``extract_review_batches`` runs over Arrow batches of pages inside Spark tasks.
"""

from __future__ import annotations

import datetime as dt
import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle

# Elements that never have content, so they are never left open.
VOID_TAGS = frozenset(["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
                       "param", "source", "track", "wbr"])
# Elements whose text is not page text.
RAW_TEXT_TAGS = frozenset(["script", "style"])

# A tag in small letters whose values are quoted.
_PLAIN_TAG = re.compile(r'<(/?)([a-z][a-z0-9]*)((?:[ \t\n]+[a-z][a-z0-9-]*="[^"<>]*")*)[ \t\n]*(/?)>')
_PLAIN_ATTR = re.compile(r'([a-z][a-z0-9-]*)="([^"]*)"')
# Elements in which tags may count as text.
_OPAQUE_TAGS = RAW_TEXT_TAGS | {"iframe", "noembed", "noframes", "noscript", "plaintext", "textarea", "title", "xmp"}

_NUMBER = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")
_INTEGER = re.compile(r"^[+-]?\d+$")
_INT64_MAX = 2 ** 63 - 1
# Characters of pages whose records are sent on together.
PAGE_CHARS = 1 << 22


@dataclass(frozen=True)
class Selector:
    """Matches an element by tag and/or class, and reads its text or an attribute."""
    tag: str | None = None
    css_class: str | None = None
    attr: str | None = None


@dataclass(frozen=True)
class ReviewMarkup:
    """Where the 14 review fields live in the page markup."""
    record_tag: str = "div"
    record_class: str = "review"
    id_attr: str = "data-id"
    fields: dict = field(default_factory=lambda: {
        "review_date": Selector(tag="time", attr="datetime"),
        "review_title": Selector(css_class="title"),
        "reviewer_name": Selector(css_class="reviewer"),
        "review": Selector(css_class="body"),
        "response": Selector(css_class="response"),
        "campus": Selector(css_class="campus"),
        "course": Selector(css_class="course"),
        "deep_link_path": Selector(tag="a", css_class="permalink", attr="href"),
        "deep_link_target": Selector(tag="a", css_class="permalink", attr="data-target"),
        "rate_curriculum": Selector(css_class="rate-curriculum"),
        "rate_instructors": Selector(css_class="rate-instructors"),
        "rate_job_assistance": Selector(css_class="rate-job-assistance"),
        "rate_overall_experience": Selector(css_class="rate-overall"),
    })


DEFAULT_MARKUP = ReviewMarkup()
TEXT_FIELDS = ("review_title", "reviewer_name", "review", "response", "campus", "course",
               "deep_link_path", "deep_link_target")
RATING_FIELDS = ("rate_curriculum", "rate_instructors", "rate_job_assistance", "rate_overall_experience")


NO_CLASSES: frozenset = frozenset()


class _Node:
    __slots__ = ("tag", "attrs", "classes", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.classes = frozenset(attrs["class"].split()) if attrs.get("class") else NO_CLASSES
        self.children: list = []


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {})
        self.stack = [self.root]

    @staticmethod
    def _attrs(pairs) -> dict:
        out: dict = {}
        for k, v in pairs:
            out.setdefault(k, "" if v is None else v)
        return out

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...>``, which browsers take for a comment."""
        end = self.rawdata.find(">", i + 3)
        return end + 1 if end >= 0 else -1

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, self._attrs(attrs))
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(_Node(tag, self._attrs(attrs)))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def _text(node: _Node) -> str:
    parts: list[str] = []
    todo = [node]
    while todo:
        n = todo.pop()
        if isinstance(n, str):
            parts.append(n)
        elif n.tag not in RAW_TEXT_TAGS:
            todo.extend(reversed(n.children))
    return "".join(parts)


def _matches(node: _Node, sel: Selector) -> bool:
    return (sel.tag is None or node.tag == sel.tag) and (sel.css_class is None or sel.css_class in node.classes)


def _descendants(node: _Node):
    todo = list(reversed(node.children))
    while todo:
        n = todo.pop()
        if isinstance(n, _Node):
            yield n
            todo.extend(reversed(n.children))


def _records(root: _Node, markup: ReviewMarkup):
    for n in _descendants(root):
        if n.tag in RAW_TEXT_TAGS:
            continue
        if n.tag == markup.record_tag and markup.record_class in n.classes:
            yield n


def _number(text):
    if text is None:
        return None
    t = text.strip()
    return float(t) if _NUMBER.match(t) else None


def _integer(text):
    if text is None:
        return None
    t = text.strip()
    if len(t) > 100 or not _INTEGER.match(t):
        return None
    v = int(t)
    return v if -_INT64_MAX - 1 <= v <= _INT64_MAX else None


def _minute(text):
    if text is None:
        return None
    try:
        t = dt.datetime.fromisoformat(text.strip())
        t = t.replace(tzinfo=None) + dt.timedelta(seconds=30)
    except (ValueError, OverflowError):
        return None
    return t.replace(second=0, microsecond=0)


def _parse_plain(html: str) -> _Node | None:
    """The page's elements if all its markup is plain."""
    root = _Node("#root", {})
    stack, at, attrs_of = [root], 0, {"": {}}
    while (start := html.find("<", at)) >= 0:
        if start > at:
            text = html[at:start]
            stack[-1].children.append(text if stack[-1].tag in RAW_TEXT_TAGS else unescape(text))
        if html.startswith("<!-- ", start):
            at = html.find("--", start + 5) + 3
            if html[at - 3:at] != "-->":
                return None
            continue
        found = _PLAIN_TAG.match(html, start)
        if not found:
            return None
        closing, tag, text, single = found.groups()
        at = found.end()
        if closing:
            if text or single:
                return None
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
            continue
        if tag in _OPAQUE_TAGS and not (tag in RAW_TEXT_TAGS and html.startswith(f"</{tag}>", html.find("<", at))):
            return None
        attrs = attrs_of.get(text)
        if attrs is None:
            # entities in values have rules of their own
            attrs = attrs_of[text] = (_parse_any(found[0]).children[0].attrs if "&" in text
                                      else dict(reversed(_PLAIN_ATTR.findall(text))))  # the first of a name counts
        node = _Node(tag, attrs)
        stack[-1].children.append(node)
        if not single and tag not in VOID_TAGS:
            stack.append(node)
    if at < len(html):
        stack[-1].children.append(unescape(html[at:]))
    return root


def _parse(html: str) -> _Node:
    return _parse_plain(html) or _parse_any(html)


def _parse_any(html: str) -> _Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def parse_reviews(html: str | None, markup: ReviewMarkup = DEFAULT_MARKUP) -> list[tuple]:
    """The review records of one page as tuples of the 14 fields, in document order."""
    if not html:
        return []
    out = []
    sels = markup.fields
    # by class, so that an element is held against few selectors
    wanted: dict = {None: []}
    for name, sel in sels.items():
        wanted.setdefault(sel.css_class, []).append((name, sel))
    for rec in _records(_parse(html), markup):
        found: dict = {}
        for d in _descendants(rec):
            for css_class in (None, *d.classes):
                for name, sel in wanted.get(css_class, ()):
                    if name not in found and _matches(d, sel):
                        found[name] = d
            if len(found) == len(sels):
                break

        def value(name):
            node = found.get(name)
            if node is None:
                return None
            sel = sels[name]
            if sel.attr is not None:
                return node.attrs.get(sel.attr)
            return _text(node).strip()

        out.append((
            _integer(rec.attrs.get(markup.id_attr)),
            _minute(value("review_date")),
            *[value(f) for f in TEXT_FIELDS],
            *[_number(value(f)) for f in RATING_FIELDS],
        ))
    return out


REVIEW_ARROW_FIELDS = [
    ("review_id", pa.int64()), ("review_date", pa.timestamp("us")),
    *[(f, pa.string()) for f in TEXT_FIELDS],
    *[(f, pa.float64()) for f in RATING_FIELDS],
]


def extract_review_batches(batches: Iterator[pa.RecordBatch], html_col: str,
                           markup: ReviewMarkup = DEFAULT_MARKUP) -> Iterator[pa.RecordBatch]:
    """Arrow batches of pages in; one row per record out, with the page's other
    columns, the 1-based ``ordinal`` within the page and the 14 fields. Records leave as soon
    as their pages come to a few MB, so that a task holds few of them."""
    for batch in batches:
        keys = [n for n in batch.schema.names if n != html_col]
        pages = batch.column(html_col)
        start, chars, records = 0, 0, []
        for i in range(batch.num_rows):
            html = pages[i].as_py()
            records.extend((i - start, k, *rec) for k, rec in enumerate(parse_reviews(html, markup), start=1))
            chars += len(html or "")
            if chars >= PAGE_CHARS or i == batch.num_rows - 1:
                take, *cols = zip(*records) if records else [()] * (2 + len(REVIEW_ARROW_FIELDS))
                idx = pa.array(take, pa.int64())
                types = [("ordinal", pa.int64()), *REVIEW_ARROW_FIELDS]
                arrays = [batch.column(k).slice(start).take(idx) for k in keys] + [pa.array(c, t) for c, (_, t) in zip(cols, types)]
                yield pa.RecordBatch.from_arrays(arrays, names=keys + [n for n, _ in types])
                start, chars, records = i + 1, 0, []


def record_markers(html: str, markup: ReviewMarkup = DEFAULT_MARKUP) -> Iterator[set[str]]:
    """For each record of a page, its elements as ``tag.class``, or the tag without a class."""
    for rec in _records(_parse(html), markup):
        yield {f"{d.tag}.{c}" if c else d.tag for d in _descendants(rec) for c in d.classes or [""]}


def count_markers_in_batches(batches: Iterator[pa.RecordBatch], html_col: str) -> Iterator[pa.RecordBatch]:
    """Arrow batches of pages in; per file, how many records hold each marker, and under a
    null marker how many records there are."""
    for batch in batches:
        counts: Counter = Counter()
        for name, html in zip(batch.column("file_name"), batch.column(html_col)):  # one page's text at a time
            name = name.as_py()
            for markers in record_markers(html.as_py()):
                counts.update((name, marker) for marker in [None, *markers])
        names, markers = zip(*counts) if counts else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(markers, pa.string()), pa.array(counts.values(), pa.int64())],
                                         names=["file_name", "marker", "records"])


class ReviewsTableFunction:
    """SQL table function: the review records of one HTML value (no rows for null or
    empty input), as ``ordinal`` plus the 14 fields."""

    def eval(self, html: str | None):
        for k, rec in enumerate(parse_reviews(html), start=1):
            yield (k, *rec)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
