"""Visible text of web pages, laid out as a reader sees it.

A tree builder supplies the tags that authors leave out, rules decide which elements are visible,
and a renderer writes everything that is: blocks on lines of their own, paragraphs apart, lists with
markers and tables with aligned columns.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.pieces import bounded
from tunestar.sources.tables import read_input

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INVISIBLE = set(
    "head script style template noscript title iframe object canvas datalist audio video desc defs metadata annotation annotation-xml".split()
)
# Elements set apart by a blank line, and those that only start a new line.
APART = set("article blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
LINES = set(
    "address aside body caption dd details dialog div dt fieldset figcaption footer form header hgroup hr html legend li "
    "main nav option section summary tbody td tfoot th thead tr".split()
)
# An opening tag ends these elements if they are open, up to the nearest of the borders.
ENDS = (
    {tag: (("p",), ("button", "td", "th", "table")) for tag in (APART | LINES) - set("li dd dt option td th tr thead tbody tfoot caption html body".split())}
    | {"li": (("li",), ("ul", "ol"))}
    | {"dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",))}
    | {"td": (("td", "th"), ("table",)), "th": (("td", "th"), ("table",))}
    | {"tr": (("tr", "td", "th", "caption"), ("table",))}
    | {tag: (("thead", "tbody", "tfoot", "tr", "td", "th", "caption"), ("table",)) for tag in ("thead", "tbody", "tfoot")}
)
# An end tag ends no element outside of its cell, and one of a part of a table none outside of that table.
TABLE_PARTS = set("caption thead tbody tfoot tr td th".split())
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.IGNORECASE)
# Starts and ends of what the parser searches to its end: comments and marked sections.
SECTIONS = ((re.compile(r"<!--"), re.compile(r"--\s*>")), (re.compile(r"<!\["), re.compile(r"\]\s*-?-?\s*>")))
UNFINISHED_TAG = re.compile(r"<[a-zA-Z/!?]")
BLANKS = re.compile(r"[ \t\n\r\f]+")
# HTML allows no wider cells. Cells that reach into later rows keep their place free in as many columns.
WIDEST_CELL = 1000
# Lines are padded up to this many characters, so that one long cell doesn't widen every row of a long table.
WIDEST_PADDING = 2000


@dataclass
class Node:
    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    children: list[Node | str] = field(default_factory=list)

    def left_out(self) -> bool:
        """Whether neither the element nor anything in it is seen."""
        return self.tag in INVISIBLE or "hidden" in self.attributes or bool(NOT_SHOWN.search(self.attributes.get("style") or ""))

    def visible(self, inherited: bool) -> bool:
        """Whether the element's own text is seen; unlike elements left out, a hidden one can have visible children."""
        said = VISIBILITY.findall(self.attributes.get("style") or "")
        return said[-1].lower() == "visible" if said else inherited

    def span(self, attribute: str) -> int:
        number = re.match(r"\d{1,5}", self.attributes.get(attribute) or "")
        return max(int(number[0]), 1) if number else 1


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page, however incomplete its tags are."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        self.places: dict[str, list[int]] = defaultdict(list)  # of open elements in that list, by tag

    def _end(self, upto: int) -> None:
        for node in self.open[upto:]:
            self.places[node.tag].pop()
        del self.open[upto:]

    def _border(self, borders: tuple[str, ...]) -> int:
        return max((self.places[b][-1] for b in borders if self.places[b]), default=0)

    def _end_implied(self, tags: tuple[str, ...], borders: tuple[str, ...]) -> None:
        border = self._border(borders)
        inner = [self.places[t][bisect_right(self.places[t], border)] for t in tags if self.places[t] and self.places[t][-1] > border]
        if inner:
            self._end(min(inner))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html" or (tag == "body" and self.places[tag]):
            return
        if self.places["head"] and (tag == "body" or tag in APART or tag in LINES):
            self._end_implied(("head",), ())
        if tag in ENDS:
            self._end_implied(*ENDS[tag])
        if tag in ("td", "th") and self.open[-1].tag in ("table", "thead", "tbody", "tfoot"):
            self._add(Node("tr"))
        self._add(Node(tag, dict(attrs)), stays=tag not in VOID)

    def _add(self, node: Node, stays: bool = True) -> None:
        self.open[-1].children.append(node)
        if stays:
            self.places[node.tag].append(len(self.open))
            self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        borders = () if tag == "table" else ("table",) if tag in TABLE_PARTS else ("td", "th", "caption", "table")
        if tag not in ("html", "body") and self.places[tag] and self.places[tag][-1] > self._border(borders):
            self._end(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


class Page:
    """Text written in blocks; gaps are made only between texts, never before the first or after the last."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.gap = 0  # line ends due before the next text
        self.space = False  # whether a blank is due instead
        self.marker = ""

    def words(self, text: str) -> None:
        inner = BLANKS.sub(" ", text)
        if inner.startswith(" "):
            self.space, inner = True, inner[1:]
        if inner:
            after = inner.endswith(" ")
            self._write(inner[:-1] if after else inner)
            self.space = after

    def _write(self, text: str) -> None:
        if self.parts:
            self.parts.append("\n" * self.gap if self.gap else " " * self.space)
        self.parts += [self.marker, text]
        self.gap, self.space, self.marker = 0, False, ""

    def lines(self, gap: int) -> None:
        self.gap, self.space = max(self.gap, gap), False

    def layout(self, text: str) -> None:
        """Text whose own blanks count."""
        if text.strip():
            self._write(text)

    def text(self) -> str:
        return "".join(self.parts)


def align(rows: list[list[tuple[str, int, int]]]) -> str:
    """Rows of (text, columns spanned, rows spanned) as lines with each column as wide as its widest cell."""
    widths: dict[int, int] = {}
    free_from: dict[int, int] = {}  # the row from which a column is free of cells that began above
    placed, spanning = [], []
    for number, row in enumerate(rows):
        at, cells = 0, []
        for text, span, down in row:
            while free_from.get(at, 0) > number:
                at += 1
            if down > 1:
                free_from.update(dict.fromkeys(range(at, min(at + span, WIDEST_CELL)), number + down))
            lines = text.split("\n")
            cells.append((at, lines))
            if span == 1:
                widths[at] = max(widths.get(at, 0), *map(len, lines))
            else:
                spanning.append((at, span, max(map(len, lines))))
            at += span
        placed.append(cells)
    for at, span, wide in spanning:  # the last column that a cell spans takes what the others leave
        room = sum(widths[c] + 2 for c in range(at, at + span) if c in widths) - 2
        if wide > room:
            last = max((c for c in range(at, at + span) if c in widths), default=at)
            widths[last] = widths.get(last, 0) + wide - max(room, 0)
    starts, start = {}, 0
    for column in range(max((c[-1][0] for c in placed if c), default=-1) + 1):
        starts[column] = min(start, WIDEST_PADDING)
        start += widths[column] + 2 if column in widths else 0
    lines = []
    for cells in placed:
        for i in range(max((len(c) for _, c in cells), default=0)):
            line = ""
            for column, own in cells:
                if i < len(own) and own[i]:
                    line = line.ljust(starts[column])
                    line += ("  " if line and not line.endswith(" ") else "") + own[i]
            lines.append(line)
    return "\n".join(lines)


def render(root: Node) -> str:
    """The visible text below ``root``. The walk keeps its own stack, so any depth of nesting will do."""
    pages, tables, lists, pre, seen = [Page()], [], [], 0, [True]
    work: list[tuple[str, Node | str]] = [("enter", root)]
    while work:
        step, node = work.pop()
        if isinstance(node, str):
            if seen[-1]:
                pages[-1].layout(node) if pre else pages[-1].words(node)
            continue
        tag = node.tag
        cell = tag in ("td", "th") and tables
        gap = 2 if tag in APART else 1 if tag in LINES else 0
        if tag in ("ul", "ol") and (len(lists) > (step == "leave")):
            gap = 1  # a list within a list
        if step == "enter":
            if node.left_out():
                continue
            if tag == "br":
                pages[-1].gap += 1
                pages[-1].space = False
                continue
            if tag == "img":
                if node.visible(seen[-1]):
                    pages[-1].words(f" {node.attributes.get('alt') or ''} ")
                continue
            seen.append(node.visible(seen[-1]))
            if cell:
                pages.append(Page())
            elif gap:
                pages[-1].lines(gap)
            if tag in ("ul", "ol"):
                lists.append([tag, 0])
            elif tag == "li" and lists:
                lists[-1][1] += 1
                mark = f"{lists[-1][1]}. " if lists[-1][0] == "ol" else "- "
                pages[-1].marker = "  " * (len(lists) - 1) + mark
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag == "pre":
                pre += 1
            work.append(("leave", node))
            work += [("enter", child) for child in reversed(node.children)]
            continue
        seen.pop()
        if cell:
            text = pages.pop().text()
            if not tables[-1]:
                tables[-1].append([])
            tables[-1][-1].append((text, min(node.span("colspan"), WIDEST_CELL), node.span("rowspan")))
            continue
        if tag == "table":
            pages[-1].layout(align(tables.pop()))
        elif tag in ("ul", "ol"):
            lists.pop()
        elif tag == "li":
            pages[-1].marker = ""
        elif tag == "pre":
            pre -= 1
        if gap:
            pages[-1].lines(gap)
    return pages[0].text()


def page_text(html: str | None) -> str:
    """The visible text of a page; empty for null, empty and text-free pages. Comments without an end count as text."""
    html = html or ""
    for start, end in SECTIONS:
        last = max((found.end() for found in end.finditer(html)), default=0)
        html = html[:last] + start.sub("", html[last:])
    builder = TreeBuilder()
    markup, end, rest = html.rpartition(">")
    builder.feed(markup + end)
    builder.close()
    # No tag ends in the rest. The parser would look for an end from each start anew.
    builder.handle_data(unescape(UNFINISHED_TAG.split(rest, maxsplit=1)[0]))
    return render(builder.root)


def visible_text(html: Column | str) -> Column:
    """``page_text`` of each page, as a column."""

    @F.pandas_udf("string")
    def rendered(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([page_text(page) for some in bounded(pages) for page in some], dtype=object)

    return rendered(html)


def extract_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """The visible text of every page."""
    pages = read_input(spark, input_dir, "pages")
    return pages.select("page_id", "url", visible_text("html").alias("text"))
