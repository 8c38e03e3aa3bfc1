"""Plain text of web pages, laid out as a browser would show it."""

from __future__ import annotations

import re
import textwrap
from bisect import bisect_left
from collections import Counter
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.text import map_texts
from ledgerflow.sources.tables import read_feed

# Elements by how they lay out their content (HTML standard, section "Rendering").
HIDDEN = frozenset("head title script style template noscript iframe object audio video canvas svg datalist".split())
# What can stand in a head; anything else ends it.
IN_HEAD = frozenset("html head base basefont bgsound link meta title noscript noframes style script template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCK = SPACED | frozenset("""html body div section article aside nav header footer main address form fieldset legend
details summary dialog figcaption li dt dd tr td th caption thead tbody tfoot option center menu""".split())
# An opening tag on the left closes an open element on the right, unless a boundary lies between.
CELL, ROW, GROUP = ("td", "th"), ("tr",), ("thead", "tbody", "tfoot", "caption")
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "td": CELL, "th": CELL,
          "tr": CELL + ROW, **dict.fromkeys(GROUP, CELL + ROW + GROUP), "body": ("head",)}
BOUNDARY = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "option": ("select",)}
ENDS_PARAGRAPH = BLOCK - {"tr", "td", "th", "option", "thead", "tbody", "tfoot", "caption", "html", "body"}

_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
_BLANK = re.compile(r"[ \t\n\r\f]+")
# Longer lines of a cell are wrapped at blanks; only a longer word pushes the rest of its line.
WIDEST_COLUMN = 60


class Element:
    """An open element.  Blocks collect finished lines; inline ones write to their block.

    A ``hidden`` element hides all inside it; within an ``unseen`` one, others can be visible.
    """

    __slots__ = ("tag", "hidden", "unseen", "box", "lines", "inline", "gap", "number", "rows", "literal", "spans")

    def __init__(self, tag: str, parent: "Element | None", hidden: bool, unseen: bool = False, spans: tuple[int, int] = (1, 1)):
        self.tag, self.hidden, self.unseen, self.spans = tag, hidden, unseen, spans
        self.box = self if tag in BLOCK or parent is None else parent.box
        self.literal = tag in ("pre", "textarea") or parent is not None and parent.literal
        self.lines: list[str] = []
        self.inline: list[str] = []
        self.gap, self.number = False, 0
        self.rows: list = []

    def end_line(self) -> None:
        text = "".join(self.inline)
        self.inline = []
        if not self.literal:
            text = _BLANK.sub(" ", text).strip(" ")
        if text.strip():
            self.add(text.rstrip("\n").split("\n") if self.literal else [text])

    def add(self, lines: list[str], spaced: bool = False) -> None:
        if not lines:
            return
        if self.lines and (spaced or self.gap):
            self.lines.append("")
        self.gap = spaced
        if self.lines:
            self.lines.extend(lines)
        else:
            self.lines = lines


def span_of(value: str | None, most: int) -> int:
    """The columns or rows that a cell says it spans: 1 unless it names a number."""
    digits = (value or "").strip().lstrip("0")
    return min(int(digits[:6]), most) if digits.isascii() and digits.isdecimal() else 1


def wrapped(line: str) -> list[str]:
    """A line of a cell cut at blanks into lines of up to WIDEST_COLUMN characters."""
    return textwrap.wrap(line, WIDEST_COLUMN, break_long_words=False, break_on_hyphens=False) if len(line) > WIDEST_COLUMN else [line]


def table_lines(rows: list[list[tuple[list[str], tuple[int, int]]]]) -> list[str]:
    """Rows of cells (their lines, and the columns and rows they span) with aligned columns."""
    grid, taken = [], {}
    for row in rows:
        column, placed = 0, []
        for lines, (columns, deep) in row:
            while taken.get(column):
                column += 1
            placed.append((column, columns, [part for line in lines for part in wrapped(line)]))
            if deep > 1:
                taken.update({c: max(deep, taken.get(c, 0)) for c in range(column, column + columns)})
            column += columns
        taken = {c: left - 1 for c, left in taken.items() if left > 1}
        grid.append(placed)
    # Only columns in which a cell begins take up room.
    widths = dict.fromkeys(sorted({column for placed in grid for column, _, _ in placed}), 0)
    order = list(widths)
    for column, columns, lines in sorted((cell for placed in grid for cell in placed), key=lambda cell: cell[1]):
        own = order[bisect_left(order, column):bisect_left(order, column + columns)]
        wide = max((min(len(x), WIDEST_COLUMN) for x in lines), default=0)
        widths[own[-1]] += max(0, wide - sum(widths[c] + 2 for c in own) + 2)
    starts = dict(zip(order, accumulate((widths[c] + 2 for c in order), initial=0)))
    shown = []
    for placed in grid:
        for k in range(max((len(lines) for _, _, lines in placed), default=0)):
            line = ""
            for column, _, lines in placed:
                if k < len(lines) and lines[k]:
                    line = (line + "  " if line else "").ljust(starts[column]) + lines[k]
            shown.append(line.rstrip())
    return shown


class PageText(HTMLParser):
    """Builds the element tree of a page and lays out each element when it ends, so deep nesting
    needs no recursion."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", None, False)]
        self.count: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.close_to(len(self.open) - 1)
        if tag in CLOSES:
            self.close_open(CLOSES[tag], BOUNDARY.get(tag, ("table",)))
        if tag in ENDS_PARAGRAPH:
            self.close_open(("p",), ("td", "th", "li", "table", "button"))
        top = self.open[-1]
        if tag == "br":
            if not (top.hidden or top.unseen):
                top.box.inline.append("\n") if top.box.literal else top.box.end_line()
            return
        values = dict(attrs)
        style = values.get("style") or ""
        hidden = top.hidden or tag in HIDDEN or "hidden" in values or bool(_NOT_SHOWN.search(style))
        seen = _VISIBILITY.search(style)
        element = Element(tag, top, hidden, seen[1].lower() != "visible" if seen else top.unseen,
                          (span_of(values.get("colspan"), 1000), span_of(values.get("rowspan"), 65534)))
        if element.box is element:
            top.box.end_line()
        if tag not in VOID:
            self.open.append(element)
            self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag == "svg":
            self.close_to(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        if not self.count[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self.close_to(depth)
                return
            if self.open[depth].tag in CELL and tag not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html"):
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self.close_to(len(self.open) - 1)
        top = self.open[-1]
        if not (top.hidden or top.unseen):
            top.box.inline.append(data)

    def close_open(self, tags: tuple[str, ...], boundary: tuple[str, ...]) -> None:
        """End the outermost open element of ``tags`` above the nearest boundary, if there is one."""
        if not any(self.count[tag] for tag in tags):
            return
        found = 0
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in boundary:
                break
            if self.open[depth].tag in tags:
                found = depth
                if tags == ("p",):
                    break
        if found:
            self.close_to(found)

    def close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            self.count[element.tag] -= 1
            self.lay_out(element)

    def lay_out(self, element: Element) -> None:
        if element.box is not element or element.hidden:
            return
        element.end_line()
        parent, tag, lines = self.open[-1].box, element.tag, element.lines
        parent.end_line()
        if tag in CELL and parent.tag == "tr":
            parent.rows.append((lines, element.spans))
        elif tag in ("tr", "thead", "tbody", "tfoot") and parent.tag in ("table", "thead", "tbody", "tfoot"):
            parent.rows.extend([element.rows] if tag == "tr" else element.rows)
            parent.add(lines)
        elif tag == "li":
            parent.number += 1
            mark = f"{parent.number}. " if parent.tag == "ol" else "- "
            parent.add([(" " * len(mark) if k else mark) + x if x else x for k, x in enumerate(lines)])
        else:
            if element.rows:
                element.add(table_lines(element.rows if tag != "tr" else [element.rows]))
            parent.add(element.lines, tag in SPACED and parent.tag != "li")

    def text(self) -> str:
        self.close()
        self.close_to(1)
        self.open[0].end_line()
        return "\n".join(self.open[0].lines)


def page_text(html: str | None) -> str:
    """The visible text of a page; empty for a null or empty one."""
    page = PageText()
    page.feed(html or "")
    return page.text()


def extract_text(pages: DataFrame) -> DataFrame:
    """Add the laid-out ``text`` of each page of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks begin on lines of their own, with a blank line around paragraphs, headings, lists and
    tables; list items carry their mark, and table cells align in columns.  Scripts, styles and
    elements hidden by attribute or inline style leave no text.  One row per input row; other
    columns are ignored, and a null page has an empty text.
    """
    def work(batch, html):
        for first in range(0, batch.num_rows, 200):
            texts = pa.array([page_text(h.as_py()) for h in html.slice(first, 200)], pa.string())
            own = [batch.column(i).slice(first, 200) for i in range(2)]
            yield pa.RecordBatch.from_arrays([*own, texts], ["page_id", "url", "text"])

    return map_texts(pages.select("page_id", "url", "html"), work, "page_id bigint, url string, text string", "html")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(read_feed(spark, tables_dir, "pages"))
