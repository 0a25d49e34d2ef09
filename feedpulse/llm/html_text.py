"""Readable text of whole web pages, laid out as a browser would show it.

A page's tags are built into a tree, with the end tags and table rows that
HTML lets authors leave out. Rendering skips what is not visible and keeps the
layout: blocks on lines of their own, blank lines around paragraphs, list
markers, preformatted text, and table cells in aligned columns. Rows with long
or tall cells, as in pages laid out by tables, have their cells one below the
other instead, so that a text is never much longer than its page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Never shown, or shown only by programs.
INVISIBLE = frozenset("script style template noscript noframes iframe object audio video canvas datalist title desc metadata defs symbol".split())
#: Blocks with a blank line around them, and blocks that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
LINES = SPACED | frozenset("address article aside body dd details div dt fieldset footer form header hr html legend li "
                           "main nav section summary tr caption option text".split())
#: An opening tag ends these open elements, but none outside the given ones.
CELLS, ROWS = frozenset(("td", "th")), frozenset(("tr", "td", "th"))
ENDS = {
    "li": (frozenset(("li",)), frozenset(("ul", "ol", "menu"))),
    "dt": (frozenset(("dt", "dd")), frozenset(("dl",))), "dd": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "td": (CELLS, frozenset(("table",))), "th": (CELLS, frozenset(("table",))),
    "tr": (ROWS, frozenset(("table",))), "option": (frozenset(("option",)), frozenset(("select",))),
    **{part: (ROWS | {"thead", "tbody", "tfoot", "caption"}, frozenset(("table",))) for part in ("thead", "tbody", "tfoot")},
}
#: Text directly inside these stands before the table.
TABLE_PARTS = frozenset("table thead tbody tfoot tr".split())
#: What media queries are held against: a wide screen with a mouse, and sizes in pixels.
SCREEN = {"orientation": "landscape", "hover": "hover", "any-hover": "hover", "pointer": "fine", "any-pointer": "fine",
          "prefers-color-scheme": "light", "scripting": "enabled", "update": "fast", "display-mode": "browser"}
SCREEN_SIZE = {"width": 1280, "height": 800}
PIXELS = {"px": 1, "em": 16, "rem": 16, "": 1}
#: Cells stand side by side while their lines are at most so long and so many; a cell spans at most so many columns.
WIDE, TALL, SPAN = 40, 8, 100
#: Deeper elements become children of the last one allowed, as browsers do it.
MAX_DEPTH = 200


class Tree(HTMLParser):
    """Elements as lists [tag, attributes, child, child ...]; texts are strings."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open = [["html", {}]]
        self.styles: dict[str, set[str]] = {}
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in ("html", "head", "body"):  # what a head may hold is invisible by itself; all else is in the body
            return
        if tag in LINES and tag not in ("tr", "caption", "option"):
            self._end({"p"}, {"td", "th", "table", "button"})
        if tag in ENDS:
            while self._end(*ENDS[tag]):
                pass
        if tag in CELLS and self.open[-1][0] in ("table", "thead", "tbody", "tfoot"):
            self.handle_starttag("tr", [])
        element = [tag, {k: v or "" for k, v in attributes}]
        self.open[-1].append(element)
        if tag not in VOID and len(self.open) < MAX_DEPTH:
            self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, set() if tag in ("table", "td", "th", "tr") else {"td", "th", "table"} - {tag})

    def handle_data(self, text: str) -> None:
        if self.open[-1][0] == "style" and is_on_screen(self.open[-1][1].get("media", "")):
            for name, shown in shown_by_style(text).items():
                self.styles.setdefault(name, set()).update(shown)
        if self.open[-1][0] in TABLE_PARTS and text.strip():
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] == "table":
                    self.open[depth - 1].insert(-1, text)
                    return
        self.open[-1].append(text)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def _end(self, tags: set, within: set) -> bool:
        """Close the innermost open element among the tags, and all inside it; false if there is none."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in tags:
                del self.open[depth:]
                return True
            if self.open[depth][0] in within:
                break
        return False


def shown_as(style: str) -> set[str]:
    """What a style says about being seen: none, hidden and visible.

    ``none`` takes away an element with all inside it; what is inside a
    ``hidden`` one can be ``visible`` again.
    """
    found = re.findall(r"(?<![\w-])(?:display\s*:\s*(none)|visibility\s*:\s*(hidden|collapse|visible))", style.lower())
    return {none or seen.replace("collapse", "hidden") for none, seen in found}


def shown_by_style(css: str) -> dict[str, set[str]]:
    """Selectors that a style sheet hides or shows on a screen, as ``shown_as``."""
    css = re.sub(r"/\*.*?(?:\*/|\Z)|\"[^\"\n]*\"|'[^'\n]*'", " ", css, flags=re.S)
    names, blocks = {}, []
    for part, mark in re.findall(r"([^{};]*)([{};])", css + "}"):
        if mark == "{":
            blocks.append(part.strip().lower())
            continue
        if blocks and (shown := shown_as(part)) and all(map(applies, blocks[:-1])):
            for name in blocks[-1].split(","):
                names.setdefault(name.strip(), set()).update(shown)
        if mark == "}" and blocks:
            blocks.pop()
    return names


def applies(rule: str) -> bool:
    """Whether the style rules inside an at-rule hold for whole pages on a screen."""
    if rule.startswith("@media"):
        return is_on_screen(rule[len("@media"):])
    return bool(re.match(r"@layer\b|@supports\b(?!\s*not\b)", rule))


def is_on_screen(media: str) -> bool:
    """Whether one of the media queries, separated by commas, holds for a screen."""
    return not media.strip() or any(map(_query_holds, media.lower().split(",")))


def _query_holds(query: str) -> bool:
    features = [_feature_holds(f) for f in re.findall(r"\(([^()]*)\)", query)]
    words = re.sub(r"\([^()]*\)", " ", query).split()
    kinds = [w for w in words if w not in ("not", "only", "and", "or")]
    if None in features:  # not known to hold, negated or not
        return False
    holds = all(k in ("all", "screen") for k in kinds) and (any if "or" in words else all)(features)
    return holds != ("not" in words)


def _feature_holds(feature: str) -> bool | None:
    """Whether a feature such as ``min-width: 600px`` or ``width >= 600px`` holds; None if that is not known."""
    name, _, value = (x.strip() for x in feature.partition(":"))
    if size := re.fullmatch(r"(min|max)-(width|height)", name):
        feature = f"{size[2]} {'>=' if size[1] == 'min' else '<='} {value}"
    if re.search("[<>]", feature):
        terms = re.split(r"\s*([<>]=?)\s*", feature.strip())
        sizes = [_pixels(t) for t in terms[::2]]
        if None in sizes:
            return None
        return all({"<": a < b, "<=": a <= b, ">": a > b, ">=": a >= b}[sign]
                   for a, sign, b in zip(sizes, terms[1::2], sizes[1:]))
    if name.startswith("prefers-") and name not in SCREEN:
        return value == "no-preference"
    return value == SCREEN[name] if name in SCREEN else None


def _pixels(term: str) -> float | None:
    size = re.fullmatch(r"(\d+\.?\d*|\.\d+)(px|r?em|)", term)
    return float(size[1]) * PIXELS[size[2]] if size else SCREEN_SIZE.get(term)


def visibility(element: list, styles: dict[str, set[str]]) -> str | None:
    """``none``, ``hidden`` or ``visible``; None for an element that is as what it stands in. Its own style decides first."""
    tag, attributes = element[:2]
    if tag in INVISIBLE or "hidden" in attributes or tag == "dialog" and "open" not in attributes:
        return "none"
    own = shown_as(attributes["style"]) if "style" in attributes else set()
    names = (tag, f"#{attributes.get('id', '').lower()}", *(f".{c}" for c in attributes.get("class", "").lower().split()))
    for shown in (own, set().union(*(styles.get(n, ()) for n in names)) if styles else set()):
        for kind in ("none", "hidden", "visible"):
            if kind in shown:
                return kind
    return None


def number_of(attributes: dict, name: str, otherwise: int) -> int:
    """A whole number among the attributes, if it is one that browsers take."""
    text = attributes.get(name, "").strip()
    return int(text) if re.fullmatch(r"-?[0-9]{1,9}", text) else otherwise


class Page:
    """Lines written so far; spaces run together unless text is preformatted."""

    def __init__(self, styles: dict[str, set[str]], seen: bool = True):
        self.styles, self.seen = styles, seen
        self.lines, self.line, self.gap = [], "", False

    def write(self, text: str, kept: bool = False) -> None:
        if not self.seen:
            return
        if kept:
            first, *rest = text.replace("\r\n", "\n").split("\n")
            self.line += first
            for line in rest:
                self.end_line(always=True)
                self.line = line
            return
        text = re.sub(r"[ \t\n\f\r]+", " ", text)
        self.line += text.lstrip(" ") if not self.line or self.line.endswith(" ") else text

    def end_line(self, always: bool = False) -> None:
        line, self.line = self.line.rstrip(), ""
        if line or always:
            if self.gap and self.lines:
                self.lines.append("")
            self.lines.append(line)
            self.gap = False

    def block(self, lines: list[str]) -> None:
        self.end_line()
        for line in lines:
            self.line = line
            self.end_line(always=True)

    def children(self, element: list, kept: bool = False) -> list[str]:
        """The element's content as lines of its own."""
        inner = Page(self.styles, self.seen)
        inner.render(element, kept)
        inner.end_line()
        return inner.lines

    def render(self, element: list, kept: bool = False) -> None:
        number, seen = number_of(element[1], "start", 1), self.seen
        folded = element[0] == "details" and "open" not in element[1]
        for child in element[2:]:
            if isinstance(child, str):
                if not folded:
                    self.write(child, kept)
                continue
            tag = child[0]
            shown = visibility(child, self.styles)
            if shown == "none" or folded and tag != "summary":
                continue
            self.seen = seen if shown is None else shown == "visible"
            if tag == "br":
                self.end_line(always=True)
                continue
            if tag in LINES:
                self.end_line()
            self.gap |= tag in SPACED and element[0] != "li"
            if tag == "li":
                number = number_of(child[1], "value", number)
                mark = f"{number}. " if element[0] == "ol" else "- "
                number += 1
                lines = self.children(child) or [""] * self.seen
                self.block([(" " * len(mark) if k else mark) + x if x or not k else x for k, x in enumerate(lines)])
            elif tag == "table":
                self.block(self.table(child))
            else:
                self.render(child, kept or tag in ("pre", "textarea"))
            if tag in LINES:
                self.end_line()
            self.gap |= tag in SPACED and element[0] != "li"
            self.seen = seen

    def table(self, table: list) -> list[str]:
        rows, captions, parts, seen = [], [], [(p, self.seen) for p in table[:1:-1]], self.seen
        while parts:
            part, around = parts.pop()
            shown = "none" if isinstance(part, str) else visibility(part, self.styles)
            if shown == "none":
                continue
            self.seen = around if shown is None else shown == "visible"
            if part[0] == "tr":
                rows.append(self.cells(part))
            elif part[0] in ("thead", "tbody", "tfoot"):
                parts += [(p, self.seen) for p in part[:1:-1]]
            else:
                captions += self.children(part)
        self.seen = seen
        widths: dict[int, int] = {}
        for row in rows:
            for column, span, lines in row:
                if span == 1:
                    widths[column] = max([widths.get(column, 0), *(len(x) for x in lines if len(x) <= WIDE)])
        return captions + [line for row in rows for line in side_by_side(row, widths)]

    def cells(self, row: list) -> list[tuple[int, int, list[str]]]:
        """The first column, number of columns and lines of each cell."""
        found, column, seen = [], 0, self.seen
        for cell in row[2:]:
            shown = "none" if isinstance(cell, str) else visibility(cell, self.styles)
            if shown != "none":
                self.seen = seen if shown is None else shown == "visible"
                span = min(max(number_of(cell[1], "colspan", 1), 1), SPAN)
                found.append((column, span, self.children(cell)))
                column += span
        self.seen = seen
        return found


def side_by_side(row: list[tuple[int, int, list[str]]], widths: dict[int, int]) -> list[str]:
    """The lines of a table's row: its cells in their columns, or below each other if one is tall and has long lines."""
    tall = max((len(lines) for _, _, lines in row), default=0)
    if tall > TALL or tall > 1 and any(len(x) > WIDE for _, _, lines in row for x in lines):
        stacked: list[str] = []
        for _, _, lines in row:
            stacked += [""] * bool(stacked and lines) + lines
        return stacked
    rooms = [min(sum(widths.get(k, 0) + 2 for k in range(column, column + span)), 4 * WIDE) for column, span, _ in row]
    return ["".join((lines[k] if k < len(lines) else "").ljust(room - 2) + "  " for (_, _, lines), room in zip(row, rooms)).rstrip()
            for k in range(max(tall, 1))]


def page_text(html: str | None) -> str:
    """Visible text of one page; empty for a null."""
    tree = Tree(html or "")
    page = Page(tree.styles)
    page.render(tree.open[0])
    page.end_line()
    return "\n".join(page.lines).strip("\n")


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, text) for every row of ``pages``; only page_id and html are read.

    A null or empty page has an empty text. Broken markup is read as far as it
    goes and never fails; equal pages have equal texts.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([page_text(html.as_py()) for html in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], names=["page_id", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", F.col("html").cast("string").alias("html")) \
        .mapInArrow(extract, f"page_id {kind}, text string")
