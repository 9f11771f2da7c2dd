"""The visible text of HTML pages, laid out in lines much as a browser shows it.

A small tree builder closes tags that HTML allows to stay open; a renderer walks the tree and
writes paragraphs apart, list items with their marks, and table cells in aligned columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import escape, unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A tag ends at the next > outside of quoted values, or with the page, so nothing is read twice.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:[^>\"'=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|[=\"'])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.DOTALL
)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_VISIBILITY = re.compile(r"visibility\s*:\s*([a-z]+)", re.IGNORECASE)
_SPACE = re.compile(r"[ \t\n\r\f]+")
_UNQUOTED_SLASH = re.compile(r"=\s*[^\s\"'>]*/$")
_BLANK = re.compile(r"[ \t\n\r\f]*")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = frozenset("head script style template noscript title iframe noembed noframes datalist object audio video canvas".split())
# Drawings and formulas: their parts that are not shown, those that hold HTML, and HTML tags that end them.
DRAWN = frozenset(("svg", "math"))
# Fields of forms whose value is not on the page as text.
SILENT_FIELDS = frozenset("hidden password checkbox radio file image range color".split())
HIDDEN_DRAWN = frozenset(
    "title desc metadata defs symbol clippath mask marker pattern script style annotation annotation-xml mphantom".split()
)
HOLD_HTML = frozenset("foreignobject desc title annotation-xml mi mo mn ms mtext".split())
END_DRAWN = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p "
    "pre ruby s small span strong strike sub sup table tt u ul var".split()
)
# Blocks with an empty line around them, and blocks that only begin a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure fieldset menu".split())
BLOCKS = SPACED | frozenset(
    "address article aside body center dd details dialog dir div dt figcaption footer form header hgroup hr html "
    "legend li main nav optgroup option search section summary tr caption thead tbody tfoot".split()
)
# A start tag of the key closes an open element of the value, unless a boundary lies between.
IMPLIED_END = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "optgroup": {"option", "optgroup"},
    "tr": {"tr", "td", "th", "caption"}, "td": {"td", "th"}, "th": {"td", "th"},
    "thead": {"caption", "colgroup"}, "tbody": {"thead", "tbody", "tr", "td", "th", "caption"},
    "tfoot": {"thead", "tbody", "tr", "td", "th"}, "body": {"head"},
}
# An open head ends before any other start tag, as its end tag may be left out.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
BOUNDARIES = {
    "li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "option": {"select", "datalist"}, "optgroup": {"select"},
}
CLOSE_PARAGRAPH = BLOCKS - {"body", "html", "tr", "thead", "tbody", "tfoot", "caption", "option", "optgroup", "legend"}
SECTIONS = frozenset("thead tbody tfoot".split())
CELLS = frozenset("td th".split())
# Parts of a table, and the elements between them and the table that stay open when they start.
TABLE_PARTS = {
    **dict.fromkeys(("caption", "colgroup", *SECTIONS), ()), "col": ({"colgroup"},), "tr": (SECTIONS,),
    **dict.fromkeys(CELLS, (SECTIONS, {"tr"})),
}
TABLE_FRAME = SECTIONS | {"table", "tr"}
# Browsers do not let a cell cover more columns.
MAX_SPAN = 1000
# Deeper elements are read as part of the deepest one, as browsers do.
MAX_DEPTH = 150


class Node:
    __slots__ = ("attributes", "children", "drawn", "tag")

    def __init__(self, tag: str, attributes: str = "", drawn: bool = False):
        self.tag, self.attributes, self.drawn, self.children = tag, attributes, drawn, []

    def attribute(self, name: str) -> str | None:
        if name not in self.attributes.lower():
            return None
        for key, value in _ATTRIBUTE.findall(self.attributes):
            if key.lower() == name:
                return unescape(value.strip("\"'"))
        return None

    def hidden(self) -> bool:
        if self.tag in (HIDDEN_DRAWN if self.drawn else HIDDEN):
            return True
        if not self.attributes:
            return False
        return (
            self.attribute("hidden") is not None
            or bool(_NO_DISPLAY.search(self.attribute("style") or ""))
            or self.drawn and self.attribute("display") == "none"
            or self.tag == "input" and (self.attribute("type") or "").lower() in SILENT_FIELDS
        )

    def visible(self, inherited: bool) -> bool:
        """Whether the element's own text shows; unlike ``hidden``, parts of it may differ."""
        if "visibility" not in self.attributes.lower():
            return inherited
        said = _VISIBILITY.search(self.attribute("style") or "")
        said = said[1] if said else self.drawn and self.attribute("visibility")
        return inherited if not said or said.lower() == "inherit" else said.lower() == "visible"

    def number(self, name: str, least: int = 0) -> int | None:
        value = (self.attribute(name) or "").strip()
        return max(int(value[:9]), least) if value.isascii() and value.isdigit() else None


def build_tree(html: str) -> Node:
    """The elements of a page; unclosed and misplaced tags are mended."""
    root = Node("#root")
    stack, at = [root], 0
    drawings = False
    while match := _TOKEN.search(html, at):
        if match.start() > at:
            _add_text(stack, html[at : match.start()])
        at = match.end()
        mark, name, attributes = match.group(1), match.group(2), match.group(3)
        if not name:
            if drawings and html.startswith("<![CDATA[", match.start()) and _drawing(stack):
                start = match.start() + len("<![CDATA[")
                end = html.find("]]>", start)
                stack[-1].children.append(escape(html[start : end if end >= 0 else len(html)]))
                at = end + 3 if end >= 0 else len(html)
            continue
        tag = name.lower()
        if stack[-1].tag == "head":
            if tag in ("head", "html") and not mark:
                continue
            if tag == "br" or not mark and tag not in IN_HEAD:
                stack.pop()
        if mark == "/":
            _close(stack, {tag}, {"table"} if tag not in ("table", "body", "html") else set())
            if tag == "br":
                stack[-1].children.append(Node("br"))
            continue
        drawings |= tag in DRAWN
        if drawings:
            place = _drawing(stack)
            if place and tag in END_DRAWN:
                del stack[place:]
            elif place or tag in DRAWN:
                node = Node(tag, attributes, True)
                stack[-1].children.append(node)
                # Only here a slash ends an element.
                if not (attributes.endswith("/") and not _UNQUOTED_SLASH.search(attributes)) and len(stack) < MAX_DEPTH:
                    stack.append(node)
                continue
        if tag in CLOSE_PARAGRAPH:
            _close(stack, {"p"}, {"table", "td", "th", "button", "object"})
        if tag in TABLE_PARTS and _close_to_table(stack, tag):
            if tag in CELLS and stack[-1].tag != "tr" and len(stack) < MAX_DEPTH:
                row = Node("tr")
                stack[-1].children.append(row)
                stack.append(row)
        elif tag in IMPLIED_END:
            for _ in range(3):  # a row ends its cell, then the row before it
                if not _close(stack, IMPLIED_END[tag], BOUNDARIES.get(tag, {"table"})):
                    break
        node = Node(tag, attributes)
        stack[-1].children.append(node)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
            node.children.append(html[at : end.start() if end else len(html)])
            at = end.end() if end else len(html)
        elif tag == "form" and stack[-1].tag in TABLE_FRAME:
            continue  # a form between the parts of a table holds none of them
        elif tag not in VOID and len(stack) < MAX_DEPTH:
            stack.append(node)
    if at < len(html):
        _add_text(stack, html[at:])
    return root


def _drawing(stack: list[Node]) -> int:
    """Where the drawing or formula begins whose own parts are being read; 0 in HTML."""
    place = len(stack)
    while stack[place - 1].drawn and stack[place - 1].tag not in HOLD_HTML:
        place -= 1
    return place if place < len(stack) else 0


def _add_text(stack: list[Node], text: str) -> None:
    if stack[-1].tag == "head" and not _BLANK.fullmatch(text):
        stack.pop()
    stack[-1].children.append(text)


def _close_to_table(stack: list[Node], tag: str) -> bool:
    """End all open elements of the nearest table that cannot hold ``tag``; false outside of tables."""
    for k in range(len(stack) - 1, 0, -1):
        if stack[k].tag == "table":
            k += 1
            for holders in TABLE_PARTS[tag]:
                k += k < len(stack) and stack[k].tag in holders
            del stack[k:]
            return True
    return False


def _close(stack: list[Node], tags: set[str], boundaries: set[str]) -> bool:
    """End the nearest open element of ``tags``, with all inside it, if no boundary lies before it."""
    for k in range(len(stack) - 1, 0, -1):
        if stack[k].tag in tags:
            del stack[k:]
            return True
        if stack[k].tag in boundaries:
            return False
    return False


class _Page:
    """Lines of text; spaces collapse, and blocks ask for line breaks before what follows."""

    def __init__(self):
        self.lines: list[str] = []
        self.line = ""
        self.gap = False

    def text(self, value: str) -> None:
        value = _SPACE.sub(" ", value)
        if not self.line or self.line.endswith(" "):
            value = value.lstrip(" ")
        self.line += value

    def break_line(self, spaced: bool = False) -> None:
        if self.line.strip(" "):
            self._flush()
        self.line = ""
        self.gap |= spaced

    def _flush(self) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines.append(self.line.rstrip(" "))

    def add_line(self, value: str) -> None:
        """A line as it stands."""
        self.break_line()
        self.line = value
        self._flush()
        self.line = ""

    def finish(self) -> list[str]:
        self.break_line()
        return self.lines


def _drop_invisible(node: Node, shown: bool = True) -> None:
    """Take out the text that has no visibility, and leave the visible parts inside."""
    kept = []
    for child in node.children:
        if isinstance(child, str):
            if shown:
                kept.append(child)
            continue
        own = child.visible(shown)
        _drop_invisible(child, own)
        if own or child.tag not in VOID:
            kept.append(child)
    node.children = kept


def _render(node: Node, page: _Page) -> None:
    number = (node.number("start") or 1) - 1 if node.tag == "ol" else 0
    for child in node.children:
        if isinstance(child, str):
            page.text(unescape(child))
            continue
        tag = child.tag
        if child.hidden():
            continue
        if child.drawn:
            # Labels of a drawing stand apart, and so do the cells of a matrix.
            if tag == "text":
                page.break_line()
            elif tag == "mtd":
                page.text(" ")
            _render(child, page)
            if tag == "text":
                page.break_line()
        elif tag == "br":
            if page.line.strip(" "):
                page.break_line()
            else:
                page.gap = True
        elif tag == "img":
            page.text(child.attribute("alt") or "")
        elif tag == "input":
            page.text(" " + (child.attribute("value") or "") + " ")
        elif tag == "li":
            start = child.number("value")
            number = number + 1 if start is None else start
            _item(child, page, f"{number}. " if node.tag == "ol" else "- ")
        elif tag == "table":
            page.break_line(True)
            _table(child, page)
            page.break_line(True)
        elif tag == "pre":
            page.break_line(True)
            for line in _EDGES.sub("\n", "".join(_strings(child)).strip("\n" + _EDGE)).split("\n"):
                page.add_line(line)
            page.break_line(True)
        elif tag == "textarea":
            page.text(" ".join(_strings(child)))
        elif tag in BLOCKS:
            spaced = tag in SPACED and node.tag != "li"
            page.break_line(spaced)
            _render(child, page)
            page.break_line(spaced)
        else:
            _render(child, page)


# Stands for the line break that a block inside preformatted text needs, unless there is one already.
_EDGE = "\ufdd0"
_EDGES = re.compile(f"\n?{_EDGE}+\n?")


def _strings(node: Node) -> Iterator[str]:
    for child in node.children:
        if isinstance(child, str):
            yield unescape(child)
        elif not child.hidden():
            if child.tag == "br":
                yield "\n"
            block = child.tag in BLOCKS
            if block:
                yield _EDGE
            yield from _strings(child)
            if block:
                yield _EDGE


def _lines(node: Node) -> list[str]:
    page = _Page()
    _render(node, page)
    return page.finish()


def _item(node: Node, page: _Page, mark: str) -> None:
    page.break_line()
    for k, line in enumerate(_lines(node)):
        if line:
            page.add_line((mark if k == 0 else " " * len(mark)) + line)


def _rows(node: Node, outside: Node) -> Iterator[Node]:
    """The rows of a table or a part of it; all else that it holds is added to ``outside``."""
    for child in node.children:
        if isinstance(child, str) or child.tag not in ("tr", "colgroup", "col", *SECTIONS):
            outside.children.append(child)
        elif not child.hidden():
            if child.tag == "tr":
                yield child
            else:
                yield from _rows(child, outside)


def _table(table: Node, page: _Page) -> None:
    """Captions and stray text first, then the rows with their cells in columns."""
    outside = Node("div")
    found = list(_rows(table, outside))
    _render(outside, page)
    page.break_line()
    rows: list[list[tuple[list[str], int]]] = []  # each cell's lines and the columns it covers
    below: dict[int, int] = {}  # columns that a cell of a row above covers, and for how many rows
    for row in found:
        loose = Node("div")
        loose.children = [c for c in row.children if isinstance(c, str) or c.tag not in CELLS]
        cells: list[tuple[list[str], int]] = []
        column, reaching = 0, {}
        for cell in (c for c in row.children if isinstance(c, Node) and c.tag in CELLS and not c.hidden()):
            while below.get(column):
                cells.append(([], 1))
                column += 1
            width = min(cell.number("colspan", 1) or 1, MAX_SPAN)
            cells.append((_lines(cell), width))
            reaching |= dict.fromkeys(range(column, column + width), (cell.number("rowspan", 1) or 1) - 1)
            column += width
        if stray := _lines(loose):
            cells.append((stray, 1))
        below = {c: n for c, n in ({c: n - 1 for c, n in below.items()} | reaching).items() if n > 0}
        rows.append(cells)
    widths: list[int] = []
    for cells in rows:
        column = 0
        for lines, width in cells:
            widths += [0] * (column + width - len(widths))
            if width == 1:
                widths[column] = max([widths[column], *map(len, lines)])
            column += width
    # One very wide cell would fill the other rows with spaces.
    widths = [min(w, 60) for w in widths]
    for cells in rows:
        for k in range(max((len(lines) for lines, _ in cells), default=0)):
            column, parts = 0, []
            for lines, width in cells:
                parts.append((lines[k] if k < len(lines) else "").ljust(sum(widths[column : column + width]) + 2 * (width - 1)))
                column += width
            line = "  ".join(parts)
            if line.strip():
                page.add_line(line)


def visible_text(html: str | None) -> str:
    """All visible text of a page; empty for null or empty pages."""
    if not html:
        return ""
    page = build_tree(html)
    if "visibility" in html.lower():
        _drop_invisible(page)
    return "\n".join(_lines(page))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # The last column holds the pages.
        texts = pa.array([visible_text(h.as_py()) for h in batch.columns[-1]], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*batch.schema.names[:-1], "text"])


def page_texts(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the HTML column replaced by ``text``, its visible text.

    Null and empty pages give an empty text; repeated rows stay.  A column named ``text`` that
    the pages already have is replaced.
    """
    others = [c for c in pages.columns if c not in (html, "text")]
    rows = pages.select(*others, F.col(html).cast("string").alias("text"))
    return rows.mapInArrow(_extract, rows.schema)
