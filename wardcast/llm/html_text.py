"""Extract visible text from web pages, formatted as blocks, lists and aligned tables."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardcast.llm.frames import configure_session, valid_utf8_text
from wardcast.llm.html_tree import (
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Element,
    Page,
    Preformatted,
)
from wardcast.llm.words import slice_batches
from wardcast.runtime import ensure_parallelism

# Blocks surrounded by blank lines; other blocks only start a new line.
SPACED_BLOCK_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
BULLET = "- "
INDENT = "  "
COLUMN_GAP = 2
# These limit padding but never truncate text: deeper elements become plain blocks, and wider cells
# overflow.
MAX_NESTING = 24
MAX_CELL_WIDTH = 80
MAX_TABLE_WIDTH = 400
MAX_COLUMN_SPAN = 50

_WHITESPACE_PATTERN = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_NUMBER_PATTERN = re.compile(r"\s*([-+]?[0-9]{1,9})")


class _TextFlow:
    """Line buffer for an element that collapses whitespace and blank lines between blocks."""

    def __init__(self):
        self._lines: list[str] = []
        self._pieces: list[str] = []
        self._blank_line = False

    def _add(self, line: str) -> None:
        if self._blank_line and self._lines and self._lines[-1] and line:
            self._lines.append("")
        if line or self._lines:
            self._lines.append(line)
        self._blank_line = False

    def write(self, text: str) -> None:
        if isinstance(text, Preformatted):
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._pieces.append(line)
                self.end_line()
        else:
            if "  " in text or not text.isprintable():
                text = _WHITESPACE_PATTERN.sub(" ", text)
            if not self._pieces or self._pieces[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._pieces.append(text)

    def end_line(self) -> None:
        self._add("".join(self._pieces).replace("\xa0", " ").rstrip())
        self._pieces.clear()

    def end_block(self, spaced: bool) -> None:
        if self._pieces:
            self.end_line()
        self._blank_line |= spaced

    def place(self, lines: list[str], spaced: bool) -> None:
        self.end_block(spaced)
        for line in lines:
            self._add(line)
        self.end_block(spaced)

    def finish(self) -> list[str]:
        self.end_block(False)
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines


def _number(element: Element, name: str, default: int) -> int:
    match = _NUMBER_PATTERN.match(element.attributes.get(name, ""))
    return int(match[1]) if match else default


def _display_width(line: str) -> int:
    """Return the number of columns a line occupies in a monospace font."""
    if line.isascii():
        return len(line)
    wide_count = sum(unicodedata.east_asian_width(char) in "WF" for char in line)
    return (
        len(line) + wide_count - sum(unicodedata.combining(char) > 0 for char in line)
    )


def _apply_hanging_indent(lines: list[str], marker: str) -> list[str]:
    """Prefix the first line with the marker and indent the remaining lines by its length."""
    prefixes = [marker] + [" " * len(marker)] * len(lines)
    return [line and prefix + line for prefix, line in zip(prefixes, lines)]


def _has_tag(node: Element | str, tags: Sequence[str] | frozenset[str]) -> bool:
    return isinstance(node, Element) and node.tag in tags


def _build_cell_grid(
    rows: list[Element], depth: int
) -> list[list[tuple[int, int, list[str]]]]:
    """Return each cell's start column, exclusive end column and lines, grouped by row."""
    grid, occupied_until = [], defaultdict(int)
    for row_index, row in enumerate(rows):
        grid.append([])
        column = 0
        for cell in (child for child in row.children if _has_tag(child, CELL_TAGS)):
            while column < MAX_TABLE_WIDTH and occupied_until[column] > row_index:
                column += 1
            end_column = column + min(
                max(_number(cell, "colspan", 1), 1), MAX_COLUMN_SPAN
            )
            end_row = row_index + (_number(cell, "rowspan", 1) or len(rows))
            occupied_until.update(dict.fromkeys(range(column, end_column), end_row))
            grid[-1].append((column, end_column, _lines(cell, depth)))
            column = end_column
    return grid


def _render_table(table: Element, depth: int) -> list[str]:
    """Render the caption and other non-cell content, followed by the rows in aligned columns."""
    rows = [child for child in table.children if _has_tag(child, ["tr"])]
    non_cell_nodes = [child for child in table.children if not _has_tag(child, ["tr"])]
    non_cell_nodes += [
        child
        for row in rows
        for child in row.children
        if not _has_tag(child, CELL_TAGS)
    ]
    lines = _lines(Element("div", {}, non_cell_nodes), depth)
    grid = _build_cell_grid(rows, depth)

    spans_by_end, offsets = defaultdict(list), [0]
    for start, end, content in (cell for row in grid for cell in row if cell[2]):
        spans_by_end[end].append(
            (start, min(max(map(_display_width, content)), MAX_CELL_WIDTH) + COLUMN_GAP)
        )
    for end in range(1, max(spans_by_end, default=0) + 1):
        min_offset = max(
            [
                offsets[-1],
                *(offsets[start] + width for start, width in spans_by_end[end]),
            ]
        )
        offsets.append(min(min_offset, MAX_TABLE_WIDTH))

    for row in grid:
        line_parts, line_widths = defaultdict(list), defaultdict(int)
        for start, _, content in row:
            for i, line in enumerate(content):
                padding = max(
                    offsets[start] - line_widths[i], COLUMN_GAP if line_widths[i] else 0
                )
                line_parts[i].append(" " * padding + line)
                line_widths[i] += padding + _display_width(line)
        lines += ["".join(parts).rstrip() for parts in line_parts.values()]
    return lines


def _lines(element: Element, depth: int) -> list[str]:
    """Render an element's content as lines.

    Only lists, list items, indented blocks and tables recurse, up to ``MAX_NESTING`` levels.
    """
    flow, stack = _TextFlow(), element.children[::-1]
    step = -1 if "reversed" in element.attributes else 1
    default_start = sum(_has_tag(child, ["li"]) for child in stack) if step < 0 else 1
    item_number = _number(element, "start", default_start) - step
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            flow.write(node)
        elif isinstance(node, bool):
            flow.end_block(node)
        elif node.tag == "br":
            flow.end_line()
        elif depth < MAX_NESTING and node.tag == "li":
            item_number = _number(node, "value", item_number + step)
            marker = f"{item_number}. " if element.tag == "ol" else BULLET
            flow.place(_apply_hanging_indent(_lines(node, depth + 1), marker), False)
        elif depth < MAX_NESTING and node.tag in LIST_TAGS:
            indent = INDENT if element.tag in LIST_TAGS else ""
            flow.place(
                _apply_hanging_indent(_lines(node, depth + 1), indent),
                not indent and element.tag != "li",
            )
        elif depth < MAX_NESTING and node.tag in ("blockquote", "dd"):
            flow.place(
                _apply_hanging_indent(_lines(node, depth + 1), INDENT),
                node.tag in SPACED_BLOCK_TAGS,
            )
        elif depth < MAX_NESTING and node.tag == "table":
            flow.place(_render_table(node, depth + 1), True)
        else:
            stack += [
                node.tag in SPACED_BLOCK_TAGS,
                *reversed(node.children),
                node.tag in SPACED_BLOCK_TAGS,
            ]
    return flow.finish()


def render(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of an HTML page."""
    page = Page(html)
    return page.title, "\n".join(_lines(page.body, 0))


def _render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        titles, texts = zip(*map(render, batch["html"].to_pylist()))
        with_title = batch.drop_columns("html").append_column(
            "title", pa.array(titles, pa.string())
        )
        yield with_title.append_column("text", pa.array(texts, pa.string()))


def extract_text(pages: DataFrame) -> DataFrame:
    """Parse each row's full ``html`` and return ``page_id``, ``url``, ``title`` and ``text``.

    The text covers everything a browser displays with scripting enabled, including navigation.
    Only inline styles are applied. Blocks start a new line, and paragraphs, headings, lists and
    tables are surrounded by blank lines. List items get a marker and a hanging indent, and table
    cells are padded into columns.

    A null or empty page yields a null title and empty text, and malformed markup is parsed on a
    best-effort basis. Duplicate rows and null ids pass through, and empty input produces empty
    output. Other columns are ignored regardless of their names.
    """
    configure_session(pages.sparkSession)
    df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        valid_utf8_text("html").alias("html"),
    )
    return ensure_parallelism(df).mapInArrow(
        _render_batches, "page_id long, url string, title string, text string"
    )
