"""Extract all visible text from web pages with a text-browser layout: blocks, lists and aligned tables."""

import re
import unicodedata
from collections.abc import Generator, Iterator
from itertools import accumulate, zip_longest
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    build_tree,
)

_PARAGRAPH_BREAK_TAGS = (
    HEADINGS
    | LISTS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table", "xmp"}
)
_LINE_BREAK_TAGS = BLOCKS | CELLS | {"caption", "option", "textarea", "tr"}
_PREFORMATTED_TAGS = ("listing", "pre", "textarea", "xmp")
_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_INDENT, _COLUMN_GAP = "  ", 2
# The HTML standard's limit for colspan.
_MAX_SPAN = 1000


class LayoutConfig(NamedTuple):
    """Limits on padding and indentation. No setting ever drops, truncates or joins words.

    A cell wider than ``column_width`` shifts the rest of its own row instead of padding all other rows. Lists and
    quotes that start beyond column ``indent`` keep their lines and markers but are not indented further. A table with
    more than ``nested_tables`` levels of nested tables is treated as a layout table and rendered cell by cell.
    """

    column_width: int = 80
    indent: int = 240
    nested_tables: int = 12


def extract_text(pages: DataFrame, layout: LayoutConfig = LayoutConfig()) -> DataFrame:
    """Return ``page_id``, the visible ``text`` of ``html``, and ``n_chars`` for each row of ``pages``.

    Pages are rendered in full regardless of length or nesting depth, and malformed markup is repaired rather than
    rejected. Null HTML yields null text, and HTML with no visible content yields an empty string. Null and duplicate
    IDs pass through, other columns are ignored, and empty input yields empty output. No shuffle is required.
    """

    @F.arrow_udf("string")
    def render_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [render(page.as_py(), layout) if page.is_valid else None for page in batch],
            pa.string(),
        )

    return pages.select("page_id", render_udf("html").alias("text")).withColumn(
        "n_chars", F.length("text")
    )


def render(html: str, layout: LayoutConfig = LayoutConfig()) -> str:
    """Return the visible text of one page."""
    flow = _TextFlow(layout)
    stack = [flow.add_boxed(build_tree(html).children, "")]
    while stack:
        if (nested_steps := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(nested_steps)
    return "\n".join(flow.lines)


# A trampolined generator: each generator it yields runs to completion first. Pages can exceed Python's recursion limit.
RenderSteps = Generator[Generator, None, None]


class _TextFlow:
    """Builds output lines from left to right. Adjacent breaks between blocks collapse into the largest one."""

    def __init__(self, layout: LayoutConfig):
        self.lines: list[str] = []
        self._layout, self._line = layout, []
        self._preformatted = self._in_list = self._wants_blank_line = False
        self._numbering: _ListCounter | None = None
        # The current box's line prefix, and its first-line prefix (None once that line has been emitted).
        self._indent, self._opening = "", None

    def add_boxed(self, children: list, marker: str) -> RenderSteps:
        """Render content with a hanging indent after ``marker``, without leading or trailing blank lines."""
        indent = self._indent
        first_line_prefix = self._opening
        self._opening = (
            indent if first_line_prefix is None else first_line_prefix[: len(indent)]
        ) + marker
        self._indent += " " * len(marker) * (len(indent) < self._layout.indent)
        yield self._add(children)
        self._break()
        if self._opening is None:
            while not self.lines[-1]:
                self.lines.pop()
            first_line_prefix, self._wants_blank_line = None, False
        self._indent, self._opening = indent, first_line_prefix

    def _add(self, children: list) -> RenderSteps:
        for child in children:
            if isinstance(child, str):
                self._write(child)
            elif child.tag == "br":
                self._end_line()
            elif child.tag in _LINE_BREAK_TAGS:
                needs_blank_line = child.tag in _PARAGRAPH_BREAK_TAGS and not (
                    self._in_list and child.tag in LISTS
                )
                self._break(needs_blank_line)
                yield self._add_block(child)
                self._break(needs_blank_line)
            else:
                yield self._add(child.children)

    def _add_block(self, block: Element) -> RenderSteps:
        saved_state = self._numbering, self._preformatted, self._in_list
        if block.tag == "table" and block.nested_tables <= self._layout.nested_tables:
            yield self._add_table(block)
        elif block.tag in ("li", "dd", "blockquote"):
            marker = (
                _INDENT
                if block.tag != "li"
                else self._numbering.next(block) if self._numbering else "- "
            )
            self._numbering, self._in_list = None, self._in_list or block.tag == "li"
            yield self.add_boxed(block.children, marker)
        else:
            if block.tag in LISTS:
                self._numbering = _ListCounter(block) if block.tag == "ol" else None
            if block.tag in _PREFORMATTED_TAGS:
                self._preformatted = True
                if block.children and isinstance(block.children[0], str):
                    block.children[0] = block.children[0].removeprefix("\n")
            yield self._add(block.children)
        self._numbering, self._preformatted, self._in_list = saved_state

    def _add_table(self, table: Element) -> RenderSteps:
        """Render the caption and any content outside cells, then the rows. Each cell uses its own text flow."""
        row_elements = set(_get_child_elements(table, (*ROW_GROUPS, "tr")))
        caption_flow = _TextFlow(self._layout)
        yield caption_flow.add_boxed(
            [child for child in table.children if child not in row_elements], ""
        )
        rows = []
        for row in _iter_table_rows(table):
            rows.append([])
            for column, span, cell in row:
                yield (cell_flow := _TextFlow(self._layout)).add_boxed(
                    cell.children, ""
                )
                if cell_flow.lines:
                    is_right_aligned = (
                        cell.attributes.get("align", "").lower() == "right"
                    )
                    rows[-1].append(
                        _Cell(column, span, cell_flow.lines, is_right_aligned)
                    )
        self._emit(
            caption_flow.lines + _format_table_lines(rows, self._layout.column_width)
        )

    def _write(self, text: str) -> None:
        if self._preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._line.append(line)
                self._end_line()
        else:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            text = (
                text.lstrip(" ")
                if not self._line or self._line[-1].endswith(" ")
                else text
            )
        if text:
            self._line.append(text)

    def _end_line(self) -> None:
        self._emit(
            ["".join(self._line).replace("\xa0", " ").replace("\xad", "").rstrip(" ")]
        )
        self._line = []

    def _break(self, needs_blank_line: bool = False) -> None:
        if self._line:
            self._end_line()
        self._wants_blank_line |= needs_blank_line and self._opening is None

    def _emit(self, lines: list[str]) -> None:
        for line in lines:
            if line or self._opening is None:
                self.lines += [""] * bool(
                    self._wants_blank_line and self.lines and self.lines[-1] and line
                )
                self.lines.append(
                    line
                    and (self._indent if self._opening is None else self._opening)
                    + line
                )
                self._opening, self._wants_blank_line = None, False


def _get_int_attribute(element: Element, name: str, default: int) -> int:
    digits = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(name, ""))
    return int(digits[1]) if digits else default


class _ListCounter:
    """Generates the item markers of an ordered list."""

    def __init__(self, element: Element):
        self._step = -1 if "reversed" in element.attributes else 1
        self._number = _get_int_attribute(
            element,
            "start",
            len(_get_child_elements(element, ("li",))) if self._step < 0 else 1,
        )
        self._first_letter = element.attributes.get("type")

    def next(self, item: Element) -> str:
        number = _get_int_attribute(item, "value", self._number)
        self._number = number + self._step
        if self._first_letter in ("a", "A") and 1 <= number <= 26:
            return f"{chr(ord(self._first_letter) + number - 1)}. "
        return f"{number}. "


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]
    is_right_aligned: bool


def _get_child_elements(parent: Element, tags) -> list[Element]:
    return [
        child
        for child in parent.children
        if not isinstance(child, str) and child.tag in tags
    ]


def _display_width(text: str) -> int:
    """Return the width in terminal columns, counting wide characters as two and combining characters as zero."""
    if text.isascii():
        return len(text)
    return sum(
        (
            0
            if unicodedata.combining(char)
            else 1 + (unicodedata.east_asian_width(char) in "WF")
        )
        for char in text
    )


def _iter_table_rows(table: Element) -> Iterator[list[tuple[int, int, Element]]]:
    """Yield rows of (start column, colspan, cell), header first and footer last, accounting for earlier rowspans."""
    groups = sorted(
        _get_child_elements(table, (*ROW_GROUPS, "tr")),
        key=lambda group: {"thead": 0, "tfoot": 2}.get(group.tag, 1),
    )
    rows = [
        row
        for group in groups
        for row in (
            [group] if group.tag == "tr" else _get_child_elements(group, ("tr",))
        )
    ]
    occupied_until: dict[int, int] = {}
    for row_idx, row in enumerate(rows):
        cells, column = [], 0
        for cell in _get_child_elements(row, CELLS):
            while occupied_until.get(column, 0) > row_idx:
                column += 1
            colspan = min(max(_get_int_attribute(cell, "colspan", 1), 1), _MAX_SPAN)
            rowspan = _get_int_attribute(cell, "rowspan", 1)
            if rowspan != 1:
                occupied_until |= dict.fromkeys(
                    range(column, column + colspan), row_idx + (rowspan or len(rows))
                )
            cells.append((column, colspan, cell))
            column += colspan
        yield cells


def _format_table_lines(rows: list[list[_Cell]], max_column_width: int) -> list[str]:
    """Format table rows as text lines with aligned columns."""
    cells = sorted((cell for row in rows for cell in row), key=lambda cell: cell.span)
    widths = [0] * max((cell.column + cell.span for cell in cells), default=0)
    for cell in cells:
        cell_width = (
            min(max(map(_display_width, cell.lines)), max_column_width) + _COLUMN_GAP
        )
        widths[cell.column + cell.span - 1] += max(
            cell_width - sum(widths[cell.column : cell.column + cell.span]), 0
        )
    offsets = list(accumulate(widths, initial=0))
    return [
        _align_row_line(row, texts, offsets)
        for row in rows
        for texts in zip_longest(*(cell.lines for cell in row))
    ]


def _align_row_line(
    row: list[_Cell], texts: tuple[str | None, ...], offsets: list[int]
) -> str:
    """Build one output line of a row by aligning the corresponding line of each cell."""
    parts, position = [], 0
    for cell, text in zip(row, texts):
        if text:
            start = max(offsets[cell.column], position and position + _COLUMN_GAP)
            if cell.is_right_aligned:
                start = max(
                    start,
                    offsets[cell.column + cell.span]
                    - _COLUMN_GAP
                    - _display_width(text),
                )
            parts += [" " * (start - position), text]
            position = start + _display_width(text)
    return "".join(parts)
