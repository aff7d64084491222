"""Extract all visible text from web pages, with browser-like layout of blocks, lists and aligned tables.

Visible boilerplate such as navigation, adverts and footers is kept. Scripting is assumed to be enabled, but scripts
are not run and external style sheets are not fetched.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from voltwarden.llm.batches import to_struct_array, map_slices, sanitize_text
from voltwarden.llm.html_style import apply_styles
from voltwarden.llm.html_tree import (
    CELL_TAGS,
    HEADING_TAGS,
    ROW_GROUP_TAGS,
    Element,
    Page,
    parse,
)

# Browser default styles: tags that are surrounded by blank lines, are indented, or preserve whitespace.
LIST_TAGS = frozenset("dir menu ol ul".split())
SPACED_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "p", "pre", "table", "xmp"}
)
INDENTED_TAGS = frozenset("blockquote dd".split())
PREFORMATTED_TAGS = frozenset("pre textarea xmp".split())

# Input types that display their value as text.
LABELLED_INPUT_TYPES = frozenset(
    "button email number reset search submit tel text url".split()
)

ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)

COLUMN_GAP = 2
# A longer line overflows its column and shifts the following cells right, instead of padding every row of the table.
MAX_COLUMN_WIDTH = 80
MAX_COLUMN_SPAN = 100

COLLAPSIBLE_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")
INTEGER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(pages: DataFrame, html: Column | str = "html") -> DataFrame:
    """Add ``text`` and ``title`` columns extracted from the HTML, overwriting any existing ones. Does not shuffle.

    Null or empty HTML yields empty text, and a missing title yields null. Malformed markup is repaired.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        texts, titles = zip(
            *((render(page), page.title) for page in map(parse, batch.to_pylist()))
        )
        return to_struct_array(
            text=pa.array(texts, pa.string()), title=pa.array(titles, pa.string())
        )

    extracted = pages.withColumn(
        "text",
        map_slices(extract_batch, "text string, title string", sanitize_text(html)),
    )
    return extracted.withColumns(
        {name: extracted["text"][name] for name in ("text", "title")}
    )


def render(page: Page) -> str:
    """Return the page's visible text, with trailing whitespace stripped from each line."""
    apply_styles(page)
    builder = _TextBuilder()
    _render_nodes(page.root.children, builder, _InheritedStyle())
    return "\n".join(builder.lines())


@dataclass(frozen=True)
class _InheritedStyle:
    visible: bool = True
    preformatted: bool = False


class _TextBuilder:
    """Accumulates rendered text. Line breaks and spaces are deferred until the next write so that they collapse."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        # One line prefix per enclosing list item or indented block: its marker on the first line, then spaces.
        self.margins: list[str] = []
        self.breaks, self.space = 0, False

    def separate(self, breaks: int) -> None:
        if not (self.margins and self.margins[-1].strip()):
            self.breaks = max(self.breaks, breaks)

    def write(self, text: str) -> None:
        if self.breaks or not self.parts:
            self.parts += ["\n" * self.breaks if self.parts else "", *self.margins]
            self.margins = [" " * len(margin) for margin in self.margins]
        elif self.space:
            self.parts.append(" ")
        self.parts.append(text)
        self.breaks, self.space = 0, False

    def write_words(self, text: str) -> None:
        text = COLLAPSIBLE_WHITESPACE_PATTERN.sub(" ", text)
        self.space |= text.startswith(" ")
        if words := text.strip(" "):
            self.write(words)
            self.space = text.endswith(" ")

    def write_lines(self, lines: Iterable[str]) -> None:
        for index, line in enumerate(lines):
            self.breaks += index > 0
            if line:
                self.write(line)

    def lines(self) -> list[str]:
        text = "".join(self.parts).replace("\xa0", " ").replace("\xad", "").rstrip()
        return [line.rstrip() for line in text.split("\n")] if text else []


@dataclass(frozen=True)
class _Cell:
    column: int
    span: int
    lines: list[str]
    alignment: str | None


def _filter_displayed(nodes: Iterable[Element | str]) -> list[Element | str]:
    return [
        node
        for node in nodes
        if isinstance(node, str) or node.style["display"] != "none"
    ]


def _render_nodes(
    nodes: Iterable[Element | str],
    builder: _TextBuilder,
    inherited: _InheritedStyle,
    markers: dict[int, str] | None = None,
) -> None:
    for node in _filter_displayed(nodes):
        if not isinstance(node, str):
            _render_element(
                node,
                builder,
                _inherit_style(inherited, node),
                (markers or {}).get(id(node), "- "),
            )
        elif not inherited.visible:
            builder.space = True
        elif inherited.preformatted:
            builder.write_lines(node.split("\n"))
        else:
            builder.write_words(node)


def _render_element(
    element: Element, builder: _TextBuilder, inherited: _InheritedStyle, marker: str
) -> None:
    tag, children = element.tag, element.children
    if tag == "br":
        builder.breaks += 1
    elif (
        tag == "input"
        and element.attributes.get("type", "text").lower() in LABELLED_INPUT_TYPES
    ):
        children = [
            f" {element.attributes.get('value') or element.attributes.get('placeholder', '')} "
        ]
    elif tag == "details" and "open" not in element.attributes:
        children = [child for child in children if _get_tag(child) == "summary"][:1]
    elif tag in PREFORMATTED_TAGS and children and isinstance(children[0], str):
        children = [children[0].removeprefix("\n"), *children[1:]]

    is_inline = (
        element.style["display"].startswith(("inline", "contents")) and tag != "table"
    )
    breaks = (
        0
        if is_inline
        else (
            2
            if tag in SPACED_TAGS and not (tag in LIST_TAGS and builder.margins)
            else 1
        )
    )
    depth = len(builder.margins)
    builder.separate(breaks)
    if not is_inline and (tag == "li" or tag in INDENTED_TAGS):
        builder.margins.append(marker if tag == "li" else "  ")
    # Inline list items, as in horizontal menus, are separated by CSS margins, so insert a space.
    builder.space |= is_inline and tag == "li"
    if tag == "table":
        _render_table(element, builder, inherited)
    else:
        _render_nodes(
            children,
            builder,
            inherited,
            _build_item_markers(element) if tag == "ol" else None,
        )
    del builder.margins[depth:]
    builder.separate(breaks)


def _build_item_markers(ordered_list: Element) -> dict[int, str]:
    """Return the marker for each item of an ordered list, keyed by ``id(item)``."""
    items = [
        child
        for child in _filter_displayed(ordered_list.children)
        if _get_tag(child) == "li"
    ]
    step = -1 if "reversed" in ordered_list.attributes else 1
    number = _get_int_attribute(ordered_list, "start", len(items) if step < 0 else 1)
    markers = {}
    for item in items:
        number = _get_int_attribute(item, "value", number)
        markers[id(item)] = (
            f"{_format_numeral(number, ordered_list.attributes.get('type', '1'))}. "
        )
        number += step
    return markers


def _format_numeral(number: int, list_type: str) -> str:
    """Format a number as letters (list type a or A) or Roman numerals (i or I), falling back to decimal."""
    numeral = ""
    if list_type in ("a", "A"):
        while number > 0:
            number, letter_index = divmod(number - 1, len(ascii_lowercase))
            numeral = ascii_lowercase[letter_index] + numeral
    elif list_type in ("i", "I") and 0 < number < 4000:
        for symbol, value in ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            numeral += symbol * count
    return (numeral.upper() if list_type.isupper() else numeral) or str(number)


def _iter_table_rows(
    parent: Element, builder: _TextBuilder, inherited: _InheritedStyle
) -> Iterator[tuple[list[Element], _InheritedStyle]]:
    """Yield each row's cells and style. Captions and other content outside cells are rendered above the table."""
    for child in sorted(
        _filter_displayed(parent.children),
        key=lambda node: {"thead": -1, "tfoot": 1}.get(_get_tag(node), 0),
    ):
        if _get_tag(child) in ROW_GROUP_TAGS:
            yield from _iter_table_rows(
                child, builder, _inherit_style(inherited, child)
            )
        elif _get_tag(child) == "tr":
            nodes, row_style = _filter_displayed(child.children), _inherit_style(
                inherited, child
            )
            _render_nodes(
                (node for node in nodes if _get_tag(node) not in CELL_TAGS),
                builder,
                row_style,
            )
            yield [node for node in nodes if _get_tag(node) in CELL_TAGS], row_style
        else:
            _render_nodes([child], builder, inherited)


def _render_table(
    table: Element, builder: _TextBuilder, inherited: _InheritedStyle
) -> None:
    grid: list[list[_Cell]] = []
    next_free_row: dict[int, int] = {}
    for row, (cells, row_style) in enumerate(
        _iter_table_rows(table, builder, inherited)
    ):
        grid.append([])
        column = 0
        for cell in cells:
            while next_free_row.get(column, 0) > row:
                column += 1
            span = min(max(_get_int_attribute(cell, "colspan", 1), 1), MAX_COLUMN_SPAN)
            cell_builder = _TextBuilder()
            _render_nodes(cell.children, cell_builder, _inherit_style(row_style, cell))
            alignment = cell.style.get("text-align", cell.attributes.get("align"))
            grid[row].append(_Cell(column, span, cell_builder.lines(), alignment))
            next_free_row.update(
                dict.fromkeys(
                    range(column, column + span),
                    row + _get_int_attribute(cell, "rowspan", 1),
                )
            )
            column += span
    builder.separate(1)
    builder.write_lines(_align_columns(grid, len(next_free_row)))


def _align_columns(grid: list[list[_Cell]], num_columns: int) -> Iterator[str]:
    """Yield the aligned lines of a table. A spanning cell that does not fit widens the last column it spans."""
    widths = [0] * num_columns
    for cell in sorted(
        (cell for row in grid for cell in row if cell.lines), key=lambda cell: cell.span
    ):
        required_width = (
            min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH) + COLUMN_GAP
        )
        widths[cell.column + cell.span - 1] += max(
            0, required_width - sum(widths[cell.column : cell.column + cell.span])
        )
    offsets = list(accumulate(widths, initial=0))
    for cells in grid:
        line_index = 0
        while cells := [cell for cell in cells if len(cell.lines) > line_index]:
            parts, line_width = [], 0
            for cell in cells:
                text = cell.lines[line_index]
                free_width = max(
                    0,
                    offsets[cell.column + cell.span]
                    - offsets[cell.column]
                    - COLUMN_GAP
                    - _display_width(text),
                )
                start = offsets[cell.column] + {
                    "right": free_width,
                    "center": free_width // 2,
                }.get(cell.alignment, 0)
                padding = max(start - line_width, COLUMN_GAP if parts else 0)
                parts += [" " * padding, text]
                line_width += padding + _display_width(text)
            yield "".join(parts)
            line_index += 1


def _display_width(text: str) -> int:
    """Return the width in terminal columns, counting wide East Asian characters as 2 and combining marks as 0."""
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


def _inherit_style(parent: _InheritedStyle, element: Element) -> _InheritedStyle:
    tag, style = element.tag, element.style
    if len(style) == 1 and tag not in PREFORMATTED_TAGS:
        return parent
    visible = {"visible": True, "hidden": False, "collapse": False}.get(
        style.get("visibility"), parent.visible
    )
    white_space = style.get(
        "white-space",
        "pre" if tag in PREFORMATTED_TAGS or parent.preformatted else "normal",
    )
    return _InheritedStyle(visible, white_space.startswith("pre"))


def _get_tag(node: Element | str) -> str | None:
    return None if isinstance(node, str) else node.tag


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
