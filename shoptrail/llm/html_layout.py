"""Plain-text layout for lines and table columns."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from typing import NamedTuple

# Longer lines overflow their column, so that one long cell does not add padding to all the others.
MAX_COLUMN_WIDTH = 60

_COLUMN_GAP = 2
_SPACES = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")


class TextFlow:
    """A line buffer that collapses whitespace within lines and margins between blocks."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._line: list[str] = []
        self._margin = 0

    def write(self, text: str, preformatted: bool = False) -> None:
        """Append text to the current line."""
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._line.append(line)
                self.break_line()
        else:
            text = _SPACES.sub(" ", text)
            if not self._line or self._line[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._line.append(text)

    def break_line(self) -> None:
        """End the current line, even if it is empty."""
        line, self._line = "".join(self._line).replace("\xa0", " ").rstrip(" "), []
        self.add_lines([line])

    def end_block(self, margin: int = 0) -> None:
        """End the current line, and leave at least ``margin`` blank lines before the next."""
        if self._line:
            self.break_line()
        self._margin = max(self._margin, margin)

    def add_lines(self, lines: list[str], marker: str = "") -> None:
        """Append complete lines, prefixing the first with ``marker`` and indenting the rest to match."""
        for line in lines:
            if not line:
                self._margin += 1
                continue
            self._lines += [""] * self._margin * bool(self._lines) + [marker + line]
            self._margin, marker = 0, " " * len(marker)

    def finish(self) -> list[str]:
        """Return all lines, excluding leading and trailing blank lines."""
        self.end_block()
        return self._lines


class _Cell(NamedTuple):
    column: int
    span: int
    align: str
    lines: list[str]


class TableGrid:
    """A grid of table cells, built row by row."""

    def __init__(self) -> None:
        self._rows: list[list[_Cell]] = [[]]
        # Maps each column to the last row covered by a rowspan.
        self._covered: dict[int, int] = defaultdict(int)

    def start_row(self) -> None:
        """Begin the next row."""
        self._rows.append([])

    def add_cell(
        self, lines: list[str], colspan: int, rowspan: int, align: str
    ) -> None:
        """Add a cell at the first unoccupied column of the current row."""
        row = self._rows[-1]
        column = row[-1].column + row[-1].span if row else 0
        while self._covered[column] >= len(self._rows):
            column += 1
        if rowspan > 1:
            last_row = len(self._rows) + rowspan - 1
            self._covered.update(
                dict.fromkeys(range(column, column + colspan), last_row)
            )
        row.append(_Cell(column, colspan, align, lines))

    def finish(self) -> list[str]:
        """Render the table as lines of text with aligned columns."""
        populated_rows = [[cell for cell in row if cell.lines] for row in self._rows]
        offsets = _column_offsets([cell for row in populated_rows for cell in row])
        result = []
        for row in populated_rows:
            height = max((len(cell.lines) for cell in row), default=0)
            lines, line_ends = [[] for _ in range(height)], [-_COLUMN_GAP] * height
            for cell in row:
                cell_width = (
                    offsets[cell.column + cell.span]
                    - offsets[cell.column]
                    - _COLUMN_GAP
                )
                for i, text in enumerate(cell.lines):
                    width = _display_width(text)
                    padding = max(cell_width - width, 0)
                    indent = {"right": padding, "center": padding // 2}.get(
                        cell.align, 0
                    )
                    start = max(
                        offsets[cell.column] + indent, line_ends[i] + _COLUMN_GAP
                    )
                    lines[i] += [" " * (start - max(line_ends[i], 0)), text]
                    line_ends[i] = start + width
            result += ["".join(line).rstrip(" ") for line in lines]
        return result


def _column_offsets(cells: list[_Cell]) -> dict[int, int]:
    """Return the smallest start offset for each column that fits the cells ending before it."""
    cells_by_end = defaultdict(list)
    for cell in cells:
        cells_by_end[cell.column + cell.span].append(cell)
    offsets, offset = {}, 0
    for column in sorted({*cells_by_end, *(cell.column for cell in cells)}):
        for cell in cells_by_end[column]:
            width = min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH)
            offset = max(offset, offsets[cell.column] + width + _COLUMN_GAP)
        offsets[column] = offset
    return offsets


def _display_width(text: str) -> int:
    """Return the width in terminal columns: wide characters count as two, combining ones as zero."""
    if text.isascii():
        return len(text)
    spacing_chars = (char for char in text if not unicodedata.combining(char))
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF") for char in spacing_chars
    )
