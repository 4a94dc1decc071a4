"""Table layout as aligned columns of monospaced text."""

import unicodedata
from collections import defaultdict
from dataclasses import dataclass

GUTTER = 2
# Wider tables are assumed to be page layout rather than data, and are better rendered cell by cell.
MAX_TABLE_WIDTH = 240


@dataclass(slots=True)
class Cell:
    lines: list[str]
    column_span: int = 1
    row_span: int = 1
    alignment: str = "left"
    column: int = 0
    row: int = 0


def display_width(text: str) -> int:
    """Return the monospaced width, counting wide characters as 2 and combining characters as 0."""
    if text.isascii():
        return len(text)
    return sum(
        2 if unicodedata.east_asian_width(character) in "WF" else 1
        for character in text
        if unicodedata.category(character) not in ("Mn", "Me", "Cf")
    )


def _place(rows: list[list[Cell]]) -> bool:
    """Assign cell positions, skipping columns occupied by row spans. Return False if too wide."""
    spanning_cells: list[Cell] = []
    for row_index, row in enumerate(rows):
        spanning_cells = [
            cell for cell in spanning_cells if cell.row + cell.row_span > row_index
        ]
        if (len(spanning_cells) + len(row)) * GUTTER > MAX_TABLE_WIDTH:
            return False
        occupied_spans = {cell.column: cell.column_span for cell in spanning_cells}
        column = 0
        for cell in row:
            while column in occupied_spans:
                column += occupied_spans[column]
            cell.row, cell.column = row_index, column
            column += cell.column_span
        spanning_cells += row
    return True


def _compute_grid_offsets(spans: list[tuple[int, int, int]]) -> dict[int, int]:
    """Compute the minimum offset of each grid line from the cells' (start, count, size) spans."""
    spans_by_end = defaultdict(list)
    for start, count, size in spans:
        spans_by_end[start + count].append((start, size))
    offsets, offset = {}, 0
    for line in sorted({start for start, _, _ in spans} | spans_by_end.keys()):
        offset = max(
            [offset, *(offsets[start] + size for start, size in spans_by_end[line])]
        )
        offsets[line] = offset
    return offsets


def align(rows: list[list[Cell]]) -> list[str] | None:
    """Render the table as column-aligned lines, or return None if it is too wide."""
    cells = [cell for row in rows for cell in row]
    if not _place(rows):
        return None
    widths = [
        max(map(display_width, cell.lines), default=-GUTTER) + GUTTER for cell in cells
    ]
    column_offsets = _compute_grid_offsets(
        [(cell.column, cell.column_span, width) for cell, width in zip(cells, widths)]
    )
    if max(column_offsets.values(), default=0) - GUTTER > MAX_TABLE_WIDTH:
        return None
    row_offsets = _compute_grid_offsets(
        [(cell.row, cell.row_span, len(cell.lines)) for cell in cells]
    )

    lines = [""] * max(row_offsets.values(), default=0)
    line_widths = [0] * len(lines)
    for cell in sorted(cells, key=lambda cell: cell.column):
        cell_width = (
            column_offsets[cell.column + cell.column_span]
            - column_offsets[cell.column]
            - GUTTER
        )
        for index, text in enumerate(cell.lines, row_offsets[cell.row]):
            width = display_width(text)
            indent = {
                "right": cell_width - width,
                "center": (cell_width - width) // 2,
            }.get(cell.alignment, 0)
            padding = max(
                column_offsets[cell.column] + indent - line_widths[index],
                GUTTER if line_widths[index] else 0,
            )
            lines[index] += " " * padding + text
            line_widths[index] += padding + width
    return [line.rstrip() for line in lines]
