"""Plain-text rendering of an HTML element tree."""

import re
from collections.abc import Iterator
from itertools import count, repeat
from typing import NamedTuple

from cupel.llm.html.grid import Cell, align
from cupel.llm.html.style import Styles
from cupel.llm.html.tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    TABLE_PARTS,
    Document,
    Element,
)

# Tags grouped by their default browser rendering.
NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc metadata object rp template video".split()
)
PREFORMATTED = frozenset("pre listing textarea xmp".split())
TAGS_WITH_MARGINS = (HEADINGS | LISTS).union(
    "p blockquote dl figure hr listing pre table xmp".split()
)
DEFAULT_DISPLAY = {
    **dict.fromkeys(BLOCKS | TABLE_PARTS | {"option", "textarea"}, "block"),
    **dict.fromkeys(("button", "input", "select"), "inline-block"),
}
BLOCK_DISPLAYS = frozenset(
    "block flex flow-root grid list-item table table-row".split()
)
BOX_DISPLAYS = frozenset(
    "inline-block inline-flex inline-grid inline-table table-cell".split()
)
LABELLED_INPUTS = frozenset(
    "button email number reset search submit tel text url".split()
)
INDENTS = {"blockquote": "  ", "dd": "  "}
BULLET = "- "
ROMAN_NUMERALS = {
    **{"m": 1000, "cm": 900, "d": 500, "cd": 400, "c": 100, "xc": 90},
    **{"l": 50, "xl": 40, "x": 10, "ix": 9, "v": 5, "iv": 4, "i": 1},
}

NO_BREAK_SPACE = "\xa0"
_SPACES = re.compile("  +")
_INTEGER = re.compile(r"\s*([-+]?[0-9]{1,9})")


class InheritedStyle(NamedTuple):
    """Style properties that an element's children inherit."""

    visible: bool = True
    white_space: str = "normal"
    # Item markers for the innermost enclosing list.
    markers: Iterator[str] | None = None


class TextFlow:
    """Line buffer that collapses consecutive whitespace and adjacent margins."""

    __slots__ = ("lines", "inline", "margin")

    def __init__(self):
        self.lines: list[str] = []
        self.inline: list[str] = []
        self.margin = False

    def write_preserving(self, text: str, white_space: str) -> None:
        if white_space != "pre-line":
            text = text.expandtabs().replace(" ", NO_BREAK_SPACE)
        *complete_lines, remainder = text.split("\n")
        for line in complete_lines:
            self.inline.append(line)
            self.break_line()
        self.inline.append(remainder)

    def end_line(self) -> bool:
        """Flush the current line. Return False if it was blank."""
        if not self.inline:
            return False
        text = (
            "".join(self.inline)
            .replace("\n", " ")
            .replace("\t", " ")
            .replace("\f", " ")
        )
        self.inline.clear()
        text = _SPACES.sub(" ", text).lstrip(" ").replace(NO_BREAK_SPACE, " ").rstrip()
        if text:
            self.add([text])
        return bool(text)

    def break_line(self) -> None:
        if not self.end_line() and self.lines:
            self.lines.append("")

    def add(self, lines: list[str]) -> None:
        if lines:
            if self.margin and self.lines and self.lines[-1]:
                self.lines.append("")
            self.lines += lines
            self.margin = False

    def finish(self) -> list[str]:
        self.end_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


def _parse_integer(text: str | None, default: int) -> int:
    match = _INTEGER.match(text or "")
    return int(match[1]) if match else default


def _format_list_number(number: int, list_type: str) -> str:
    """Format a list number as letters (a, A), Roman numerals (i, I) or digits."""
    formatted, remaining = "", number
    if list_type in ("a", "A"):
        while remaining > 0:
            remaining, letter_index = divmod(remaining - 1, 26)
            formatted = chr(ord("a") + letter_index) + formatted
    elif list_type in ("i", "I") and 0 < number < 4000:
        for symbol, value in ROMAN_NUMERALS.items():
            repetitions, remaining = divmod(remaining, value)
            formatted += symbol * repetitions
    return (formatted.upper() if list_type.isupper() else formatted) or str(number)


class ListNumbering:
    """Generates item markers for an ordered list."""

    def __init__(self, element: Element):
        attributes = element.attributes()
        self._kind = attributes.get("type", "1")
        self._step = -1 if "reversed" in attributes else 1
        default_start = 1 if self._step == 1 else len(_find_children(element, ("li",)))
        self.restart(_parse_integer(attributes.get("start"), default_start))

    def restart(self, start: int) -> None:
        self._numbers = count(start, self._step)

    def __next__(self) -> str:
        return f"{_format_list_number(next(self._numbers), self._kind)}. "


def _find_children(element: Element, tags: tuple | frozenset) -> list[Element]:
    return [
        child
        for child in element.children
        if type(child) is Element and child.tag in tags
    ]


def _iter_options(element: Element) -> Iterator[Element]:
    for child in _find_children(element, ("option", "optgroup")):
        if child.tag == "option":
            yield child
        yield from _iter_options(child)


def _control_content(element: Element) -> list[Element | str]:
    """Return the visible content of an interactive element in its initial state."""
    attributes = element.attributes()
    if element.tag == "input":
        shows_value = attributes.get("type", "text").lower() in LABELLED_INPUTS
        return [attributes.get("value", "")] if shows_value else []
    if element.tag == "select" and "multiple" not in attributes:
        options = list(_iter_options(element))
        selected = [
            option for option in options if "selected" in option.attributes()
        ] or options
        return [
            text
            for option in selected[:1]
            for text in option.children
            if type(text) is str
        ]
    if element.tag in ("details", "dialog") and "open" not in attributes:
        return _find_children(element, ("summary",))[:1]
    return element.children


class Layout:
    """Traverses a page's element tree and renders it as text using the page's styles."""

    def __init__(self, styles: Styles):
        self._styles = styles

    def lines_of(
        self, nodes: list[Element | str], inherited: InheritedStyle
    ) -> list[str]:
        flow = TextFlow()
        self._nodes(nodes, flow, inherited)
        return flow.finish()

    def _nodes(
        self, nodes: list[Element | str], flow: TextFlow, inherited: InheritedStyle
    ) -> None:
        for node in nodes:
            if type(node) is not str:
                self._element(node, flow, inherited)
            elif not inherited.visible:
                flow.inline.append(" ")
            elif inherited.white_space.startswith("pre"):
                flow.write_preserving(node, inherited.white_space)
            else:
                flow.inline.append(node)

    def _resolve(
        self, element: Element, inherited: InheritedStyle
    ) -> tuple[str, InheritedStyle]:
        """Return the element's `display` value and the style its children inherit."""
        if element.tag in NON_RENDERED_TAGS:
            return "none", inherited
        if element.tag in PREFORMATTED:
            inherited = inherited._replace(white_space="pre")
        display = DEFAULT_DISPLAY.get(element.tag, "inline")
        if style := self._styles.of(element):
            visibility_flags = {"visible": True, "hidden": False, "collapse": False}
            inherited = inherited._replace(
                visible=visibility_flags.get(
                    style.get("visibility"), inherited.visible
                ),
                white_space=style.get("white-space", inherited.white_space),
            )
            if style.get("display", "revert") != "revert":
                display = style["display"]
        return display, inherited

    def _element(
        self, element: Element, flow: TextFlow, inherited: InheritedStyle
    ) -> None:
        display, inherited = self._resolve(element, inherited)
        if display == "none":
            return
        tag, content = element.tag, element.children
        if tag in ("details", "dialog", "input", "select"):
            content = _control_content(element)

        if tag == "br":
            flow.break_line()
        elif display in BLOCK_DISPLAYS:
            has_margin = tag in TAGS_WITH_MARGINS and not (
                tag in LISTS and inherited.markers
            )
            flow.end_line()
            flow.margin |= has_margin
            self._block(element, content, flow, inherited)
            flow.end_line()
            flow.margin |= has_margin
        elif display in BOX_DISPLAYS or tag == "li":
            self._nodes([" ", *content, " "], flow, inherited)
        else:
            self._nodes(
                ["“", *content, "”"] if tag == "q" else content, flow, inherited
            )

    def _block(
        self, element: Element, content: list, flow: TextFlow, inherited: InheritedStyle
    ) -> None:
        tag = element.tag
        if tag == "li" or tag in INDENTS:
            prefix = INDENTS.get(tag) or self._marker(element, inherited)
            if lines := self.lines_of(content, inherited):
                indent = " " * len(prefix)
                flow.add(
                    [prefix + lines[0], *(line and indent + line for line in lines[1:])]
                )
        elif tag in LISTS:
            markers = ListNumbering(element) if tag == "ol" else repeat(BULLET)
            if self._styles.of(element).get("list-style") == "none":
                markers = repeat("")
            self._nodes(content, flow, inherited._replace(markers=markers))
        elif tag == "table":
            self._table(element, flow, inherited._replace(markers=None))
        elif tag in PREFORMATTED:
            flow.add(self.lines_of(content, inherited))
        else:
            self._nodes(content, flow, inherited)

    @staticmethod
    def _marker(item: Element, inherited: InheritedStyle) -> str:
        if item.markup and isinstance(inherited.markers, ListNumbering):
            if match := _INTEGER.match(item.attributes().get("value", "")):
                inherited.markers.restart(int(match[1]))
        return next(inherited.markers) if inherited.markers else BULLET

    def _parts(
        self,
        parent: Element,
        tags: frozenset | set,
        flow: TextFlow,
        inherited: InheritedStyle,
    ) -> Iterator[tuple[Element, InheritedStyle]]:
        """Yield displayed children matching `tags`. Captions and other nodes precede the table."""
        for child in parent.children:
            if type(child) is Element and child.tag in tags:
                display, child_style = self._resolve(child, inherited)
                if display != "none":
                    yield child, child_style
            else:
                self._nodes([child], flow, inherited)

    def _cell(self, element: Element, inherited: InheritedStyle) -> Cell:
        attributes = element.attributes()
        return Cell(
            self.lines_of(element.children, inherited),
            column_span=max(1, _parse_integer(attributes.get("colspan"), 1)),
            row_span=max(1, _parse_integer(attributes.get("rowspan"), 1)),
            alignment=self._styles.of(element).get("text-align", "left"),
        )

    def _table(self, table: Element, flow: TextFlow, inherited: InheritedStyle) -> None:
        sections = {"thead": [], "tbody": [], "tfoot": []}
        for group, group_style in self._parts(table, ROW_GROUPS, flow, inherited):
            for row, row_style in self._parts(group, {"tr"}, flow, group_style):
                cells = [
                    self._cell(*cell)
                    for cell in self._parts(row, CELLS, flow, row_style)
                ]
                sections[group.tag].append(cells)
        flow.end_line()
        rows = [row for section in sections.values() for row in section]
        if (lines := align(rows)) is not None:
            flow.add(lines)
            return
        for row in rows:
            flow.margin = True
            flow.add([line for cell in row for line in cell.lines])


def render(markup: str) -> tuple[str | None, str]:
    """Return a page's title and its visible text.

    The body element is always treated as visible, since pages only hide it until their scripts run.
    """
    document = Document(markup)
    layout = Layout(Styles(document.style_sheets, document.root))
    return document.title, "\n".join(
        layout.lines_of(document.body.children, InheritedStyle())
    )
