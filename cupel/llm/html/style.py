"""Minimal CSS support for the properties that affect text visibility and layout."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from cupel.llm.html.selectors import SelectorTrie, Step
from cupel.llm.html.tree import Element

_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space|text-align|list-style(?:-type)?)\s*+:\s*+"
    r"([a-z-]++)([^;!]*+!\s*+important)?"
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_SELECTOR = re.compile(r"(?:[^,(]++|\([^)]*+)++")
_SCREEN_MEDIA_QUERY = re.compile(
    r"@media\s++(?:only\s++)?(?:screen|all)", re.IGNORECASE
)
# Specificity components, most significant first: ids; classes, attributes and pseudo-classes; tags.
_SPECIFICITY = tuple(map(re.compile, ("#", r"[.\[:]", r"(?<![^\s>+~])[A-Za-z]")))
_HIDDEN_VALUES = frozenset({"none", "hidden", "collapse"})
_STYLE_ATTRIBUTE_HINT = re.compile("hidden|style|align", re.IGNORECASE)

# An inline `style` attribute outranks the (ids, classes, tags) specificity of any selector.
_INLINE_SPECIFICITY = (float("inf"),)


class Declaration(NamedTuple):
    """A CSS declaration. For a given property, the one that sorts last takes precedence."""

    important: bool
    specificity: tuple
    position: int
    name: str
    value: str


def _parse_declarations(
    block: str, specificity: tuple, position: int
) -> list[Declaration]:
    return [
        Declaration(
            bool(match[3]), specificity, position + match.start(), match[1], match[2]
        )
        for match in _DECLARATION.finditer(block.lower())
    ]


def _parse_rules(style_sheet: str) -> Iterator[tuple[str, str, int]]:
    """Yield (selectors, declaration block, position) for each rule that applies to all screens."""
    # One entry per open block: its prelude and whether rules nested inside it apply.
    block_stack = [("", True)]
    for match in _BRACE.finditer(_COMMENT.sub("", style_sheet)):
        if match[2] == "{":
            prelude = match[1].rpartition(";")[2].strip()
            block_stack.append(
                (
                    prelude,
                    block_stack[-1][1] and bool(_SCREEN_MEDIA_QUERY.fullmatch(prelude)),
                )
            )
        elif len(block_stack) > 1:
            prelude, _ = block_stack.pop()
            if block_stack[-1][1] and not prelude.startswith("@"):
                yield prelude, match[1], match.start()


def _resolve_cascade(declarations: Iterable[Declaration]) -> list[Declaration]:
    return list({decl.name: decl for decl in sorted(declarations)}.values())


class Styles:
    """Resolves element styles from a page's embedded style sheets and attributes.

    A rule with an unsupported condition, such as `:first-child`, can unhide an element but never
    hide it, so text is kept when its visibility is uncertain.
    """

    def __init__(self, style_sheets: Iterable[str], root: Element):
        self._selectors = SelectorTrie()
        self._by_step: dict[Step, list[Declaration]] = defaultdict(list)
        for selectors, block, position in _parse_rules("\n".join(style_sheets)):
            if declarations := _resolve_cascade(
                _parse_declarations(block, (), position)
            ):
                for selector in _SELECTOR.findall(selectors):
                    self._add(selector.strip(), declarations)
        self._taken = dict(self._selectors.match(root)) if self._by_step else {}

    def _add(self, selector: str, declarations: list[Declaration]) -> None:
        step, fully_supported = self._selectors.add(selector)
        if step is None:
            return
        if not fully_supported:
            declarations = [
                decl._replace(value="revert" if decl.name == "display" else "inherit")
                for decl in declarations
                if decl.name in ("display", "visibility")
                and decl.value not in _HIDDEN_VALUES
            ]
        specificity = tuple(len(pattern.findall(selector)) for pattern in _SPECIFICITY)
        ranked_declarations = [
            decl._replace(specificity=specificity) for decl in declarations
        ]
        self._by_step[step] = _resolve_cascade(
            self._by_step[step] + ranked_declarations
        )

    def of(self, element: Element) -> dict[str, str]:
        """Return the properties set directly on the element by attributes and matching rules."""
        if not (
            element in self._taken
            or element.markup
            and _STYLE_ATTRIBUTE_HINT.search(element.markup)
        ):
            return {}
        attributes = element.attributes()
        declarations = _parse_declarations(
            attributes.get("style", ""), _INLINE_SPECIFICITY, 0
        )
        for step in self._taken.get(element, ()):
            declarations += self._by_step.get(step, ())

        style = {"display": "none"} if "hidden" in attributes else {}
        if "align" in attributes:
            style["text-align"] = attributes["align"].lower()
        return style | {
            decl.name.removesuffix("-type"): decl.value for decl in sorted(declarations)
        }
