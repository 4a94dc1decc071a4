"""CSS selector matching in a single top-down traversal of the element tree.

A selector is a chain of steps, such as `nav`, `> ul` and `.item`. An element matches a step if it
satisfies all of the step's simple selectors and the previous step matched the ancestor or sibling
specified by the combinator. Each element is therefore visited once, with no backtracking.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

from cupel.llm.html.tree import Element

_PART = re.compile(
    r"""
      \s*+ (?P<combinator> [>+~] ) \s*+ | (?P<space> \s++ )
    | (?P<name> [.\#]? (?:[\w-]|\\.)++ | \* | :root\b )
    | \[ (?P<attribute> [\w-]++ ) (?: = ["']? (?P<value> [^]["']*+ ) ["']? )? \]
    | (?P<absent> :: | :(?:hover|focus|active|target|visited|before|after)\b )
    | :[\w-]++ (?: \( [^()]*+ \) )? | \[ [^][]*+ \]
    | (?P<invalid> . )
    """,
    re.VERBOSE | re.DOTALL,
)


@dataclass(eq=False)
class Step:
    before: "Step | None"
    combinator: str
    names: frozenset[str]


def _get_simple_selectors(element: Element) -> set[str]:
    """Return all simple selectors that match the element."""
    selectors = {"*", element.tag, ":root" if element.tag == "html" else "*"}
    for attribute, value in element.attributes().items():
        selectors |= {f"[{attribute}]", f"[{attribute}={value}]"}
        if attribute == "class":
            selectors.update(f".{class_name}" for class_name in value.split())
        elif attribute == "id":
            selectors.add(f"#{value}")
    return selectors


def _name(token: re.Match) -> str:
    if name := token["name"]:
        return name.replace("\\", "") if name[0] in ".#" else name.lower()
    value = "" if token["value"] is None else f"={token['value']}"
    return f"[{token['attribute'].lower()}{value}]"


class SelectorTrie:
    """Trie of tag, class, id and attribute selectors, in which common prefixes share steps."""

    def __init__(self):
        self._steps: dict[tuple, Step] = {}
        self._by_name: dict[str, list[Step]] = defaultdict(list)

    def add(self, selector: str) -> tuple[Step | None, bool]:
        """Insert a selector and return its last step and whether all its conditions are supported.

        The step is None if the selector is invalid, targets a pseudo-element, or depends on user
        interaction, such as `:hover`.
        """
        step = None
        combinator = " "
        names = {"*"}
        fully_supported = True
        for token in _PART.finditer(selector):
            if token["absent"] or token["invalid"]:
                return None, True
            if token["combinator"] or token["space"]:
                step = self._step(step, combinator, names)
                combinator = token["combinator"] or " "
                names = {"*"}
            elif token["name"] or token["attribute"]:
                names.add(_name(token))
            else:
                fully_supported = False
        is_incomplete = not selector or selector[0] in ">+~" or selector[-1] in ">+~"
        return (
            None if is_incomplete else self._step(step, combinator, names)
        ), fully_supported

    def _step(
        self, previous_step: Step | None, combinator: str, names: set[str]
    ) -> Step:
        step_key = previous_step, combinator, frozenset(names)
        if step_key not in self._steps:
            self._steps[step_key] = Step(*step_key)
            most_selective = max(
                names, key=lambda name: (name[0] in ".#[", name != "*", name)
            )
            self._by_name[most_selective].append(self._steps[step_key])
        return self._steps[step_key]

    def match(self, root: Element) -> Iterator[tuple[Element, set[Step]]]:
        """Yield (element, matched steps) for each element that matches at least one step."""
        stack = [([root], set(), set())]
        while stack:
            nodes, parent_steps, ancestor_steps = stack.pop()
            steps_by_combinator = {
                " ": ancestor_steps,
                ">": parent_steps,
                "+": set(),
                "~": set(),
            }
            for element in (node for node in nodes if type(node) is Element):
                names = _get_simple_selectors(element)
                matched = {
                    step
                    for name in names
                    for step in self._by_name.get(name, ())
                    if step.names <= names
                    and (
                        step.before is None
                        or step.before in steps_by_combinator[step.combinator]
                    )
                }
                steps_by_combinator["+"] = matched
                steps_by_combinator["~"] |= matched
                path_steps = (
                    ancestor_steps
                    if matched <= ancestor_steps
                    else ancestor_steps | matched
                )
                stack.append((element.children, matched, path_steps))
                if matched:
                    yield element, matched
