"""Parse HTML into an element tree in time linear in the size of the page."""

import html
import re

# Tag names, grouped by their category in the HTML standard.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT = "script style title textarea xmp iframe noembed noframes noscript".split()
FORMATTING = frozenset("b big code em font i nobr s small strike strong tt u".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("ul ol menu dir".split())
CELLS = frozenset({"td", "th"})
ROW_GROUPS = frozenset({"thead", "tbody", "tfoot"})
TABLE_PARTS = CELLS | ROW_GROUPS | {"tr", "caption", "colgroup"}
BLOCKS = (HEADINGS | LISTS).union(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main nav p pre search section summary
    table xmp""".split()
)

# These three elements are always implied, so their tags may appear anywhere or be omitted.
_ROOT_TAGS = frozenset({"html", "head", "body"})
# Scope boundaries: a search of the open element stack stops at these tags.
_TABLE_SCOPE = frozenset({"table", "template"})
_SCOPE = _TABLE_SCOPE | CELLS | {"caption", "object", "marquee"}
_PARAGRAPH_SCOPE = _SCOPE | {"button"}
_LIST_SCOPE = _SCOPE | LISTS
_ITEM_SCOPE = _SCOPE | BLOCKS - {"address", "div", "p"}
# Maps a start tag to the open elements it implicitly closes and the scope that bounds the search.
_IMPLIED_ENDS = {
    "li": ({"li"}, _ITEM_SCOPE),
    "dd": ({"dd", "dt"}, _ITEM_SCOPE),
    "dt": ({"dd", "dt"}, _ITEM_SCOPE),
    "a": ({"a"}, _SCOPE | BLOCKS),
    "button": ({"button"}, _SCOPE),
    "option": ({"option"}, _SCOPE | {"select"}),
    "optgroup": ({"optgroup"}, _SCOPE | {"select"}),
    "rp": ({"rp", "rt"}, _SCOPE | {"ruby"}),
    "rt": ({"rp", "rt"}, _SCOPE | {"ruby"}),
    "table": ({"table"}, _SCOPE),
}

# As in browsers, elements nested deeper than this limit become siblings. No text is lost.
MAX_DEPTH = 128
# Unclosed formatting tags have a lower limit, which reserves depth for structural elements.
MAX_FORMATTING_DEPTH = 16

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TOKEN = re.compile(
    rf"""
      (?P<text> [^<]++ | <(?![a-z!?/]) )
    | < (?P<raw_tag> {"|".join(RAW_TEXT)} ) (?=[\s/>]) (?P<raw_attributes> {_ATTRIBUTES} ) >?
        (?P<content> .*? ) (?: </ (?P=raw_tag) (?=[\s/>]) [^>]*+ >? | \Z )
    | < (?P<closing> /? ) (?P<tag> [a-z][^\s/>]*+ ) (?P<attributes> {_ATTRIBUTES} ) >?
    | <!-- (?: -?> | .*? (?: --!?> | \Z ) )
    | < [^>]*+ >?
    """,
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Truncates numeric references longer than any code point; int() rejects thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#0*+([0-9]{1,8})[0-9]*+|&#0++")


def _unescape(text: str) -> str:
    if "&#" in text:
        text = _OVERLONG_REFERENCE.sub(lambda match: f"&#{match[1] or 0}", text)
    return html.unescape(text)


class Element:
    """An HTML element with its tag, unparsed attributes and child elements or text nodes."""

    __slots__ = ("tag", "markup", "children")

    def __init__(self, tag: str, markup: str = ""):
        self.tag = tag
        self.markup = markup
        self.children: list[Element | str] = []

    def attributes(self) -> dict[str, str]:
        """Return the attributes keyed by lowercase name, keeping the first of any duplicates."""
        matches = reversed(_ATTRIBUTE.findall(self.markup))
        return {name.lower(): _unescape("".join(value)) for name, *value in matches}


class Document:
    """A parsed HTML page with its `root` and `body` elements, `title` and CSS `style_sheets`."""

    def __init__(self, markup: str):
        self.root = Element("html")
        self.body = Element("body")
        self.root.children.append(self.body)
        self.title: str | None = None
        self.style_sheets: list[str] = []
        self._open = [self.body]

        if "\r" in markup:
            markup = markup.replace("\r\n", "\n").replace("\r", "\n")
        for token in _TOKEN.finditer(markup.removeprefix("\N{BOM}").replace("\0", "")):
            text, raw_tag, raw_attributes, content, closing, tag, attributes = (
                token.groups()
            )
            if text:
                self._open[-1].children.append(_unescape(text) if "&" in text else text)
            elif closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            elif raw_tag:
                self._raw_text(Element(raw_tag.lower(), raw_attributes), content)

    def _find(self, tags: set | frozenset | tuple, scope: frozenset) -> int:
        """Return the depth of the innermost open element in `tags`, or 0 if none is in scope."""
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self._open[depth].tag
            if tag in tags:
                return depth
            if tag in scope:
                break
        return 0

    def _close(self, tags: set | frozenset | tuple, scope: frozenset) -> bool:
        depth = self._find(tags, scope)
        if depth:
            del self._open[depth:]
        return depth > 0

    def _push(self, element: Element) -> None:
        if len(self._open) > MAX_DEPTH:
            self._open.pop()
        self._open[-1].children.append(element)
        self._open.append(element)

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _ROOT_TAGS:
            for implied in (self.root, self.body):
                if implied.tag == tag:
                    implied.markup = implied.markup or attributes
            return
        element = Element(tag, attributes)
        if tag in TABLE_PARTS:
            self._start_table_part(element)
            return
        if tag in _IMPLIED_ENDS:
            self._close(*_IMPLIED_ENDS[tag])
        if tag in BLOCKS:
            self._close(("p",), _PARAGRAPH_SCOPE)
            if tag in HEADINGS and self._open[-1].tag in HEADINGS:
                self._open.pop()
        elif tag in FORMATTING:
            if all(
                ancestor.tag in FORMATTING
                for ancestor in self._open[-MAX_FORMATTING_DEPTH:]
            ):
                self._open.pop()
        if tag in VOID or attributes.endswith("/") and self._is_foreign(tag):
            self._open[-1].children.append(element)
        else:
            self._push(element)

    def _is_foreign(self, tag: str) -> bool:
        """Return whether the tag is SVG or MathML content, the only place tags can self-close."""
        return tag in ("svg", "math") or self._find(("svg", "math"), BLOCKS) > 0

    def _start_table_part(self, element: Element) -> None:
        """Open a table part, applying implied end and start tags. Ignored outside a table."""
        depth = self._find(("table",), _TABLE_SCOPE)
        if not depth:
            return
        parents = [("tbody", ROW_GROUPS), ("tr", {"tr"})]
        num_parents = 2 if element.tag in CELLS else 1 if element.tag == "tr" else 0
        for implied_tag, allowed_tags in parents[:num_parents]:
            depth += 1
            if depth >= len(self._open) or self._open[depth].tag not in allowed_tags:
                del self._open[depth:]
                self._push(Element(implied_tag))
        del self._open[depth + 1 :]
        self._push(element)

    def _end_tag(self, tag: str) -> None:
        if tag in _ROOT_TAGS:
            return
        if self._open[-1].tag == tag:
            self._open.pop()
        elif tag == "br":
            self._start_tag(tag, "")
        elif tag == "p":
            if not self._close(("p",), _PARAGRAPH_SCOPE):
                self._open[-1].children.append(Element("p"))
        elif tag == "template":
            self._close((tag,), frozenset())
        elif tag in TABLE_PARTS or tag == "table":
            self._close((tag,), _TABLE_SCOPE)
        elif tag in BLOCKS or tag in _PARAGRAPH_SCOPE:
            scope = _LIST_SCOPE if tag == "li" else _SCOPE
            self._close(HEADINGS if tag in HEADINGS else (tag,), scope)
        elif depth := self._find((tag,), _SCOPE):
            # A misnested inline end tag, as in <b><p></b></p>, leaves nested block elements open.
            self._open[depth:] = [
                node for node in self._open[depth:] if node.tag in BLOCKS
            ]

    def _raw_text(self, element: Element, content: str) -> None:
        if element.tag == "style":
            if not element.markup or element.attributes().get("media", "all") in (
                "all",
                "screen",
            ):
                self.style_sheets.append(content)
        elif element.tag == "title":
            if self.title is None and not self._is_foreign(element.tag):
                self.title = " ".join(_unescape(content).split())
        elif element.tag in ("textarea", "xmp"):
            element.children.append(
                content if element.tag == "xmp" else _unescape(content)
            )
            self._open[-1].children.append(element)
