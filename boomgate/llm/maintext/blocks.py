"""A lenient, linear-time HTML parser that builds an element tree and extracts the visible text blocks at its leaves."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead
    tr ul""".split()
)
# Void elements and implied elements (html, head, body).
_UNTRACKED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*+)?(?:>|\Z)", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Open elements that each start tag implicitly closes. Every block-level tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    **dict.fromkeys(HEADINGS | {"p"}, HEADINGS),
}


@dataclass(frozen=True, slots=True)
class Attributes:
    # Tokens from the class, id, role and itemprop attributes.
    names: frozenset[str] = frozenset()
    hidden: bool = False
    # The data-label attribute, used to annotate elements in training pages.
    label: str | None = None


@dataclass(slots=True, eq=False)
class Element:
    number: int
    tag: str
    attributes: Attributes
    parent: "Element | None"
    hidden: bool = False
    in_link: bool = False
    # The nearest block-level element: this element or an ancestor.
    box: "Element" = field(init=False, repr=False)

    def __post_init__(self):
        self.box = (
            self if self.parent is None or self.tag in _BLOCK_TAGS else self.parent.box
        )

    @property
    def container(self) -> "Element":
        """The nearest block-level ancestor, or the element itself if it is the root."""
        return self.parent.box if self.parent else self


@dataclass(slots=True)
class Block:
    text: str
    link_share: float
    # The innermost element that contains all of the text.
    element: Element


@lru_cache(maxsize=256)
def _parse_attributes(source: str) -> Attributes:
    values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in reversed(_ATTRIBUTE.findall(source))
    }
    identifiers = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    names = frozenset(
        word.lower()
        for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", identifiers)
    )
    hidden = "hidden" in values or bool(
        _HIDING_STYLE.search(values.get("style", "").lower())
    )
    return Attributes(names, hidden, values.get("data-label"))


def _decode_char_refs(text: str) -> str:
    """Decode HTML character references.

    Overlong decimal references are truncated first. They remain outside the Unicode range and decode to U+FFFD.
    """
    return html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text) if "&#" in text else text)


class Page:
    """A parsed page: ``elements`` in document order (root first) and text ``blocks`` with whitespace collapsed.

    Text in scripts, styles, comments and hidden elements is ignored. Unclosed and unmatched tags are tolerated.
    """

    def __init__(self, source: str):
        self.elements = [Element(0, "", Attributes(), None)]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open = Counter()
        self._runs = []
        pos = 0
        while markup := _MARKUP.search(source, pos):
            if markup.start() > pos:
                self._add_text(source[pos : markup.start()])
            pos, (closing, tag, attributes) = markup.end(), markup.groups()
            if not tag:
                continue
            tag = tag.lower()
            if closing:
                self._end(tag)
            elif tag not in _RAW_TEXT_ENDS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                end_match = _RAW_TEXT_ENDS[tag].search(source, pos)
                pos = end_match.end() if end_match else len(source)
        self._add_text(source[pos:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._current.hidden:
            self._runs.append((_decode_char_refs(text), self._current))

    def _end_block(self) -> None:
        runs, self._runs = self._runs, []
        if visible := [
            (text, element) for text, element in runs if text and not text.isspace()
        ]:
            raw_text = "".join([text for text, _ in runs])
            link_chars = sum(
                len(text.strip()) for text, element in visible if element.in_link
            )
            first, last = visible[0][1], visible[-1][1]
            text = " ".join(raw_text.split())
            self.blocks.append(
                Block(
                    text,
                    min(link_chars / len(text), 1),
                    first if first is last else first.box,
                )
            )

    def _pop(self) -> Element:
        closed, self._current = self._current, self._current.parent
        self._open[self._scope(closed.tag)] -= 1
        return closed

    def _scope(self, tag: str) -> str | tuple[str, int]:
        """Return the key that matches end tags to open elements. Only formatting tags are scoped to their block."""
        return (
            (tag, self._current.box.number)
            if tag in ("b", "i", "u", "em", "strong", "font", "span")
            else tag
        )

    def _start(self, tag: str, source: str) -> None:
        attributes = _parse_attributes(source)
        if tag in _BLOCK_TAGS:
            while (
                self._current.box.tag == "p"
                or self._current.box.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._end(self._current.box.tag)
            self._end_block()
        elif tag == "br":
            self._add_text(" ")
        elif tag == "a" and self._current.tag == "a":
            self._pop()
        if (
            tag in _UNTRACKED_TAGS
            or source.endswith("/")
            and tag not in _BLOCK_TAGS
            and tag != "a"
        ):
            return
        parent = self._current
        hidden = parent.hidden or attributes.hidden or tag in _NON_TEXT_TAGS
        in_link = parent.in_link or tag == "a" and "href" in source.lower()
        self._current = Element(
            len(self.elements), tag, attributes, parent, hidden, in_link
        )
        self.elements.append(self._current)
        self._open[self._scope(tag)] += 1

    def _end(self, tag: str) -> None:
        if self._open[self._scope(tag)]:
            block_element = self._current.box
            while self._pop().tag != tag:
                pass
            if self._current.box is not block_element:
                self._end_block()
        elif tag in ("p", "br"):
            self._add_text(" ")
