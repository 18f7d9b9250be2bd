"""Parse possibly malformed HTML into text blocks and their elements in a single linear pass."""

import html
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags for text structure and for page layout. Both kinds mark block boundaries.
TEXT_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup hr li ol p pre summary "
    "table tbody tfoot thead tr ul".split()
)
LAYOUT_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header html main menu nav section "
    "td th".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Raw text elements, which are not parsed as markup, and elements that hold no readable text.
_RAW_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
# Open blocks that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADINGS,
}

_MARKUP_RE = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+(?:>|\Z)
    |(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_RE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element. ``block`` is itself if block-level, else its nearest block ancestor."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    block: "Element | None" = None
    is_link: bool = False
    is_silent: bool = False


@dataclass(frozen=True)
class Block:
    """Decoded, whitespace-normalized text with its element and link character count."""

    element: Element
    text: str
    linked: int


class Page:
    """A parsed page, with its ``elements`` (parents first) and text ``blocks`` in document order.

    Missing end tags are inferred, and unmatched ones are ignored. Hidden text is excluded, as is
    text in inline elements that match ``is_unwanted``. Two consecutive ``<br>`` tags end a block.
    """

    def __init__(self, markup: str, is_unwanted: Callable[[Element], bool]) -> None:
        root = Element("html", {}, None)
        root.block = root
        self.elements, self.blocks = [root], []
        self._is_unwanted = is_unwanted
        self._current = root
        self._open = Counter()
        self._pieces = []
        self._linked = 0
        self._after_break = False
        position = 0
        while match := _MARKUP_RE.search(markup, position):
            self._add_text(markup[position : match.start()])
            position = match.end()
            tag = (match[2] or "").lower()
            if match[1]:
                self._end(tag)
            elif tag in _RAW_TAGS and not match[3].endswith("/"):
                end_match = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(
                    markup, position
                )
                position = end_match.start() if end_match else len(markup)
            elif tag:
                self._start(tag, match[3])
        self._add_text(markup[position:])
        self._end_block()

    def _add_text(self, raw: str) -> None:
        if raw and not self._current.is_silent:
            text = (
                html.unescape(_OVERLONG_CHARREF_RE.sub("�", raw)) if "&" in raw else raw
            )
            self._pieces.append(text)
            self._linked += self._current.is_link * len(text.strip())
            self._after_break &= text.isspace()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._current.block, text, min(self._linked, len(text)))
            )
        self._pieces, self._linked, self._after_break = [], 0, False

    def _start(self, tag: str, raw_attrs: str) -> None:
        is_block = tag in TEXT_TAGS or tag in LAYOUT_TAGS
        if is_block or (tag == "br" and self._after_break):
            self._end_block()
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        while is_block and self._current.block.tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._end(self._current.block.tag)
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head")
            or (raw_attrs.endswith(" /") or raw_attrs == "/")
        ):
            return
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_RE.findall(raw_attrs)
        }
        parent = self._current
        element = self._current = Element(tag, attributes, parent, parent.block)
        if is_block:
            element.block = element
        element.is_link = parent.is_link or (tag == "a" and "href" in attributes)
        element.is_silent = (
            parent.is_silent
            or tag in _IGNORED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_RE.search(attributes.get("style", "")))
            or (
                not is_block
                and parent.block.tag != "pre"
                and self._is_unwanted(element)
            )
        )
        self.elements.append(element)
        self._open[self._scope(element)] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost matching element. Inline end tags are scoped to the current block."""
        if tag in HEADINGS and self._current.block.tag in HEADINGS:
            tag = self._current.block.tag
        if self._open[tag, None]:
            self._end_block()
        elif not self._open[tag, self._current.block]:
            return
        while True:
            closed, self._current = self._current, self._current.parent
            self._open[self._scope(closed)] -= 1
            if closed.tag == tag:
                return

    @staticmethod
    def _scope(element: Element) -> tuple[str, Element | None]:
        return element.tag, None if element.block is element else element.block
