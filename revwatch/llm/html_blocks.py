"""Split HTML into visible text blocks, each linked to its containing element.

The parser is single-pass and non-recursive. It accepts any input, including unclosed, misnested or
truncated markup.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum, auto
from html import unescape
from itertools import takewhile
from typing import NamedTuple


class Zone(Enum):
    """The type of a page region, as indicated by its markup."""

    UNKNOWN = auto()
    ARTICLE = auto()
    HEADER = auto()
    BOILERPLATE = auto()


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element and the zone declared by its own tag and attributes."""

    tag: str
    parent: "Element | None"
    declared: Zone = Zone.UNKNOWN


class Block(NamedTuple):
    text: str
    link_share: float
    element: Element


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags, grouped by how they are rendered or parsed.
HEADINGS = _word_set("h1 h2 h3 h4 h5 h6")
_INLINE_TAGS = _word_set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture "
    "q ruby s samp small span strike strong sub sup time tt u var"
)
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _word_set(
    "iframe noembed noframes noscript script style textarea title"
)
_NON_TEXT_TAGS = _word_set(
    "audio button canvas datalist dialog map object rp rt select svg template video"
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "body": ("head",),
}

# Tags and keywords (in class, id and role attributes) that identify page zones.
_ZONE_OF_TAG = {"article": Zone.ARTICLE, "main": Zone.ARTICLE, "header": Zone.HEADER}
_BOILERPLATE_TAGS = _word_set("aside footer form menu nav")
_ARTICLE_WORDS = _word_set("article content entry main post story")
_HEADER_WORDS = _word_set("header masthead")
_BOILERPLATE_WORDS = _word_set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "discussion footer login menu menubar modal nav navbar navigation newsletter notice pager "
    "pagination popup promo recommended related replies reply respond search share sharing sidebar "
    "signup social sponsor sponsored subscribe tags toolbar topbar widget"
)
# Keywords after these, as in "page-with-sidebar" or "tag-cookies", don't identify the element's zone.
_DESCRIPTIVE_WORDS = _word_set("category has is no tag with without")

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF = re.compile(r"&#([0-9]{9,})")


def split_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return the page's text blocks and block-level elements, both in document order.

    Character references are decoded and whitespace within a block is collapsed. A single `<br>`
    counts as whitespace, but two in a row end the block.
    """
    parser, position = _BlockParser(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups("")
        tag = tag.lower()
        if is_end_tag:
            parser.end(tag)
        elif tag in _RAW_TEXT_TAGS:
            if not _is_self_closing(attributes):
                position = _RAW_TEXT_END[tag].search(html, position).end()
        elif tag:
            parser.start(tag, attributes)
    parser.text(html[position:])
    parser.end_block()
    return parser.blocks, parser.elements


class _OpenTag(NamedTuple):
    """An open tag, its nearest block-level element (possibly itself) and the flags its text inherits."""

    tag: str
    element: Element
    hidden: bool = False
    in_link: bool = False


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.elements = [Element("", None)]
        self._stack = [_OpenTag("", self.elements[0])]
        self._depths_of: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars, self._after_break = 0, False

    def text(self, raw: str) -> None:
        top = self._stack[-1]
        if top.hidden:
            return
        text = (
            unescape(_LONG_CHAR_REF.sub(_truncate_char_ref, raw)) if "&" in raw else raw
        )
        self._parts.append(text)
        self._link_chars += len(" ".join(text.split())) if top.in_link else 0
        self._after_break &= text.isspace()

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in _VOID_TAGS:
            self._void(tag)
            return
        if tag in _NON_TEXT_TAGS and _is_self_closing(raw_attributes):
            return
        attributes = {
            k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(raw_attributes)
        }
        is_block = tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS
        if is_block:
            self._end_implied(tag)
        elif tag == "a":
            self.end("a")
        _, element, hidden, in_link = self._stack[-1]
        zone = _declared_zone(tag, attributes)
        hidden = hidden or tag in _NON_TEXT_TAGS or _is_invisible(attributes)
        if is_block and not hidden:
            self.end_block()
            element = Element(tag, element, zone)
            self.elements.append(element)
        elif zone is Zone.BOILERPLATE and not (
            self._depths_of["pre"] or self._depths_of["code"]
        ):
            hidden = True
        self._depths_of[tag].append(len(self._stack))
        self._stack.append(
            _OpenTag(tag, element, hidden, in_link or "href" in attributes)
        )

    def end(self, tag: str) -> None:
        """Close the innermost matching tag. Inline tags other than `<a>` can't close a nested block."""
        if tag in HEADINGS and self._stack[-1].element.tag in HEADINGS:
            tag = self._stack[-1].element.tag
        if not self._depths_of[tag]:
            return
        depth = self._depths_of[tag][-1]
        current = self._stack[-1].element
        if (
            tag in _INLINE_TAGS
            and tag != "a"
            and self._stack[depth].element is not current
        ):
            return
        if self._stack[depth - 1].element is not current:
            self.end_block()
        while len(self._stack) > depth:
            self._depths_of[self._stack.pop().tag].pop()

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_density = min(1.0, self._link_chars / len(text))
            self.blocks.append(Block(text, link_density, self._stack[-1].element))
        self._parts, self._link_chars, self._after_break = [], 0, False

    def _void(self, tag: str) -> None:
        if self._stack[-1].hidden:
            return
        if tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True

    def _end_implied(self, tag: str) -> None:
        tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
        while True:
            top = self._stack[-1]
            innermost = top.tag if top.hidden else top.element.tag
            if innermost not in tags_to_close and not (
                innermost in HEADINGS and tag == "p"
            ):
                return
            self.end(innermost)


def _truncate_char_ref(reference: re.Match) -> str:
    """Truncate a numeric character reference to eight significant digits.

    Python rejects very long integer strings, and eight digits already exceed the Unicode range.
    """
    return f"&#0{reference[1].lstrip('0')[:8]}"


def _is_self_closing(raw_attributes: str) -> bool:
    return raw_attributes[-2:] in ("/", " /", '"/', "'/")


def _is_invisible(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _INVISIBLE_STYLE.search(attributes.get("style", ""))
    )


def _extract_name_keywords(name: str) -> Iterator[str]:
    words = map(str.lower, _NAME_WORD.findall(name))
    return takewhile(lambda word: word not in _DESCRIPTIVE_WORDS, words)


def _declared_zone(tag: str, attributes: dict[str, str]) -> Zone:
    if tag in _BOILERPLATE_TAGS:
        return Zone.BOILERPLATE
    if not attributes or tag in ("html", "body", "main"):
        return _ZONE_OF_TAG.get(tag, Zone.UNKNOWN)
    # Ignore the id of a heading or inline anchor, as it is usually derived from the element's text.
    keys = (
        ("class", "role")
        if tag in HEADINGS or tag in _INLINE_TAGS
        else ("class", "role", "id")
    )
    names = (name for key in keys for name in attributes.get(key, "").split())
    keywords = {word for name in names for word in _extract_name_keywords(name)}
    if keywords & _BOILERPLATE_WORDS:
        return Zone.BOILERPLATE
    if keywords & _HEADER_WORDS:
        return Zone.HEADER
    return _ZONE_OF_TAG.get(
        tag, Zone.ARTICLE if keywords & _ARTICLE_WORDS else Zone.UNKNOWN
    )
