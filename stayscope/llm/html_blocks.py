"""Parse possibly malformed HTML into text blocks linked to their nodes in the element tree."""

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html import unescape
from itertools import accumulate
from typing import NamedTuple


class Region(IntEnum):
    """Page region inferred from markup; higher values are more likely to be article content.

    ``FURNITURE`` marks boilerplate such as navigation, footers and ads.
    """

    FURNITURE = -2
    FORM = -1
    UNMARKED = 0
    CONTENT_CLASS = 1
    MAIN = 2
    ARTICLE = 3


# HTML tag categories.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp "
    "rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe"

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Keywords matched against an element's class, id and role attributes.
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "related replies reply share sidebar social subscribe toolbar widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_LAYOUT_WORDS = frozenset("category has layout no tag with without".split())

# Minimum number of non-link characters for a block to count as prose.
_PROSE_CHARS = 80

_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | ({_RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</\1\s*>|\Z)
            | (/?)([a-z][^\s/>]*) ([^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*) >?
            | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element opened by the ``number``-th start tag and spanning ``blocks[first:end]``."""

    tag: str
    parent: "Element | None"
    depth: int
    region: Region
    is_link: bool
    is_unshown: bool
    is_inline: bool
    number: int = 0
    first: int = 0
    end: int | None = None


class Block(NamedTuple):
    text: str
    link_chars: int
    element: Element


def split_blocks(html: str) -> list[Block]:
    """Return visible text blocks in page order, with entities decoded and whitespace collapsed."""
    parts = _MARKUP.split(_OVERLONG_CHAR_REF.sub("\ufffd", html.removeprefix("\ufeff")))
    blocks = _parse_blocks(parts, wrappers=())
    wrappers = _wrappers(blocks)
    return _parse_blocks(parts, wrappers) if wrappers else blocks


def _parse_blocks(parts: Sequence[str], wrappers: Collection[int]) -> list[Block]:
    parser = _ParserState(wrappers)
    parser.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


def _wrappers(blocks: Sequence[Block]) -> set[int]:
    """Find elements that wrap the article despite a boilerplate name such as 'sidebar-right'.

    A wrapper contains an <h1> and most of the prose on a page with no other marked content region.
    """
    if any(block.element.region > Region.UNMARKED for block in blocks):
        return set()
    sizes = (len(block.text) - block.link_chars for block in blocks)
    cum_prose = list(
        accumulate((size * (size >= _PROSE_CHARS) for size in sizes), initial=0)
    )
    cum_h1 = list(
        accumulate((block.element.tag == "h1" for block in blocks), initial=0)
    )
    # An element containing most of the prose must contain its midpoint, so walk up from there.
    element = (
        blocks[bisect_right(cum_prose, cum_prose[-1] / 2) - 1].element
        if cum_prose[-1]
        else None
    )
    wrapper_numbers = set()
    while element and element.region == Region.FURNITURE:
        first = element.first
        end = element.end or len(blocks)
        if (
            cum_h1[end] > cum_h1[first]
            and 2 * (cum_prose[end] - cum_prose[first]) > cum_prose[-1]
        ):
            wrapper_numbers.add(element.number)
        element = element.parent
    return wrapper_numbers


def tree_distance(left: Element, right: Element, limit: int) -> int:
    """Return the path length between two elements of a page, capped at ``limit``."""
    distance = 0
    while left is not right and distance < limit:
        left, right = (
            (left.parent, right) if left.depth > right.depth else (left, right.parent)
        )
        distance += 1
    return distance


class _ParserState:
    """Track the open elements and the current text block while parsing a page.

    Elements whose numbers are in ``wrappers`` are classified by tag only, ignoring attributes.
    """

    def __init__(self, wrappers: Collection[int]) -> None:
        self.blocks: list[Block] = []
        self._wrappers, self._started = wrappers, 0
        self._current = Element("", None, 0, Region.UNMARKED, False, False, False)
        self._containers = [self._current]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_chars = 0

    def add_text(self, raw_text: str) -> None:
        if not self._current.is_unshown:
            self._texts.append(unescape(raw_text))
            self._link_chars += (
                len(self._texts[-1].strip()) if self._current.is_link else 0
            )

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(Block(text, self._link_chars, self._containers[-1]))
            self._texts, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        self._started += 1
        declared_region, is_hidden = _classify_start_tag(
            tag, "" if self._started in self._wrappers else attributes
        )
        is_inline = (
            tag in _INLINE_TAGS or tag in _NON_TEXT_TAGS
        ) and declared_region == Region.UNMARKED
        if not is_inline and not self._current.is_unshown:
            self.end_block()
        if (
            tag not in _INLINE_TAGS
            and tag not in _NON_TEXT_TAGS
            and not self._open_tags["svg"]
        ):
            tags_to_close = _IMPLICITLY_CLOSED_BY.get(tag, ())
            while (
                open_tag := self._containers[-1].tag
            ) == "p" or open_tag in tags_to_close:
                self.end(open_tag)
        if tag == "br":
            self.add_text(" ")
        if (
            tag in _VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return
        parent = self._current
        self._current = Element(
            tag,
            parent,
            parent.depth + 1,
            _resolve_region(tag, declared_region, parent),
            parent.is_link or tag == "a",
            parent.is_unshown or is_hidden,
            is_inline or parent.is_unshown,
            number=self._started,
            first=len(self.blocks),
        )
        self._open_tags[tag] += 1
        if not self._current.is_inline:
            self._containers.append(self._current)

    def end(self, tag: str) -> None:
        """Close the innermost ``tag`` and its descendants; inline tags don't close other blocks."""
        if not self._open_tags[tag] and tag in ("p", "br"):
            self.add_text(" ")
        target_open_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_open_count >= 0:
            element = self._current
            if not element.is_inline:
                if tag in _INLINE_TAGS and element.tag != tag:
                    return
                self.end_block()
                self._containers.pop()
            element.end = len(self.blocks)
            self._open_tags[element.tag] -= 1
            self._current = element.parent


def _resolve_region(tag: str, declared_region: Region, parent: Element) -> Region:
    """Resolve an element's region from its declared region and its ancestors."""
    if (
        tag in HEADINGS
        and parent.tag == "header"
        and parent.parent.region == Region.ARTICLE
    ):
        return Region.ARTICLE
    if parent.region == Region.FURNITURE:
        # Only MAIN overrides boilerplate: it is unique, while comments and teasers use <article>.
        return declared_region if declared_region == Region.MAIN else parent.region
    if declared_region == Region.UNMARKED:
        return parent.region
    return (
        declared_region
        if declared_region < Region.UNMARKED
        else max(declared_region, parent.region)
    )


@lru_cache(maxsize=4096)
def _classify_start_tag(tag: str, attributes: str) -> tuple[Region, bool]:
    """Return a start tag's declared region and whether its content is hidden."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    is_hidden = (
        "hidden" in attrs or _INVISIBLE_STYLE.search(attrs.get("style", "")) is not None
    )
    words = set()
    for name in " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split():
        parts = {part.lower() for part in _NAME_PART.findall(name)}
        if parts.isdisjoint(_LAYOUT_WORDS):
            words |= parts
    if tag in ("html", "body"):
        return Region.UNMARKED, False
    return (
        _declared_region(tag, words, attrs.get("role")),
        is_hidden or tag in _NON_TEXT_TAGS,
    )


def _declared_region(tag: str, words: set[str], role: str | None) -> Region:
    if tag in _INLINE_TAGS or tag in _NON_TEXT_TAGS:
        return Region.FURNITURE if words & _ADVERT_WORDS else Region.UNMARKED
    if "main" in (tag, role):
        return Region.MAIN
    is_page_header = (
        "header" in words and not words & _CONTENT_WORDS and tag not in HEADINGS
    )
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS or is_page_header:
        return Region.FURNITURE
    if tag == "form":
        return Region.FORM
    if "article" in (tag, role):
        return Region.ARTICLE
    return Region.CONTENT_CLASS if words & _CONTENT_WORDS else Region.UNMARKED
