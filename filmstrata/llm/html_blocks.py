"""Parse HTML into text blocks and their enclosing elements. Tolerates malformed markup and runs in linear time."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML tag categories: void (no content), inline, raw text (content is not parsed as
# markup) and hidden (content is not displayed as text).
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr q rp rt "
    "ruby s samp select small span strike strong sub sup svg time tt u var wbr".split()
)
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|noframes|iframe"
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PAGE_TAGS = ("", "html", "body")

MAX_LINK_DENSITY = 0.5
_MAX_LABEL_LENGTH = 60
_SENTENCE_TERMINATORS = tuple(".!?。！？।")

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
}

_TAG_BODY = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<!\[CDATA\[.*?(?:]]>|\Z)|<[!?][^>]*+>?"
    rf"|<(?P<raw>{_RAW_TEXT_TAGS})(?=[\s/>]){_TAG_BODY}(?:(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_TAG_BODY})>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with lowercase tag and attribute names. ``parent`` is its nearest non-inline ancestor."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None = None
    is_hidden: bool = False
    is_link: bool = False
    has_field: bool = False

    @property
    def block(self) -> Element:
        return self.parent if self.tag in _INLINE_TAGS else self


class Block(NamedTuple):
    element: Element
    text: str
    link_share: float

    @property
    def is_link(self) -> bool:
        return self.link_share > MAX_LINK_DENSITY

    @property
    def is_prose(self) -> bool:
        """Whether the block is body text rather than a link, a heading or a short label."""
        is_label = len(self.text) <= _MAX_LABEL_LENGTH and not self.text.endswith(
            _SENTENCE_TERMINATORS
        )
        return not (is_label or self.is_link or self.element.tag in HEADINGS)


def subtree_totals(
    elements: list[Element], blocks: list[Block], metric: Callable[[Block], int]
) -> dict[Element | None, int]:
    """Sum ``metric`` over the blocks in each element's subtree. The ``None`` key holds the page total."""
    totals = dict.fromkeys([None, *elements], 0)
    for block in blocks:
        totals[block.element] += metric(block)
    for element in reversed(elements):
        totals[element.parent] += totals[element]
    return totals


def with_descendants(elements: list[Element], roots: Iterable[Element]) -> set[Element]:
    found = set(roots)
    for element in elements if found else ():
        if element.parent in found:
            found.add(element)
    return found


def parse_text_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's block-level elements and visible text blocks, both in document order."""
    stack, open_tags = [Element("", {})], Counter()
    elements, blocks, fragments = stack[:], [], []

    def add_text(text: str) -> None:
        if text and not stack[-1].is_hidden:
            fragments.append(
                (
                    (
                        unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text))
                        if "&" in text
                        else text
                    ),
                    stack[-1].is_link,
                )
            )

    def flush_block() -> None:
        text = b" ".join(
            "".join(fragment for fragment, _ in fragments).encode().split()
        ).decode()
        if text.strip():
            link_chars = sum(
                len(fragment.strip()) for fragment, is_link in fragments if is_link
            )
            blocks.append(
                Block(stack[-1].block, text, min(link_chars / len(text), 1.0))
            )
        fragments.clear()

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            open_tags[popped_tag := stack.pop().tag] -= 1
            if popped_tag == tag:
                break

    position = 0
    for markup in _MARKUP.finditer(html):
        add_text(html[position : markup.start()])
        position, tag = markup.end(), (markup["tag"] or "").lower()
        if tag == "br":
            add_text(" ")
        elif markup["end"]:
            if tag not in _INLINE_TAGS and (open_tags[tag] or tag == "p"):
                flush_block()
            close_tag(tag)
        elif tag:
            if tag not in _INLINE_TAGS:
                flush_block()
                while (
                    block_tag := stack[-1].block.tag
                ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                    close_tag(block_tag)
            if tag == "input" and "hidden" not in markup["attributes"]:
                stack[-1].block.has_field = True
            if tag in ("a", "body"):
                close_tag("a" if tag == "a" else "head")
            if tag not in _VOID_TAGS and not (
                tag != "a" and markup["attributes"].endswith("/")
            ):
                stack.append(_element(tag, markup["attributes"], stack[-1]))
                open_tags[tag] += 1
                if tag not in _INLINE_TAGS:
                    elements.append(stack[-1])
    add_text(html[position:])
    flush_block()
    return elements, blocks


def _element(tag: str, attribute_text: str, parent: Element) -> Element:
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(attribute_text)
    }
    is_hidden = (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )
    is_link = tag == "a" and "href" in attributes
    return Element(
        tag,
        attributes,
        parent.block,
        parent.is_hidden or is_hidden,
        parent.is_link or is_link,
    )
