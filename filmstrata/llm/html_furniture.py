"""Detect and remove the boilerplate around an article, based on element names and page structure."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

from filmstrata.llm.html_blocks import (
    HEADINGS,
    PAGE_TAGS,
    Block,
    Element,
    subtree_totals,
    with_descendants,
)

# Tags and class, id or role keywords that mark an element as content or boilerplate.
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_HEADER_WORDS = frozenset("banner header logo masthead topbar".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs byline comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright cta dialog disclaimer discussion "
    "disqus feedback foot footer form gdpr legal login menu meta modal nav navbar navigation newsletter notice "
    "overlay pager pagination popular popup promo rail recommended related replies reply respond responses search "
    "share sharing side sidebar signup social sponsor sponsored subscribe tags teaser toolbar trending widget".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" describe an element's context, not the element itself.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|with|no|category|tag)[-_]\S*")
# Matches the tokens in a name such as "readerComments2". Generated names that mix letters and digits yield none.
_NAME_TOKEN = re.compile("(?<![0-9])([A-Z]?[a-z]+|[A-Z]+)[0-9]*(?![a-z0-9])|[a-z0-9]+")

_RECORD_TAGS = frozenset("article div li section".split())
_MAX_FORM_TEXT_LENGTH = 200


def is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def is_article(element: Element) -> bool:
    return (
        element.tag == "article" or element.attributes.get("itemprop") == "articleBody"
    )


def is_named_content(element: Element) -> bool:
    return not _CONTENT_WORDS.isdisjoint(_element_name_tokens(element))


def remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Filter out boilerplate blocks. Wrappers of the headline or main element are not treated as boilerplate."""
    wrappers = _with_ancestors(
        elements, [el for el in elements if el.tag in ("h1", "body") or is_main(el)]
    )
    for detector in (_find_boilerplate_by_name, _find_boilerplate_by_structure):
        boilerplate = with_descendants(elements, detector(elements, blocks, wrappers))
        blocks = [block for block in blocks if block.element not in boilerplate]
    return blocks


def _with_ancestors(
    elements: list[Element], targets: list[Element]
) -> set[Element | None]:
    found = {elements[0], *targets}
    for element in reversed(elements):
        if element in found:
            found.add(element.parent)
    return found


def _element_name_tokens(element: Element) -> frozenset[str]:
    """Tokenize an element's tag, class, role and id. Heading ids are ignored because they only repeat the text."""
    attribute_names = (
        ("class", "role") if element.tag in HEADINGS else ("class", "role", "id")
    )
    return _tokenize_names(
        element.tag,
        " ".join(element.attributes.get(name, "") for name in attribute_names),
    )


@lru_cache(1024)
def _tokenize_names(tag: str, names: str) -> frozenset[str]:
    return frozenset(
        {tag, *map(str.lower, _NAME_TOKEN.findall(_MODIFIER_CLASS.sub("", names)))}
    )


def _find_boilerplate_by_name(
    elements: list[Element], blocks: list[Block], wrappers: set
) -> set[Element]:
    """Find elements marked as boilerplate by their tag, class, id or role, and the headings that introduce them.

    The headline in an article's own header is preserved. Names are ignored on containers that wrap the whole page.
    """
    articles = [element for element in elements if is_article(element)]
    landmarks = [*articles, *filter(is_main, elements)]
    in_article = with_descendants(elements, articles)
    in_landmark = with_descendants(elements, landmarks)
    landmark_ancestors = _with_ancestors(elements, landmarks)

    by_tag, by_name, article_headers = set(), set(), set()
    for element in elements[1:]:
        tokens = _element_name_tokens(element)
        is_header = (
            tokens & _HEADER_WORDS
            and element.tag not in PAGE_TAGS
            and element not in landmark_ancestors
        )
        if element.tag in _BOILERPLATE_TAGS:
            by_tag.add(element)
        elif (
            is_header
            and element not in in_landmark
            and tokens.isdisjoint(_CONTENT_WORDS - {"main"})
        ):
            by_name.add(element)
        elif element in wrappers:
            article_headers.update([element] if is_header else [])
        elif tokens & _BOILERPLATE_WORDS or element.parent in article_headers:
            by_name.add(element)
        elif element.tag == "article" and element.parent in in_article:
            by_name.add(element)

    ancestors = _with_ancestors(
        elements, [element.parent for element in by_name | by_tag]
    )
    if not by_name.isdisjoint(ancestors):
        excluded = with_descendants(elements, by_tag)
        remaining_counts = subtree_totals(
            elements, blocks, lambda block: block.element not in excluded
        )
        by_name -= {
            element
            for element in by_name & ancestors
            if remaining_counts[element] == remaining_counts[None]
        }
    return (
        by_name
        | by_tag
        | _find_boilerplate_containers(elements, blocks, by_name | by_tag, wrappers)
    )


def _find_boilerplate_by_structure(
    elements: list[Element], blocks: list[Block], wrappers: set
) -> set[Element]:
    """Find comment threads, small forms, and the headings that introduce them or a list of links."""
    prose_lengths = subtree_totals(
        elements, blocks, lambda block: len(block.text) * block.is_prose
    )
    forms = (
        element
        for element in elements
        if element.has_field and element.tag in ("div", "fieldset")
    )
    boilerplate = {
        form
        for form in forms
        if prose_lengths[form] <= min(_MAX_FORM_TEXT_LENGTH, prose_lengths[None] / 2)
    }
    boilerplate = (
        boilerplate.union(*_find_comment_threads(elements, blocks, prose_lengths))
        - wrappers
    )
    return boilerplate | _find_boilerplate_containers(
        elements, blocks, boilerplate, wrappers
    )


def _find_comment_threads(
    elements: list[Element], blocks: list[Block], prose_lengths: dict
) -> Iterator[list[Element]]:
    """Yield groups of similar siblings that follow other prose and each contain prose and a label (e.g. name or date).

    Sections that start with a heading and items of a list between paragraphs are not treated as comments.
    """
    sibling_groups = defaultdict(list)
    for element in elements:
        if element.tag in _RECORD_TAGS and prose_lengths[element]:
            sibling_groups[
                element.parent,
                element.tag,
                *element.attributes.get("class", "").split()[:1],
            ].append(element)
    if not (
        candidates := [
            records for records in sibling_groups.values() if len(records) > 1
        ]
    ):
        return

    counts = subtree_totals(elements, blocks, lambda block: 1)
    starts = _first_block_indices(blocks)
    prose_offsets = [
        0,
        *accumulate(len(block.text) * block.is_prose for block in blocks),
    ]
    headline_index = next(
        (i for i, block in enumerate(blocks) if block.element.tag == "h1"), len(blocks)
    )
    paragraph_parents = {
        block.element.parent for block in blocks if block.element.tag == "p"
    }

    def is_labelled(record: Element) -> bool:
        first_block = blocks[starts[record]]
        last_block = blocks[starts[record] + counts[record] - 1]
        return first_block.element.tag not in HEADINGS and not (
            first_block.is_prose and last_block.is_prose
        )

    for records in candidates:
        offset = prose_offsets[starts[records[0]]]
        mean_length = sum(map(prose_lengths.get, records)) / len(records)
        is_embedded_list = (
            records[0].tag == "li" and records[0].parent.parent in paragraph_parents
        )
        follows_prose = (
            4 * offset >= mean_length or offset > prose_offsets[headline_index]
        )
        if follows_prose and not is_embedded_list and all(map(is_labelled, records)):
            yield records


def _find_boilerplate_containers(
    elements: list[Element], blocks: list[Block], boilerplate: set, wrappers: set
) -> set[Element]:
    """Find containers after the first prose block that hold only headings plus boilerplate or links."""
    excluded = with_descendants(elements, boilerplate)
    remaining = [
        block for block in blocks if block.element not in excluded and not block.is_link
    ]
    start = next(
        (i for i, block in enumerate(remaining) if block.is_prose), len(remaining)
    )
    if not (
        containers := {
            block.element.parent
            for block in remaining[start:]
            if block.element.tag in HEADINGS
        }
        - wrappers
    ):
        return set()
    text_counts = subtree_totals(
        elements, remaining, lambda block: block.element.tag not in HEADINGS
    )
    excluded_counts = subtree_totals(
        elements, blocks, lambda block: block.element in excluded or block.is_link
    )
    return {
        container
        for container in containers
        if excluded_counts[container] and not text_counts[container]
    }


def _first_block_indices(blocks: list[Block]) -> dict[Element, int]:
    indices: dict[Element, int] = {}
    for i, (element, *_) in enumerate(blocks):
        while element and element not in indices:
            indices[element], element = i, element.parent
    return indices
