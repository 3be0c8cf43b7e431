"""Main text extraction using tag-path ratios (based on Wu et al., "Web News Extraction via Path Ratios", 2013).

1. Aggregate text length, punctuation and link text for each root-to-leaf tag path in a page.
2. Combine each path's ratios into a single per-character weight for its text nodes.
3. Smooth scores over the DOM tree, so that a heading or a short list inherits the score of
   neighbouring paragraphs.
4. Select the paths whose smoothed score is close to the page's maximum as content.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import dropwhile, pairwise, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from filmstrata.llm.batches import map_texts
from filmstrata.llm.html_blocks import (
    HEADINGS,
    MAX_LINK_DENSITY,
    PAGE_TAGS,
    Block,
    Element,
    subtree_totals,
    parse_text_blocks,
    with_descendants,
)
from filmstrata.llm.html_furniture import (
    is_article,
    is_main,
    is_named_content,
    remove_boilerplate,
)

_PUNCTUATION = ".,;:!?。，、！？،।"

# Elements that only structure the text of their parent.
_TEXT_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre ul".split()
)
_CONTAINER_TAGS = frozenset("article div section table td".split())
_TYPICAL_NODE_LENGTH = 40
_LANDMARK_BOOST = 8


def extract_main_text(
    pages: DataFrame, threshold: float = 0.8, decay: float = 0.5
) -> DataFrame:
    """Replace ``html`` with the article's ``text`` and ``n_chars``, overwriting input columns with those names.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are
    removed. Character references are decoded, ASCII whitespace is collapsed to single spaces, and blocks
    are joined with a space in document order. A score is multiplied by ``decay`` for each container
    it propagates through, and content must score at least ``threshold`` times the page's maximum.

    Each page is parsed in full and independently, without a shuffle, so duplicate rows produce the same
    text. Null pages, empty pages and pages without an article produce an empty string. Malformed markup
    is parsed on a best-effort basis. Empty input produces an empty result.
    """

    def extract_batch(htmls: pa.Array) -> list:
        return [
            [
                main_text(html.decode(errors="replace"), threshold, decay)
                for html in htmls.to_pylist()
            ]
        ]

    return map_texts(pages, "html", extract_batch, "text string").withColumn(
        "n_chars", length("text").cast("bigint")
    )


def main_text(html: str, threshold: float = 0.8, decay: float = 0.5) -> str:
    """Extract the main text of a single page; see `extract_main_text`."""
    elements, visible_blocks = parse_text_blocks(html)
    in_content = with_descendants(elements, filter(is_named_content, elements))
    blocks = [
        (
            block._replace(link_share=0.0)
            if block.element.tag == "h1" and block.element in in_content
            else block
        )
        for block in remove_boilerplate(elements, visible_blocks)
    ]
    paths = _tag_paths(elements)
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[paths[block.element]].append(block)
    weights = {
        path: _score_text_nodes(path_blocks)
        for path, path_blocks in blocks_by_path.items()
    }
    blocks = [block for block in blocks if weights[paths[block.element]]]

    wrappers = (
        _find_page_wrappers(elements, visible_blocks)
        if len(blocks) < len(visible_blocks)
        else set()
    )
    headline, article_root = _find_headline_and_article(elements, blocks, wrappers)
    boosts = _landmark_boosts(elements, article_root, in_content)
    scores = Counter()
    for block in blocks:
        scores[block.element] += (
            len(block.text) * weights[paths[block.element]] * boosts[block.element]
        )
    _smooth_scores(
        scores,
        elements,
        _find_text_parts(elements, blocks, article_root, wrappers),
        wrappers,
        decay,
    )
    _boost_headings(scores, blocks)
    if article_root:
        _boost_headline_and_lead(scores, elements, headline, article_root)

    min_score = threshold * max(scores.values(), default=0)
    content_paths = {
        paths[block.element] for block in blocks if scores[block.element] >= min_score
    }
    return " ".join(
        block.text for block in blocks if paths[block.element] in content_paths
    )


def _find_page_wrappers(
    elements: list[Element], visible_blocks: list[Block]
) -> set[Element]:
    """Find elements that wrap the whole page, including menus. Their children are not necessarily related."""
    counts = subtree_totals(elements, visible_blocks, lambda block: 1)
    in_landmark = with_descendants(
        elements, (el for el in elements if is_article(el) or is_main(el))
    )
    return {
        element for element in elements if counts[element] == counts[None]
    } - in_landmark


def _find_text_parts(
    elements: list[Element],
    blocks: list[Block],
    article_root: Element | None,
    wrappers: set,
) -> set[Element]:
    """Find elements that are part of the surrounding text, such as sections and divs used as paragraphs."""
    in_article = with_descendants(elements, filter(is_article, elements))
    in_article_root = with_descendants(elements, {article_root} - {None} - wrappers)
    counts = subtree_totals(elements, blocks, lambda block: 1)
    with_text = {block.element for block in blocks}
    text_parts, paragraphs = set(), defaultdict(list)
    for element in elements[1:]:
        is_section = element.tag == "section" and (
            element.parent.tag not in PAGE_TAGS or element.parent is article_root
        )
        if element.tag in _TEXT_TAGS or is_section or element.parent in in_article:
            text_parts.add(element)
        elif (
            element.tag == "div"
            and counts[element] == 1
            and (element in with_text or element in in_article_root)
        ):
            paragraphs[element.parent, element.attributes.get("class")].append(element)
    return text_parts.union(
        *(
            divs
            for (parent, _), divs in paragraphs.items()
            if len(divs) > 1 + (parent in wrappers)
        )
    )


def _smooth_scores(
    scores: Counter,
    elements: list[Element],
    text_parts: set,
    wrappers: set,
    decay: float,
) -> None:
    """Propagate scores up the tree, without decay for ``text_parts``, then propagate the highest scores back down.

    A page wrapper only exchanges scores with the text directly inside it.
    """
    for element in reversed(elements[1:]):
        scores[element.parent] += scores[element] * (
            1 if element in text_parts else decay * (element.parent not in wrappers)
        )
    for element in elements[1:]:
        if (
            element in text_parts
            or element.tag == "table"
            or element.parent not in wrappers
        ):
            scores[element] = max(scores[element], scores[element.parent])


def _boost_headings(scores: Counter, blocks: list[Block]) -> None:
    """Raise each heading's score to that of the text in the container immediately after it."""
    for following, heading in pairwise(block.element for block in reversed(blocks)):
        if (
            heading.tag in HEADINGS
            and following.parent
            and heading.parent in (following.parent, following.parent.parent)
        ):
            scores[heading] = max(scores[heading], scores[following])


def _boost_headline_and_lead(
    scores: Counter, elements: list[Element], headline: Element, article_root: Element
) -> None:
    """Assign the highest score under ``article_root`` to the headline and its sibling lead paragraphs."""
    scores[headline] = max(
        scores[element] for element in with_descendants(elements, [article_root])
    )
    for element in elements[1:]:
        if (
            element.parent is headline.parent
            and element.tag in _TEXT_TAGS
            and element.parent.tag not in PAGE_TAGS
        ):
            scores[element] = scores[headline]


def _tag_paths(elements: list[Element]) -> dict[Element | None, int]:
    """Encode each element's path of tags, classes and ids as an integer. Unnamed containers are keyed by position."""
    path_ids: dict[tuple, int] = {}
    paths: dict[Element | None, int] = {None: -1}
    for position, element in enumerate(elements):
        name = element.attributes.get("class", "") + element.attributes.get("id", "")
        path_key = (
            paths[element.parent],
            element.tag,
            name or (position if element.tag in _CONTAINER_TAGS else None),
        )
        paths[element] = path_ids.setdefault(path_key, len(path_ids))
    return paths


def _score_text_nodes(nodes: list[Block]) -> float:
    text = "".join(node.text for node in nodes)
    link_density = sum(len(node.text) * node.link_share for node in nodes) / len(text)
    text_ratio = len(text) / len(nodes)
    punctuation_ratio = sum(map(text.count, _PUNCTUATION)) / len(nodes)
    if link_density > MAX_LINK_DENSITY:
        return 0.0
    length_factor = text_ratio / (text_ratio + _TYPICAL_NODE_LENGTH)
    return (
        (1 - link_density)
        * length_factor
        * (punctuation_ratio + 0.5)
        / (punctuation_ratio + 2)
    )


def _find_headline_and_article(
    elements: list[Element], blocks: list[Block], wrappers: set
) -> tuple[Element | None, Element | None]:
    """Find the longest headline and the article root: its nearest ancestor with several times as much text.

    A container with any prose qualifies if its only ancestors are page wrappers. A heading in a container
    without prose is treated as the site name, not a headline, if the following prose has its own heading.
    """
    lengths = subtree_totals(elements, blocks, lambda block: len(block.text))
    prose_counts = subtree_totals(elements, blocks, lambda block: block.is_prose)
    headlines = (block.element for block in blocks if block.element.tag == "h1")
    root = headline = max(headlines, key=lengths.get, default=None)
    while (
        root
        and not is_article(root)
        and not (prose_counts[root] and lengths[root] >= 3 * lengths[headline])
    ):
        if root.parent in wrappers and root is not headline and root not in wrappers:
            if prose_counts[root] or lengths[root] >= lengths[None] / 2:
                break
            if any(
                prev.element.tag in HEADINGS - {"h1"} and curr.is_prose
                for prev, curr in _lead_block_pairs(blocks)
            ):
                return None, None
        root = root.parent
    return headline, root


def _lead_block_pairs(blocks: list[Block]) -> Iterator[tuple[Block, Block]]:
    """Return pairs of adjacent blocks from the first headline through the first prose block after it."""
    from_headline = dropwhile(lambda block: block.element.tag != "h1", blocks)
    return takewhile(lambda pair: not pair[0].is_prose, pairwise(from_headline))


def _landmark_boosts(
    elements: list[Element], article_root: Element | None, in_content: set
) -> dict[Element | None, int]:
    """Compute each element's score multiplier, which grows with every landmark on its path.

    Landmarks are ``article_root`` and article or main elements; an article that is also ``article_root`` gets
    an extra boost. A container marked as content only by name counts unless it is nested in another one.
    """
    in_article = with_descendants(elements, filter(is_article, elements))
    boosts: dict[Element | None, int] = {None: 1}
    for element in elements:
        is_root = element is article_root
        is_outer_article = element in in_article and element.parent not in in_article
        is_landmark = (
            is_outer_article
            or is_main(element)
            or (element in in_content and element.parent not in in_content)
        )
        num_landmarks = is_root + is_landmark + (is_root and is_outer_article)
        boosts[element] = min(
            boosts[element.parent] * _LANDMARK_BOOST**num_landmarks, _LANDMARK_BOOST**5
        )
    return boosts
