"""Label the blocks of a page as content or boilerplate using a minimum graph cut.

A block's log-odds of being content sets its edge capacity to the source or sink. It is the sum of a
text classifier score, a link density penalty and a markup prior. Smoothness edges connect each
block to the next block and to its next sibling, weighted by DOM proximity. As a result, a short
line between paragraphs is kept, while a sentence between menus is dropped.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from operator import mul

from revwatch.llm.html_blocks import HEADINGS, Block, Element, Zone, split_blocks
from revwatch.llm.min_cut import solve_min_cut

# Log-odds. The text score alone can't override the markup, but link density and neighbours can.
_MAX_TEXT_LOG_ODDS = 3.0
_LINK_DENSITY_WEIGHT = -8.0
_ZONE_LOG_ODDS = {Zone.HEADER: -4.0, Zone.BOILERPLATE: -8.0}
_IN_ARTICLE, _BESIDE_ARTICLE = 4.0, -4.0
_IN_CORE, _BESIDE_CORE = 3.0, -2.0
_SMOOTHNESS = 1.0
_CROSS_ZONE_WEIGHT = 0.1

_ARTICLE_SHARE, _CORE_SHARE = 1 / 4, 2 / 3
_UNITS_PER_LOG_ODDS = 100
# Unlike sidebars and comment sections, these contain an article only if they wrap the page.
_OFTEN_UNCLOSED_TAGS = ("form", "header", "nav")
_SENTENCE_ENDS = tuple('.!?…。"”')


def extract_shape_features(text: str) -> tuple[int, ...]:
    """Return a bias term, a log2 word count bucket, and prose and boilerplate punctuation flags."""
    return (
        1,
        min((text.count(" ") + 1).bit_length(), 8),
        int(text.endswith(_SENTENCE_ENDS)),
        int(", " in text),
        int(any(symbol in text for symbol in "©·»")),
    )


def resolve_zones(blocks: list[Block], elements: list[Element]) -> dict[Element, Zone]:
    """Map each element to its effective zone.

    Boilerplate is inherited, so an article inside a sidebar is still boilerplate. An ancestor of the
    article that contains most of the prose is treated as a wrapper or unclosed tag, whatever its name.
    """
    prose_lengths, h1_counts = _compute_subtree_totals(blocks, elements)
    half_prose_length = prose_lengths[elements[0]] / 2
    zones = {None: Zone.UNKNOWN}
    main_ancestors, article_ancestors = (
        _find_ancestors(tag, elements) for tag in ("main", "article")
    )
    for element in elements:
        declared_zone = element.declared
        parent_zone = zones[element.parent]
        has_every_h1 = h1_counts[element] == h1_counts[elements[0]] > 0
        wraps_article = has_every_h1 or (
            element in article_ancestors and element.tag in _OFTEN_UNCLOSED_TAGS
        )
        is_wrapper = element in main_ancestors or (
            wraps_article and prose_lengths[element] > half_prose_length
        )
        if declared_zone is Zone.UNKNOWN or (
            is_wrapper and declared_zone is not Zone.ARTICLE
        ):
            zones[element] = parent_zone
        elif parent_zone is Zone.BOILERPLATE or (
            declared_zone is Zone.HEADER and parent_zone is Zone.UNKNOWN
        ):
            zones[element] = Zone.BOILERPLATE
        else:
            zones[element] = declared_zone
    return zones


def _find_ancestors(tag: str, elements: list[Element]) -> set[Element]:
    ancestors = set()
    for element in reversed(elements):
        if element.tag == tag or element in ancestors:
            ancestors.add(element.parent)
    return ancestors


def _non_link_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _compute_subtree_totals(
    blocks: list[Block], elements: list[Element]
) -> tuple[Counter, Counter]:
    """Count the non-link characters and `h1` blocks in each element's subtree."""
    prose_lengths, h1_counts = Counter(), Counter()
    for block in blocks:
        prose_lengths[block.element] += _non_link_length(block)
        h1_counts[block.element] += block.element.tag == "h1"
    for element in reversed(elements):
        prose_lengths[element.parent] += prose_lengths[element]
        h1_counts[element.parent] += h1_counts[element]
    return prose_lengths, h1_counts


def _markup_log_odds(
    blocks: list[Block], elements: list[Element], zones: dict[Element, Zone]
) -> Iterator[float]:
    article_elements = _find_article_elements(blocks, elements, zones)
    candidate_blocks = [
        block for block in blocks if zones[block.element] not in _ZONE_LOG_ODDS
    ]
    fallback_elements = (
        set()
        if article_elements
        else _find_fallback_content(candidate_blocks, elements)
    )
    has_title = any(
        block.element.tag == "h1"
        and zones[block.element] in (Zone.ARTICLE, Zone.HEADER)
        for block in blocks
    )
    for block in blocks:
        zone = zones[block.element]
        tag = block.element.tag
        is_title = tag == "h1" and (
            zone is Zone.ARTICLE or (zone is Zone.UNKNOWN and not has_title)
        )
        if is_title or (zone is Zone.HEADER and tag in HEADINGS):
            yield _IN_ARTICLE
        elif zone in _ZONE_LOG_ODDS:
            yield _ZONE_LOG_ODDS[zone]
        elif article_elements:
            yield _IN_ARTICLE if block.element in article_elements else _BESIDE_ARTICLE
        else:
            yield _IN_CORE if block.element in fallback_elements else _BESIDE_CORE


def _find_article_elements(
    blocks: list[Block], elements: list[Element], zones: dict[Element, Zone]
) -> set[Element]:
    """Return the elements in `article` subtrees, falling back to all subtrees marked as content.

    The subtrees must contain over `_ARTICLE_SHARE` of the prose, or an `h1` and some body text.
    """
    content_elements = [
        element for element in elements if zones[element] is Zone.ARTICLE
    ]
    candidate_blocks = [
        block for block in blocks if zones[block.element] not in _ZONE_LOG_ODDS
    ]
    body_blocks = [
        block for block in candidate_blocks if block.element.tag not in HEADINGS
    ]
    for roots in (
        [element for element in content_elements if element.tag == "article"],
        content_elements,
    ):
        subtree_elements = _with_descendants(roots, elements)
        prose_length = sum(
            _non_link_length(block)
            for block in body_blocks
            if block.element in subtree_elements
        )
        has_h1 = any(element.tag == "h1" for element in subtree_elements)
        if prose_length > (
            0 if has_h1 else _ARTICLE_SHARE * sum(map(_non_link_length, body_blocks))
        ):
            return subtree_elements
    return set()


def _find_fallback_content(
    blocks: list[Block], elements: list[Element]
) -> set[Element]:
    """Return the subtree of the innermost container with most of the prose, for unmarked articles."""
    prose_lengths, _ = _compute_subtree_totals(blocks, elements)
    containers = {element.parent for element in elements}
    min_length = _CORE_SHARE * prose_lengths[elements[0]]
    candidates = [
        element
        for element in elements
        if element in containers and prose_lengths[element] >= min_length
    ]
    return _with_descendants(candidates[-1:], elements)


def _with_descendants(roots: list[Element], elements: list[Element]) -> set[Element]:
    subtree_elements = set(roots)
    for element in elements:
        if element.parent in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements


def _build_smoothness_edges(
    blocks: list[Block], markup_scores: list[float]
) -> Iterator[tuple[int, int, int]]:
    """Yield edges between adjacent or sibling blocks, downweighted where markup scores differ."""
    pairs = list(pairwise(range(len(blocks))))
    last_child = {}
    for index, block in enumerate(blocks):
        if block.element.parent in last_child:
            pairs.append((last_child[block.element.parent], index))
        last_child[block.element.parent] = index
    for left, right in pairs:
        weight = _SMOOTHNESS * _dom_proximity(
            blocks[left].element, blocks[right].element
        )
        weight *= (
            1 if markup_scores[left] == markup_scores[right] else _CROSS_ZONE_WEIGHT
        )
        yield left, right, round(weight * _UNITS_PER_LOG_ODDS)


def _dom_proximity(left: Element, right: Element) -> float:
    """Return 1 for a common ancestor within one level, 0.5 within two, and 0.25 otherwise."""
    left_ancestors, right_ancestors = {left}, {right}
    for proximity in (1, 0.5):
        left = left.parent or left
        right = right.parent or right
        left_ancestors.add(left)
        right_ancestors.add(right)
        if left_ancestors & right_ancestors:
            return proximity
    return 0.25


def extract_main_blocks(html: str, weights: Sequence[float]) -> list[str]:
    """Return content block texts in page order, given classifier weights for `extract_shape_features`."""
    blocks, elements = split_blocks(html)
    zones = resolve_zones(blocks, elements)
    terminal_capacities = []
    markup_scores = list(_markup_log_odds(blocks, elements, zones))
    for block, markup_score in zip(blocks, markup_scores):
        text_score = sum(map(mul, weights, extract_shape_features(block.text)))
        is_title = (
            block.element.tag == "h1" and zones[block.element] is not Zone.UNKNOWN
        )
        link_score = 0 if is_title else _LINK_DENSITY_WEIGHT * block.link_share**2
        log_odds = (
            markup_score
            + max(-_MAX_TEXT_LOG_ODDS, min(text_score, _MAX_TEXT_LOG_ODDS))
            + link_score
        )
        terminal_capacities.append(round(log_odds * _UNITS_PER_LOG_ODDS))
    labels = solve_min_cut(
        terminal_capacities, _build_smoothness_edges(blocks, markup_scores)
    )
    return [block.text for block, is_content in zip(blocks, labels) if is_content]


def count_weak_labels(html: str) -> Counter:
    """Count training examples weakly labelled by the markup, keyed by `(features, is_content)`."""
    blocks, elements = split_blocks(html)
    zones = resolve_zones(blocks, elements)
    return Counter(
        (extract_shape_features(block.text), zone is Zone.ARTICLE)
        for block in blocks
        if (zone := zones[block.element]) in (Zone.ARTICLE, Zone.BOILERPLATE)
    )
