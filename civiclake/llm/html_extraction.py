"""Extract the main text of web pages by scoring the element tree.

Paragraphs are scored by length and comma count, and their scores propagate to ancestors with decreasing
weight. Each container's score is then discounted by its link density. The highest-scoring container is
selected, along with siblings that appear to be part of the same content.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm.html_tree import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    parse_page,
)
from civiclake.llm.rows import text_or_empty
from civiclake.llm.words import slice_batches

# Fraction of a paragraph's score added to its container and to each successive ancestor.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTENT_BONUS = 25
_FULL_PARAGRAPH_CHARS = 25
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 5
_MENU_LINK_DENSITY = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return page_id, url, the main `text` and n_chars for each input row (page_id, url, html).

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are removed.
    Blocks are separated by a blank line. Pages are parsed in full, even if long, deeply nested or
    malformed; null html or a page without content produces empty text. Null ids, null urls and duplicate
    rows are preserved. Score ties go to the first container. Other input columns are ignored.
    """
    inputs = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html").alias("html"),
    )
    extracted = inputs.mapInArrow(
        _extract_text_batches, "page_id long, url string, text string"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    elements, blocks = parse_page(html)
    blocks = _remove_boilerplate(elements, blocks, strict=True) or _remove_boilerplate(
        elements, blocks, strict=False
    )
    link_densities = _link_densities(elements, blocks)
    scores = _container_scores(blocks, link_densities)
    top_candidate = max(scores, key=scores.get, default=None)
    if top_candidate is None or scores[top_candidate] <= 0:
        return ""

    selected = _include_siblings(
        _find_article_root(top_candidate, link_densities), scores, link_densities
    )
    for element in elements:
        is_menu = (
            element.tag not in PARAGRAPH_TAGS
            and link_densities.get(element, 0) > _MENU_LINK_DENSITY
        )
        if element.parent in selected and not is_menu:
            selected.add(element)
    return "\n\n".join(block.text for block in blocks if block.element in selected)


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        texts = pa.array(map(main_text, batch["html"].to_pylist()), pa.string())
        yield batch.drop_columns("html").append_column("text", texts)


def _remove_boilerplate(
    elements: list[Element], blocks: list[Block], strict: bool
) -> list[Block]:
    """Drop boilerplate blocks. Unless `strict`, allow top-level forms and `is_content` elements as page wrappers."""
    main_and_ancestors = {element for element in elements if element.tag == "main"}
    for element in reversed(elements):
        if element in main_and_ancestors:
            main_and_ancestors.add(element.parent)

    dropped = set()
    in_article = set()
    in_header = set()
    for element in elements:
        if element.tag in ("article", "main") or element.parent in in_article:
            in_article.add(element)
        may_wrap_content = (
            element.tag == "form"
            and element.parent.parent is None
            or element.is_content
        )
        if element.parent in dropped:
            dropped.add(element)
        elif element.furniture == {"header"} and element in in_article:
            in_header.add(element)
        elif (
            element.furniture
            and element not in main_and_ancestors
            and (strict or not may_wrap_content)
        ):
            dropped.add(element)
        elif element.parent in in_header and element.tag not in HEADING_TAGS:
            in_header.add(element)
    remaining = [
        block
        for block in blocks
        if block.element not in dropped and block.element not in in_header
    ]
    # Require a minimum length in non-strict mode so a standalone form or widget is not mistaken for an article.
    return (
        remaining
        if strict
        or sum(len(block.text) for block in remaining) > 10 * _FULL_PARAGRAPH_CHARS
        else []
    )


def _link_densities(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, float]:
    """Return the fraction of text inside links for each element whose subtree contains text."""
    text_chars, link_chars = Counter(), Counter()
    for block in blocks:
        text_chars[block.element] += len(block.text)
        link_chars[block.element] += block.link_chars
    for element in reversed(elements):
        if element in text_chars:
            text_chars[element.parent] += text_chars[element]
            link_chars[element.parent] += link_chars[element]
    return {
        element: link_chars[element] / text_chars[element]
        for element in elements
        if element in text_chars
    }


def _container_scores(
    blocks: list[Block], link_densities: dict[Element, float]
) -> dict[Element, float]:
    scores: Counter[Element] = Counter()
    for element, text, _ in blocks:
        comma_count = sum(map(text.count, ",，、،"))
        block_score = (1 + comma_count + min(len(text) // 100, 3)) * min(
            len(text) / _FULL_PARAGRAPH_CHARS, 1
        ) ** 2
        container = element.parent if element.tag in PARAGRAPH_TAGS else element
        for weight in _ANCESTOR_WEIGHTS:
            scores[container] += block_score * weight
            if (container := container.parent) is None:
                break
    return {
        node: (score + _CONTENT_BONUS * node.is_content) * (1 - link_densities[node])
        for node, score in scores.items()
    }


def _find_article_root(
    candidate: Element, link_densities: dict[Element, float]
) -> Element:
    """Return the candidate's enclosing <article>, or else its outermost wrapper, as the root for sibling selection."""
    ancestor = candidate
    while ancestor is not None and ancestor.tag != "article":
        ancestor = ancestor.parent
    child_counts = Counter(element.parent for element in link_densities)
    while (
        ancestor is None
        and candidate.parent is not None
        and child_counts[candidate.parent] == 1
    ):
        candidate = candidate.parent
    return ancestor or candidate


def _include_siblings(
    root: Element, scores: dict[Element, float], link_densities: dict[Element, float]
) -> set[Element]:
    min_score = max(_MIN_SIBLING_SCORE, _SIBLING_SCORE_RATIO * scores.get(root, 0))

    def should_include(sibling: Element) -> bool:
        if root.tag in ("article", "main"):
            return (
                sibling.is_content
                and scores.get(sibling, 0) - _CONTENT_BONUS >= min_score
            )
        is_similar = (
            sibling.tag in PARAGRAPH_TAGS or sibling.classes == root.classes != ""
        )
        return scores.get(sibling, 0) >= min_score or is_similar

    siblings = (
        node
        for node, density in link_densities.items()
        if node.parent is root.parent and density < _MENU_LINK_DENSITY
    )
    return {root, *filter(should_include, siblings)}
