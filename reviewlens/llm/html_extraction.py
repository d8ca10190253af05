"""Extract the main text of web pages using a minimum cut over their text blocks.

A linear classifier scores each block with its log odds of being content, which become the block's
source or sink capacity. Edges between adjacent blocks and between siblings smooth the labels, so a
short line surrounded by prose is kept and a long one surrounded by menus is dropped.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from reviewlens.llm.html_blocks import Block, Element, Page, parse_page
from reviewlens.llm.html_layout import Layout
from reviewlens.llm.minimum_cut import Edge, find_min_cut_source_side
from reviewlens.llm.texts import Texts, map_texts

# Hand-tuned classifier weights. See `_extract_block_features` for the feature definitions.
WEIGHTS = {
    "bias": -3.5,
    "in_core": 5.0,
    "in_article": 2.5,
    "in_insert": -4.0,
    "in_furniture": -15.0,
    "links": -6.0,
    "length": 2.0,
    "sentence": 0.5,
    "paragraph": 0.5,
    "headline": 4.5,
}
# Cut costs for separating adjacent siblings and non-adjacent siblings, respectively.
_ADJACENT_COST = 2.0
_SIBLING_COST = 1.0
_MAX_TREE_DISTANCE = 8
_CAPACITY_UNIT = 100


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with the content blocks of `html` in document order, one per line.

    Character references are decoded and whitespace within a block is collapsed. Null HTML or a
    page without content yields an empty string. Malformed markup is parsed on a best-effort basis.
    Pages are processed independently without a shuffle, so duplicate rows get the same text. There
    is no length or depth limit, empty input returns no rows, and an existing `text` is replaced.
    """

    def extract_batch(markup: Texts) -> pa.StringArray:
        decoded = (
            page.decode(errors="replace") for page in markup.to_arrow().to_pylist()
        )
        return pa.array(map(main_text, decoded), pa.string())

    return pages.withColumn("text", map_texts(extract_batch, "string", "html"))


def main_text(markup: str) -> str:
    """Return the text of the blocks in one page that the minimum cut labels as content."""
    page = parse_page(markup)
    log_odds = (
        sum(WEIGHTS[name] * value for name, value in features.items())
        for features in _extract_block_features(page)
    )
    is_content = find_min_cut_source_side(
        [round(_CAPACITY_UNIT * value) for value in log_odds],
        _build_block_edges(page.blocks),
    )
    return "\n".join(block.text for block, keep in zip(page.blocks, is_content) if keep)


def _extract_block_features(page: Page) -> Iterator[dict[str, float]]:
    layout = Layout.of(page)
    for block in page.blocks:
        yield {
            "bias": 1,
            "in_core": block.element in layout.core,
            "in_article": block.element in layout.articles,
            "in_insert": block.element.box in layout.inserts,
            "in_furniture": block.element in layout.furniture,
            "links": block.link_share,
            "length": min(1, math.log2(1 + len(block.text) / 40) / 4),
            "sentence": block.is_sentence,
            "paragraph": block.element.tag == "p",
            "headline": block is layout.headline,
        }


def _build_block_edges(blocks: list[Block]) -> Iterator[Edge]:
    last_index_by_parent: dict[Element | None, int] = {}
    for index, block in enumerate(blocks):
        if index:
            distance = _tree_distance(blocks[index - 1].element, block.element)
            yield index - 1, index, round(
                _CAPACITY_UNIT * _ADJACENT_COST / max(1, distance - 1) ** 2
            )
        sibling_index = last_index_by_parent.get(block.element.box, index)
        if sibling_index < index - 1:
            yield sibling_index, index, round(_CAPACITY_UNIT * _SIBLING_COST)
        last_index_by_parent[block.element.box] = index


def _tree_distance(a: Element, b: Element) -> int:
    distance = 0
    while a is not b and distance < _MAX_TREE_DISTANCE:
        a, b = (a.box, b) if a.depth >= b.depth else (a, b.box)
        distance += 1
    return distance
