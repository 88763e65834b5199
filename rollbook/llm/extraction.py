"""Extract the main text of web pages using a graphical model over each page's DOM tree.

Each node has a binary state indicating whether it contains main content. Pairwise potentials couple
children to their parents, so a one-word line inside an article is kept while a long paragraph in
the comments is dropped. The output consists of text blocks with a marginal probability of at least
0.5.
"""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    lit,
    nullif,
    octet_length,
)

from rollbook.llm import dom
from rollbook.llm.dom import Forest
from rollbook.llm.dom_features import NUM_ROLES, ForestIndex, featurize_forest
from rollbook.llm.frames import uniform_draw
from rollbook.llm.texts import text_or_empty, text_slices
from rollbook.llm.tree_model import TreeModel, fit_tree_model

SAMPLE_PAGES = 1_500
SAMPLE_NODES = 150_000
SAMPLE_PAGE_BYTES = 128 << 10

_L2_PENALTY = 0.1
_BLOCK_SEPARATOR = "\n\n"


@dataclass(frozen=True)
class ContentModel:
    """A trained content extractor. Keeps all visible text if `tree_model` is None."""

    tree_model: TreeModel | None

    def main_text(self, html: str | Column) -> Column:
        """Extract a page's main text blocks in document order, separated by blank lines.

        Character references are decoded, and whitespace within a block is collapsed to one space.
        Scripts, styles, buttons, hidden elements and media fallback text are always excluded. Null
        input, empty pages and pages without content return an empty string. Malformed or truncated
        markup is parsed on a best-effort basis.
        """
        return _extract_selected_text(html, self._holds_content)

    def _holds_content(self, forest: Forest, index: ForestIndex) -> np.ndarray:
        if self.tree_model is None:
            return np.ones(len(index.nodes), bool)
        return self.tree_model.marginals(featurize_forest(forest, index)) >= 0.5


def train_content_model(
    labelled_df: DataFrame,
    max_pages: int = SAMPLE_PAGES,
    max_nodes: int = SAMPLE_NODES,
    max_page_bytes: int = SAMPLE_PAGE_BYTES,
) -> ContentModel:
    """Train a content extractor on pages with ``html`` and ground-truth main ``text``.

    The model is fitted to a random sample of at most `max_pages` distinct pages, each no larger
    than `max_page_bytes`. Pages are added until the sample reaches `max_nodes` nodes. Rows with a
    null in either column are ignored, as are other columns. If there are no training pages, the
    model keeps every block.
    """
    pages_df = labelled_df.select("html", "text").dropna()
    forest, is_content = Forest(), []
    for html, text in sample_distinct_pages(
        pages_df, max_pages, max_page_bytes
    ).collect():
        if len(is_content) < max_nodes:
            forest.add_page(html)
            is_content += _label_content_blocks(forest.texts[len(is_content) :], text)
    if not is_content:
        return ContentModel(None)
    index = ForestIndex(forest)
    labels = index.below(np.array(is_content)) > 0
    return ContentModel(
        fit_tree_model(featurize_forest(forest, index), labels, NUM_ROLES, _L2_PENALTY)
    )


def sample_distinct_pages(
    pages_df: DataFrame, size: int, max_page_bytes: int = SAMPLE_PAGE_BYTES
) -> DataFrame:
    """Sample up to `size` distinct rows with at most `max_page_bytes` of ``html``, shuffled."""
    random_value = uniform_draw(0, "html")
    num_distinct = pages_df.agg(approx_count_distinct("html")).first()[0]
    sampled_df = pages_df.filter(
        (random_value * num_distinct < size) & (octet_length("html") <= max_page_bytes)
    )
    return sampled_df.distinct().orderBy(random_value, *pages_df.columns).limit(size)


def extract_article_text(html: str | Column) -> Column:
    """Extract the text of a page's ``article`` element for use as a training label.

    Elements marked as boilerplate are excluded. Returns null unless exactly one article remains.
    """

    def select_article_nodes(forest: Forest, index: ForestIndex) -> np.ndarray:
        aside_depth = index.above(
            np.array(forest.cues) & (dom.CLUTTER | dom.COMMENTS | dom.FORM) > 0
        )
        is_article = (index.kinds == dom.ARTICLE) & (aside_depth == 0)
        is_only_article = is_article & (index.of_page(index.below(is_article)) == 1)
        return (index.above(is_only_article) > 0) & (aside_depth == 0)

    return nullif(_extract_selected_text(html, select_article_nodes), lit(""))


def _extract_selected_text(
    html: str | Column, select_nodes: Callable[[Forest, ForestIndex], np.ndarray]
) -> Column:
    @arrow_udf("string")
    def extract_text(pages: pa.Array) -> pa.Array:
        texts = [pa.array([], pa.string())]
        for chunk in text_slices(pages):
            forest = Forest()
            for page in pages[chunk].to_pylist():
                forest.add_page(page)
            index = ForestIndex(forest)
            selected = np.flatnonzero(
                select_nodes(forest, index) & (index.kinds == dom.TEXT)
            )
            nodes_by_page = np.split(
                selected, np.searchsorted(selected, index.roots[1:])
            )
            blocks = (
                [forest.texts[node] for node in nodes.tolist()]
                for nodes in nodes_by_page
            )
            texts.append(
                pa.array(list(map(_BLOCK_SEPARATOR.join, blocks)), pa.string())
            )
        return pa.concat_arrays(texts)

    return extract_text(text_or_empty(html))


def _label_content_blocks(texts: list[str], main_text: str) -> list[bool]:
    """Label the nodes whose text matches a block of `main_text`.

    Among nodes with identical text, prefer those closest to the median position of all matches.
    """
    remaining_counts = Counter(
        filter(None, (" ".join(b.split()) for b in main_text.split(_BLOCK_SEPARATOR)))
    )
    candidates = [node for node, text in enumerate(texts) if text in remaining_counts]
    median_position = np.median(candidates) if candidates else 0
    labels = [False] * len(texts)
    for node in sorted(candidates, key=lambda node: abs(node - median_position)):
        labels[node] = remaining_counts[texts[node]] > 0
        remaining_counts[texts[node]] -= 1
    return labels
