"""Extract DOM node features from markup, text and position for main content classification.

No feature depends on a language or on one site's class names, so a model generalizes to new sites.
"""

import numpy as np

from rollbook.llm import dom
from rollbook.llm.arrays import lengths_to_offsets, share
from rollbook.llm.dom import Forest
from rollbook.llm.tree_model import Trees

# Separate weights for text and element nodes, on pages with and without article markup.
NUM_ROLES = 4

_SHORT_TEXT_LENGTH = 40
# Score bonus that ranks the article containing the headline first, regardless of length.
_LEADS = 1 << 40
_SENTENCE_ENDS = tuple('.!?…。"”»')


class ForestIndex:
    """Vectorized aggregations and lookups over a forest whose subtrees are contiguous ranges."""

    def __init__(self, forest: Forest) -> None:
        self.parents = np.array(forest.parents, int)
        self.ends = np.array(forest.ends, int)
        self.kinds = np.array(forest.kinds, int)
        self.nodes = np.arange(len(self.kinds))
        self.roots = np.flatnonzero(self.kinds == dom.ROOT)
        self.pages = np.cumsum(self.kinds == dom.ROOT) - 1

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count the nodes selected by `mask` among each node and its ancestors."""
        return np.cumsum(
            mask - np.bincount(self.ends[mask], minlength=len(mask) + 1)[:-1]
        )

    def of_page(self, values: np.ndarray) -> np.ndarray:
        """Return the value at each node's page root."""
        return values[self.roots][self.pages]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in `mask`, falling back to its root."""
        ancestors = np.where(mask, self.nodes, self.parents)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Return the highest-scoring node of each node's page, taking the first on ties."""
        max_scores = np.maximum.reduceat(scores, self.roots)[self.pages]
        candidates = np.where(scores == max_scores, self.nodes, len(scores))
        return np.minimum.reduceat(candidates, self.roots)[self.pages]

    def around(self, target: np.ndarray) -> list[np.ndarray]:
        """Return masks for whether each node is inside, an ancestor of, before or after `target`.

        All four masks are false where the target is a root.
        """
        has_target = self.kinds[target] != dom.ROOT
        before = self.ends <= target
        after = self.nodes >= self.ends[target]
        inside = (self.nodes >= target) & ~after
        ancestor = (self.nodes < target) & ~before
        return [has_target & mask for mask in (inside, ancestor, before, after)]


def featurize_forest(forest: Forest, index: ForestIndex) -> Trees:
    """Compute each node's features and role. The forest must contain at least one page."""
    kinds, cues = index.kinds, np.array(forest.cues)
    own_chars = np.fromiter(map(len, forest.texts), int, len(kinds))
    own_link_chars = np.array(forest.linked)
    own_cued_chars = np.array(forest.cued)
    own_plain_chars = np.maximum(own_chars - own_link_chars - own_cued_chars, 0)
    chars, plain_chars, blocks = map(
        index.below, (own_chars, own_plain_chars, kinds == dom.TEXT)
    )
    link_density = share(index.below(own_link_chars), chars)

    # Ignore boilerplate cues on a form or misnamed container that wraps the whole page, since
    # they say nothing about its contents.
    has_title_or_main = index.below((kinds == dom.TITLE) | (kinds == dom.MAIN)) > 0
    wraps_page = (
        has_title_or_main
        & (blocks > 2)
        & (plain_chars > 0.5 * index.of_page(plain_chars))
    )
    cues = np.where(wraps_page, cues & (dom.STORY | dom.CONTENT | dom.HEADER), cues)
    aside_cues = (dom.CLUTTER, dom.COMMENTS, dom.FORM)
    aside_masks = [index.above(cues & cue > 0) > 0 for cue in aside_cues]
    is_aside = np.any(aside_masks, axis=0)
    in_header = index.above(cues & dom.HEADER > 0) > 0
    has_content_cue = (cues & (dom.STORY | dom.CONTENT) > 0) & (cues & dom.HEADER == 0)
    has_content_cue &= ~is_aside & (plain_chars > 0)
    in_content = index.above(has_content_cue) > 0
    in_site_header = index.above((cues & dom.HEADER > 0) & ~in_content) > 0
    own_prose_chars = own_plain_chars * ~is_aside * ~in_site_header
    prose_chars = index.below(own_prose_chars)

    is_layout_cell = (kinds == dom.CELL) & (
        (blocks > 1) | (blocks == blocks[index.parents])
    )
    is_container = np.isin(kinds, [dom.BOX, dom.ARTICLE, dom.MAIN]) | is_layout_cell
    container = index.nearest(is_container)
    group = index.nearest(is_container & ((blocks > 1) | has_content_cue))
    is_repeated = _has_matching_sibling(forest, index)
    in_repeated_group = index.above(is_repeated & (blocks > 1)) > 0
    headline = index.best(
        _headline_scores(forest, index, own_plain_chars * ~is_aside, in_site_header)
    )
    is_sentence = np.fromiter(
        (t.endswith(_SENTENCE_ENDS) for t in forest.texts), bool, len(kinds)
    )
    is_body = (own_prose_chars > 0) & ~in_header & (index.nodes != headline)
    body_blocks = index.below(
        is_body & (is_sentence | (own_chars >= _SHORT_TEXT_LENGTH))
    )
    content_root = index.nearest(body_blocks > 0)[headline]
    densest_group = index.best(np.bincount(group, own_prose_chars, len(kinds)))
    _, has_headline, _, _ = index.around(headline)
    top_article = index.best(
        (has_content_cue & (cues & dom.STORY > 0))
        * (prose_chars + _LEADS * has_headline)
    )
    short_blocks = index.below(
        (kinds == dom.TEXT) & (own_chars < _SHORT_TEXT_LENGTH) & ~is_sentence
    )
    controls = index.below(np.array(forest.controls))
    copyright_signs = index.below(
        np.fromiter(("©" in t for t in forest.texts), bool, len(kinds))
    )

    def get_subtree_features(node: np.ndarray) -> list[np.ndarray]:
        return [
            np.minimum(np.log1p(chars[node]), 7) / 7,
            np.minimum(np.log1p(blocks[node]), 3) / 3,
            link_density[node],
            share(prose_chars, index.of_page(prose_chars))[node],
            share(short_blocks, blocks)[node],
            np.minimum(share(controls, blocks), 1)[node],
            share(copyright_signs, blocks)[node],
            node == content_root,
            node == densest_group,
            node == top_article,
            has_content_cue[node],
            kinds[node] == dom.ROOT,
        ]

    ancestor_kinds = (
        dom.PARAGRAPH,
        dom.TITLE,
        dom.HEADING,
        dom.LIST,
        dom.TABLE,
        dom.QUOTE,
    )
    features = [
        *(kinds == kind for kind in dom.KINDS),
        *(
            (levels := index.above(kinds == kind)) > levels[group]
            for kind in ancestor_kinds
        ),
        *aside_masks,
        in_header,
        in_site_header,
        in_content,
        index.of_page(index.below(has_content_cue) > 0)
        & ~in_content
        & (index.below(has_content_cue) == 0),
        in_repeated_group & (index.nodes >= index.ends[content_root]),
        in_repeated_group,
        is_repeated[container] & (blocks[container] == 1),
        chars == 0,
        link_density > 0.9,
        share(index.below(own_cued_chars), chars),
        share(index.below(is_sentence), blocks),
        *get_subtree_features(index.nodes),
        *get_subtree_features(container),
        *get_subtree_features(group),
        *(
            mask
            for target in (headline, content_root, densest_group, top_article)
            for mask in index.around(target)
        ),
    ]
    roles = (kinds == dom.TEXT) + 2 * (kinds[top_article] != dom.ROOT)
    depths = index.above(kinds != dom.ROOT)
    return Trees(index.parents, depths, roles, np.array(features, np.float32).T)


def _headline_scores(
    forest: Forest,
    index: ForestIndex,
    own_plain_chars: np.ndarray,
    in_site_header: np.ndarray,
) -> np.ndarray:
    """Score each text node as a candidate for its page's headline; non-candidates score 0."""
    parent_kinds = index.kinds[index.parents]
    scores = np.select(
        [parent_kinds == dom.TITLE, parent_kinds == dom.HEADING], [6, 3]
    ) * (own_plain_chars > 0)
    for node in np.flatnonzero(scores):
        title = forest.titles[index.pages[node]]
        text = forest.texts[node][:_SHORT_TEXT_LENGTH]
        scores[node] += (
            3 * (text in title) + 2 * title.startswith(text) - 2 * in_site_header[node]
        )
    # A lower-level heading that is not in the page title is just as likely to be a sidebar heading.
    return scores * (scores > 3)


def _has_matching_sibling(forest: Forest, index: ForestIndex) -> np.ndarray:
    """Return whether each element has a sibling with the same tag and class."""
    styles = np.array(forest.styles)
    _, group_ids, group_sizes = np.unique(
        index.parents * (styles.max() + 1) + styles,
        return_inverse=True,
        return_counts=True,
    )
    return (group_sizes[group_ids] > 1) & np.isin(
        index.kinds, [dom.BOX, dom.ARTICLE, dom.LIST]
    )
