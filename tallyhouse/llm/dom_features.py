"""Vectorized feature extraction and score decoding for the DOM nodes of a batch of pages."""

import numpy as np

from tallyhouse.llm.dom import TAG_KINDS, Forest, Hint

_ARTICLE_HINT = Hint.ARTICLE.value
_POSITIVE_HINTS = (Hint.ARTICLE | Hint.MAIN | Hint.CONTENT).value
_NEGATIVE_HINTS = sum(hint.value for hint in Hint if hint >= Hint.HEADER)
_PARAGRAPH = TAG_KINDS.index("p address")
_TOP_HEADING = TAG_KINDS.index("h1")
_MAIN_TAG = TAG_KINDS.index("article main")
_CLUTTER_TAG = TAG_KINDS.index("nav aside footer dialog")


class NodeTable:
    """A columnar representation of a forest, traversed one depth level at a time."""

    def __init__(self, forest: Forest):
        columns = np.array(forest.nodes, np.int64).T.copy()
        (
            self.parent,
            self._depth,
            self._kind,
            self._hints,
            self._chars,
            *self._marked,
        ) = columns
        self.is_root = self._depth == 0
        self.page = np.cumsum(self.is_root) - 1
        depth_order = np.argsort(self._depth, kind="stable")
        self._levels = np.split(depth_order, np.cumsum(np.bincount(self._depth))[:-1])[
            1:
        ]

    def below(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Aggregate ``values`` over each node's subtree."""
        totals = values.astype(np.int64)
        for level in reversed(self._levels):
            combine.at(totals, self.parent[level], totals[level])
        return totals

    def above(self, values: np.ndarray, combine) -> np.ndarray:
        """Accumulate ``values`` from the root down to each node with ``combine(parent, child)``."""
        totals = values.copy()
        for level in self._levels:
            totals[level] = combine(totals[self.parent[level]], totals[level])
        return totals

    def decode(self, log_odds: np.ndarray) -> np.ndarray:
        """Return a mask of the most probable node selection that satisfies the tree constraints.

        A selected node requires its parent, and a selected element requires at least one child.
        """
        gain = log_odds.astype(float)
        child_gain_sum = np.zeros(len(gain))
        max_child_gain = np.where(self._kind == 0, 0, -np.inf)
        for level in reversed(self._levels):
            gain[level] += child_gain_sum[level] + np.minimum(max_child_gain[level], 0)
            np.add.at(child_gain_sum, self.parent[level], np.maximum(gain[level], 0))
            np.maximum.at(max_child_gain, self.parent[level], gain[level])
        is_required = (gain == max_child_gain[self.parent]) & (self._depth > 1)
        return self.above(self.is_root | (gain > 0) | is_required, np.logical_and)

    def features(self) -> np.ndarray:
        """Return the feature matrix, with shape ``(n_features, n_nodes)``."""
        chars = self.below(self._chars)
        rows = [*self._densities(chars), *self._siblings(chars), *self._markup(chars)]
        return np.array(rows, np.float32)

    def _densities(self, chars: np.ndarray) -> list[np.ndarray]:
        parent = self.parent
        root = np.flatnonzero(self.is_root)[self.page]
        link_chars, boilerplate_chars = (self.below(counts) for counts in self._marked)
        n_nodes = self.below(np.ones_like(chars))
        n_blocks = self.below(self._kind == 0)
        link_density = _safe_ratio(link_chars, chars)
        text_fraction = _safe_ratio(chars, chars[root])
        avg_block_length = _safe_ratio(chars, n_blocks)
        char_offset = np.cumsum(self._chars) - self._chars
        relative_start = _safe_ratio(char_offset - char_offset[root], chars[root])
        context_features = [link_density, text_fraction, avg_block_length, n_blocks]
        return [
            self._depth,
            chars,
            _safe_ratio(chars, n_nodes),
            _safe_ratio(boilerplate_chars, chars),
            self.below(self._kind == _PARAGRAPH),
            relative_start,
            relative_start + text_fraction,
            *context_features,
            *(values[parent] for values in context_features),
            *(values[parent[parent]] for values in context_features),
        ]

    def _siblings(self, chars: np.ndarray) -> list[np.ndarray]:
        parent, n_nodes = self.parent, len(self.parent)
        children = np.flatnonzero(~self.is_root)
        sibling_order = children[np.argsort(parent[children], kind="stable")]
        same_parent = parent[sibling_order[:-1]] == parent[sibling_order[1:]]
        left = sibling_order[:-1][same_parent]
        right = sibling_order[1:][same_parent]
        prev_chars = np.full(n_nodes, -1)
        next_chars = np.full(n_nodes, -1)
        max_child_chars = np.zeros(n_nodes, int)
        prev_chars[right], next_chars[left] = chars[left], chars[right]
        np.maximum.at(max_child_chars, parent[children], chars[children])
        parent_kind_key = parent * len(TAG_KINDS) + self._kind
        return [
            np.bincount(parent[children], minlength=n_nodes)[parent],
            np.bincount(parent_kind_key)[parent_kind_key],
            prev_chars,
            next_chars,
            _safe_ratio(chars, chars[parent]),
            _safe_ratio(chars, max_child_chars[parent]),
        ]

    def _markup(self, chars: np.ndarray) -> list[np.ndarray]:
        hints = self._hints
        parent = self.parent
        kind = self._kind
        root = np.flatnonzero(self.is_root)[self.page]
        inherited_hints = self.above(hints, np.bitwise_or)
        subtree_hints = self.below(hints, np.bitwise_or)
        page_hints = subtree_hints[root]
        n_headings = self.below(kind == _TOP_HEADING)
        n_main_tags = self.below(kind == _MAIN_TAG)
        cumulative_headings = np.cumsum(kind == _TOP_HEADING)

        def fill_from_ancestors(values: np.ndarray) -> np.ndarray:
            return self.above(
                values, lambda inherited, own: np.where(own != 0, own, inherited)
            )

        has_positive_hint = hints & _POSITIVE_HINTS != 0
        has_negative_hint = hints & _NEGATIVE_HINTS != 0
        # Ignore negative hints on nodes containing an h1: page wrappers use names like "has-sidebar".
        negative_hints = self.above(
            np.where(n_headings == 0, hints & _NEGATIVE_HINTS, 0), np.bitwise_or
        )
        content_chars = self.below(
            np.where(negative_hints == 0, self._chars - self._marked[0], 0)
        )
        content_fraction = _safe_ratio(content_chars, content_chars[root])
        heading_ancestor = self.above(
            np.where(n_headings > 0, np.arange(len(kind)), root), np.maximum
        )
        return [
            *(kind == kind_id for kind_id in range(len(TAG_KINDS))),
            *(kind[parent] == kind_id for kind_id in range(1, len(TAG_KINDS))),
            *(
                bits & hint.value != 0
                for bits in (hints, inherited_hints)
                for hint in Hint
            ),
            *(
                bits & hint != 0
                for bits in (subtree_hints, page_hints)
                for hint in (_ARTICLE_HINT, _POSITIVE_HINTS)
            ),
            *(
                self.above(kind == tag, np.logical_or)
                for tag in (_MAIN_TAG, _CLUTTER_TAG)
            ),
            fill_from_ancestors(has_positive_hint - 2 * has_negative_hint),
            negative_hints != 0,
            negative_hints & ~Hint.HEADER.value != 0,
            _safe_ratio(content_chars, chars),
            content_fraction,
            content_fraction[parent],
            content_fraction[parent[parent]],
            content_fraction[heading_ancestor],
            self._depth - self._depth[heading_ancestor],
            np.bincount(parent, kind == _TOP_HEADING, len(kind))[heading_ancestor],
            n_headings,
            n_headings[root],
            cumulative_headings - cumulative_headings[root],
            n_main_tags,
            n_main_tags[root],
        ]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
