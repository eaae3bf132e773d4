"""Gradient-boosted trees for two classes, small enough to evaluate inside a task.

Trees are complete, grown level by level from histograms, with Newton steps as leaves. Each one
sees a draw of the rows that favours those with large gradients (Ke and others, 2017).
"""

from dataclasses import dataclass

import numpy as np

_BINS = 32
_L2_PENALTY = 1.0
_MAX_DELTA_STEP = 4.0


@dataclass(frozen=True)
class BoostedTrees:
    """The ``features`` and ``thresholds`` of each tree's forks in heap order, and its leaves."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, columns: np.ndarray) -> np.ndarray:
        """The score of each example. ``columns`` has a row per feature, a column per example."""
        trees = zip(self.features, self.thresholds, self.leaves)
        return sum(_predict_tree(columns, *tree) for tree in trees)


def fit_boosted_trees(
    columns: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 5,
    learning_rate: float = 0.3,
    rows_per_tree: int = 6000,
    seed: int = 0,
) -> BoostedTrees:
    """Minimise the logistic loss of the boolean ``labels``."""
    random = np.random.default_rng(seed)
    edges = np.quantile(
        columns, np.arange(_BINS - 1) / (_BINS - 1), axis=1, method="lower"
    ).T
    bins = np.array(
        [np.searchsorted(*feature) for feature in zip(edges, columns)], np.uint8
    )
    log_odds, trees = np.zeros(len(labels)), []
    for _ in range(n_trees):
        predicted = 1 / (1 + np.exp(-log_odds))
        gradient = predicted - labels
        curvature = predicted * (1 - predicted)
        urgency = np.abs(gradient) + 0.1 * np.abs(gradient).mean()
        chance = np.minimum(1, rows_per_tree * urgency / urgency.sum())
        drawn = np.flatnonzero(random.random(len(labels)) < chance)
        weighted = np.array([gradient[drawn], curvature[drawn]]) / chance[drawn]
        features, splits, steps = _grow_tree(bins[:, drawn], weighted, depth)
        trees.append((features, edges[features, splits], learning_rate * steps))
        log_odds += _predict_tree(columns, *trees[-1])
    return BoostedTrees(*map(np.array, zip(*trees)))


def _grow_tree(
    bins: np.ndarray, derivatives: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    examples = np.arange(bins.shape[1])
    fork, features, splits = np.zeros_like(examples), [], []
    for level in range(depth):
        cells, size = fork * _BINS + bins, _BINS << level
        sums = np.array(
            [[np.bincount(row, part, size) for row in cells] for part in derivatives]
        )
        running = sums.reshape(2, len(bins), -1, _BINS).cumsum(axis=-1)
        left = running[..., :-1]
        right = running[..., -1:] - left
        gain = sum(side[0] ** 2 / (side[1] + _L2_PENALTY) for side in (left, right))
        best = gain.transpose(1, 0, 2).reshape(1 << level, -1).argmax(axis=1)
        feature, split = np.divmod(best, _BINS - 1)
        features.append(feature)
        splits.append(split)
        fork = 2 * fork + (bins[feature[fork], examples] > split[fork])
    gradient, curvature = (np.bincount(fork, part, 1 << depth) for part in derivatives)
    steps = np.clip(
        -gradient / (curvature + _L2_PENALTY), -_MAX_DELTA_STEP, _MAX_DELTA_STEP
    )
    return np.concatenate(features), np.concatenate(splits), steps


def _predict_tree(
    columns: np.ndarray,
    features: np.ndarray,
    thresholds: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    values = columns.ravel()
    examples = np.arange(columns.shape[1])
    rows = features * len(examples)
    fork = np.zeros_like(examples)
    for _ in range(len(leaves).bit_length() - 1):
        fork = (
            2 * fork
            + 1
            + (values.take(rows.take(fork) + examples) > thresholds.take(fork))
        )
    return leaves.take(fork - len(features))
