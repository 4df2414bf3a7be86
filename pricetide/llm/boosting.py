"""Gradient-boosted trees for binary labels, with monotonic constraints, as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    ridge: float = 1.0
    min_leaf_rows: int = 3


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class Forest(NamedTuple):
    """A tree ensemble stored in one set of node arrays.

    Leaves point to themselves, so every traversal takes exactly `depth` steps.
    """

    prior: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict log odds one tree level at a time, vectorized over all rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return self.prior + self.value[nodes].sum(axis=1)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of `features`."""
        return sigmoid(self.log_odds(features))


class _Split(NamedTuple):
    feature: int
    last_left_bin: int
    middle_value: float


class _TreeBuilder:
    """Grows trees from histograms of binned features, appending their nodes to one list."""

    def __init__(
        self, features: np.ndarray, directions: np.ndarray, settings: BoostingSettings
    ):
        self.features = features
        self.directions = directions
        self.settings = settings
        self.nodes: list[tuple[int, float, int, int, float]] = []
        bin_edges = np.quantile(
            features, np.arange(1, settings.bins) / settings.bins, axis=0
        )
        self.binned = np.column_stack([*map(np.searchsorted, bin_edges.T, features.T)])

    def grow(self, log_odds: np.ndarray, labels: np.ndarray) -> int:
        """Fit a tree with one Newton step, update `log_odds` in place and return the root index."""
        probs = sigmoid(log_odds)
        stats = np.stack([labels - probs, probs * (1 - probs), np.ones(len(labels))])

        def build_node(rows: np.ndarray, depth: int, low: float, high: float) -> int:
            """Build a subtree, clipping leaf values to [`low`, `high`] to enforce monotonicity."""
            split = self._best_split(rows, stats[:, rows], low, high) if depth else None
            if split is None:
                leaf_value = self._value(stats[:, rows].sum(axis=1), low, high)
                step = self.settings.learning_rate * leaf_value
                log_odds[rows] += step
                self.nodes.append((0, 0.0, len(self.nodes), len(self.nodes), step))
                return len(self.nodes) - 1
            feature, last_left_bin, midpoint = split
            direction = self.directions[feature]
            split_bounds = [(low, midpoint), (midpoint, high)]
            child_bounds = split_bounds[::direction] if direction else [(low, high)] * 2
            left_mask = self.binned[rows, feature] <= last_left_bin
            values = self.features[rows, feature]
            threshold = (values[left_mask].max() + values[~left_mask].min()) / 2
            left = build_node(rows[left_mask], depth - 1, *child_bounds[0])
            right = build_node(rows[~left_mask], depth - 1, *child_bounds[1])
            self.nodes.append((feature, threshold, left, right, 0.0))
            return len(self.nodes) - 1

        return build_node(np.arange(len(labels)), self.settings.depth, -np.inf, np.inf)

    def _value(self, stats: np.ndarray, low: float, high: float) -> np.ndarray:
        residual, hessian, _ = stats
        return np.clip(residual / (hessian + self.settings.ridge), low, high)

    def _best_split(
        self, rows: np.ndarray, stats: np.ndarray, low: float, high: float
    ) -> _Split | None:
        shape = (len(self.directions), self.settings.bins)
        bin_ids = (self.binned[rows] + np.arange(shape[0]) * shape[1]).ravel()
        hists = [
            np.bincount(bin_ids, np.repeat(stat, shape[0]), np.prod(shape))
            for stat in stats
        ]
        left = np.reshape(hists, (3, *shape)).cumsum(axis=2)
        parent = left[:, :, -1:]
        right = parent - left

        def leaf_gain(leaf_stats: np.ndarray) -> np.ndarray:
            value = self._value(leaf_stats, low, high)
            return value * (
                2 * leaf_stats[0] - value * (leaf_stats[1] + self.settings.ridge)
            )

        left_value = self._value(left, low, high)
        right_value = self._value(right, low, high)
        is_valid = (np.minimum(left[2], right[2]) >= self.settings.min_leaf_rows) & (
            self.directions[:, None] * (right_value - left_value) >= 0
        )
        gain = np.where(
            is_valid, leaf_gain(left) + leaf_gain(right) - leaf_gain(parent), 0
        )
        best = np.unravel_index(gain.argmax(), shape)
        if gain[best] <= 1e-9:
            return None
        return _Split(*best, (left_value[best] + right_value[best]) / 2)


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Fit the ensemble by minimizing log loss. With no training rows, it always predicts 0.5.

    `directions` sets each feature's monotonic constraint on the predicted probability: 1 for
    non-decreasing, -1 for non-increasing and 0 for unconstrained.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    roots, nodes = [0], [(0, 0.0, 0, 0, 0.0)]
    if len(labels):
        builder = _TreeBuilder(features, np.array(directions), settings)
        log_odds = np.full(len(labels), prior)
        roots = [builder.grow(log_odds, labels) for _ in range(settings.trees)]
        nodes = builder.nodes
    return Forest(prior, settings.depth, np.array(roots), *map(np.array, zip(*nodes)))
