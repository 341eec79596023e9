"""Gradient-boosted decision trees for binary classification, with monotonic constraints.

Trees use histogram-based splits and second-order updates (Chen and Guestrin, 2016). A split on a
constrained feature is valid only if its child values satisfy the constraint. Their midpoint then
bounds all descendant leaves, which makes each tree, and therefore the ensemble, monotonic.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_MAX_BINS = 64
_L2_REGULARIZATION = 1.0
_MIN_LEAF_ROWS = 3


class _Node(NamedTuple):
    feature: int
    threshold: float
    left: int
    right: int
    value: float


@dataclass(frozen=True)
class Forest:
    """Tree ensemble stored as flat node arrays. A leaf's child indices point to the leaf itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability, vectorized across rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotonic_constraints: Sequence[int],
    n_trees: int = 60,
    max_depth: int = 4,
    learning_rate: float = 0.2,
) -> Forest:
    """Fit a boosted tree ensemble to binary (0/1) ``labels``.

    ``monotonic_constraints`` has one entry per feature: 1 for non-decreasing, -1 for non-increasing
    and 0 for unconstrained. With an empty training set, the model always predicts 0.5.
    """
    builder = _TreeBuilder(features, np.array(monotonic_constraints), learning_rate)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), bias)
    roots = []
    for _ in range(n_trees):
        predicted = _sigmoid(margins)
        roots.append(len(builder.nodes))
        margins += builder.add_tree(
            labels - predicted, predicted * (1 - predicted), max_depth
        )
    return Forest(*map(np.array, zip(*builder.nodes)), np.array(roots), max_depth, bias)


class _TreeBuilder:
    """Builds trees on a binned training set, appending their nodes to a shared list."""

    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, learning_rate: float
    ):
        self.nodes: list[_Node] = []
        self._directions = constraints
        self._learning_rate = learning_rate
        self._edges = [_bin_edges(column) for column in features.T]
        self._bins = np.array(list(map(np.searchsorted, self._edges, features.T)))

    def add_tree(
        self, residuals: np.ndarray, hessians: np.ndarray, max_depth: int
    ) -> np.ndarray:
        """Fit and append a tree, returning its prediction for each training row."""
        predictions = np.zeros(len(residuals))

        def build_subtree(
            rows: np.ndarray, remaining_depth: int, low: float, high: float
        ) -> int:
            node_id = len(self.nodes)
            grad_stats = (residuals[rows], hessians[rows])
            value = (
                self._learning_rate
                * _optimize_leaf_value(*map(np.sum, grad_stats), low, high)[0]
            )
            self.nodes.append(_Node(0, 0.0, node_id, node_id, value))
            predictions[rows] = value
            if remaining_depth and (
                split := self._best_split(rows, *grad_stats, low, high)
            ):
                feature, split_bin, midpoint = split
                lower = (low, midpoint)
                upper = (midpoint, high)
                inherited = (low, high)
                child_bounds = {
                    1: (lower, upper),
                    -1: (upper, lower),
                    0: (inherited, inherited),
                }
                left_bounds, right_bounds = child_bounds[self._directions[feature]]
                left_mask = self._bins[feature, rows] <= split_bin
                left = build_subtree(rows[left_mask], remaining_depth - 1, *left_bounds)
                right = build_subtree(
                    rows[~left_mask], remaining_depth - 1, *right_bounds
                )
                self.nodes[node_id] = _Node(
                    feature, self._edges[feature][split_bin], left, right, value
                )
            return node_id

        build_subtree(np.arange(len(residuals)), max_depth, -np.inf, np.inf)
        return predictions

    def _best_split(
        self,
        rows: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        low: float,
        high: float,
    ) -> tuple[int, int, float] | None:
        """Return the best split as (feature, last left bin, midpoint of child values), or None."""
        bins = self._bins[:, rows]
        left = np.array(
            [
                [np.bincount(column, weights, _MAX_BINS) for column in bins]
                for weights in (residuals, hessians, None)
            ]
        ).cumsum(axis=2)
        right = left[:, :, -1:] - left
        left_value, left_gain = _optimize_leaf_value(left[0], left[1], low, high)
        right_value, right_gain = _optimize_leaf_value(right[0], right[1], low, high)
        is_valid = (np.minimum(left[2], right[2]) >= _MIN_LEAF_ROWS) & (
            self._directions[:, None] * (right_value - left_value) >= 0
        )
        gains = np.where(is_valid, left_gain + right_gain - left_gain[:, -1:], 0)
        best = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best] < 1e-9:
            return None
        return *best, (left_value[best] + right_value[best]) / 2


def _optimize_leaf_value(residual_sum, hessian_sum, low: float, high: float):
    """Return the loss-minimizing leaf value within the bounds, and its gain."""
    value = np.clip(residual_sum / (hessian_sum + _L2_REGULARIZATION), low, high)
    return (
        value,
        value * residual_sum - value**2 * (hessian_sum + _L2_REGULARIZATION) / 2,
    )


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent values, at evenly spaced ranks and in the widest gaps."""
    distinct = np.unique(values)
    gaps = np.diff(distinct)
    rank_indices = np.arange(len(gaps))[:: len(gaps) // (_MAX_BINS // 2) + 1]
    edge_indices = np.union1d(rank_indices, np.argsort(-gaps)[: _MAX_BINS // 2 - 1])
    return distinct[edge_indices] + gaps[edge_indices] / 2


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))
