"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat NumPy arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

RISING, FREE, FALLING = 1, 0, -1


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. ``l2`` regularizes leaf values, and ``bins`` limits the split points per feature."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    min_leaf_rows: int = 3
    l2: float = 1.0
    bins: int = 128


@dataclass(frozen=True)
class TreeEnsemble:
    """The flattened nodes of all trees. A row goes to ``left`` if ``feature <= threshold``, else to ``left + 1``.

    A leaf has an infinite threshold and is its own left child, so every traversal can run for ``depth`` steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of a feature matrix."""
        rows = np.arange(len(features))[:, None]
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                features[rows, self.feature[nodes]] > self.threshold[nodes]
            )
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


@dataclass
class _Node:
    left: int
    value: float
    feature: int = 0
    threshold: float = np.inf


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


class _TreeBuilder:
    """Builds trees sequentially on binned features. Each tree is a Newton step on the logistic loss."""

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        directions: Sequence[int],
        config: BoostingConfig,
    ):
        self.features = features
        self.labels = labels
        self.directions = np.array(directions)
        self.settings = config
        bin_edges = np.quantile(
            features, np.linspace(0, 1, config.bins + 1)[1:-1], axis=0, method="lower"
        )
        bins = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges.T, features.T)
            ]
        )
        self.cells = bins + config.bins * np.arange(features.shape[1])
        self.bias = float(np.log(labels.mean() / (1 - labels.mean())))
        self.margins = np.full(len(labels), self.bias)
        self.nodes: list[_Node] = []

    def grow_tree(self) -> int:
        """Add a tree and return its root index. Each node's value is bounded to enforce the monotonic constraints."""
        probs = _sigmoid(self.margins)
        residuals = self.labels - probs
        hessians = probs * (1 - probs)
        root = self._add_node()
        stack = [(root, np.arange(len(residuals)), 0, -np.inf, np.inf)]
        while stack:
            node_index, rows, depth, low, high = stack.pop()
            node = self.nodes[node_index]
            split = (
                self._best_split(rows, residuals, hessians, low, high)
                if depth < self.settings.depth
                else None
            )
            if split is None:
                step, _ = self._step(
                    residuals[rows].sum(), hessians[rows].sum(), low, high
                )
                node.value = self.settings.learning_rate * step
                self.margins[rows] += node.value
                continue
            node.feature, left_mask, midpoint = split
            values = self.features[rows, node.feature]
            direction = self.directions[node.feature]
            node.threshold = (values[left_mask].max() + values[~left_mask].min()) / 2
            node.left, right = self._add_node(), self._add_node()
            lower, upper = (
                ((low, midpoint), (midpoint, high))
                if direction
                else ((low, high), (low, high))
            )
            stack.append(
                (
                    node.left,
                    rows[left_mask],
                    depth + 1,
                    *(upper if direction == FALLING else lower),
                )
            )
            stack.append(
                (
                    right,
                    rows[~left_mask],
                    depth + 1,
                    *(lower if direction == FALLING else upper),
                )
            )
        return root

    def _add_node(self) -> int:
        self.nodes.append(_Node(left=len(self.nodes), value=0.0))
        return len(self.nodes) - 1

    def _step(
        self, residual: np.ndarray, hessian: np.ndarray, low: float, high: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within the bounds and the resulting loss reduction."""
        step = np.clip(residual / (hessian + self.settings.l2), low, high)
        return step, residual * step - (hessian + self.settings.l2) * step**2 / 2

    def _best_split(
        self,
        rows: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        low: float,
        high: float,
    ) -> tuple[int, np.ndarray, float] | None:
        """Return the best split as (feature, left row mask, midpoint of the child values), or None if no gain."""
        bin_indices = self.cells[rows]
        shape = (len(self.directions), self.settings.bins)
        histograms = [
            np.bincount(
                bin_indices.ravel(), np.repeat(weights, shape[0]), shape[0] * shape[1]
            )
            for weights in (np.ones(len(rows)), residuals[rows], hessians[rows])
        ]
        left = np.reshape(histograms, (3, *shape)).cumsum(axis=2)
        total = left[:, :, -1:]
        right = total - left
        (left_step, left_gain), (right_step, right_gain), (_, parent_gain) = (
            self._step(stats[1], stats[2], low, high) for stats in (left, right, total)
        )
        is_valid = np.minimum(left[0], right[0]) >= self.settings.min_leaf_rows
        is_valid &= self.directions[:, None] * (right_step - left_step) >= 0
        gains = np.where(is_valid, left_gain + right_gain - parent_gain, 0)
        best_bin = int(gains.argmax())
        if gains.flat[best_bin] < 1e-6:
            return None
        feature = best_bin // shape[1]
        return (
            feature,
            bin_indices[:, feature] <= best_bin,
            (left_step.flat[best_bin] + right_step.flat[best_bin]) / 2,
        )


def constant_ensemble(bias: float) -> TreeEnsemble:
    """Return an ensemble with no trees, which predicts the same log-odds for every row."""
    empty_indices = np.empty(0, np.int32)
    empty_values = np.empty(0)
    return TreeEnsemble(
        empty_indices, empty_values, empty_indices, empty_values, empty_indices, 0, bias
    )


def fit_ensemble(
    features: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    config: BoostingConfig = BoostingConfig(),
) -> TreeEnsemble:
    """Fit an ensemble to 0/1 labels under the monotonic constraints in ``directions``. Both classes must be present."""
    builder = _TreeBuilder(features, labels, directions, config)
    roots = [builder.grow_tree() for _ in range(config.trees)]
    return TreeEnsemble(
        feature=np.array([node.feature for node in builder.nodes], np.int32),
        threshold=np.array([node.threshold for node in builder.nodes]),
        left=np.array([node.left for node in builder.nodes], np.int32),
        value=np.array([node.value for node in builder.nodes]),
        roots=np.array(roots, np.int32),
        depth=config.depth,
        bias=builder.bias,
    )
