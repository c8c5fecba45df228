"""A binary decision tree classifier with Gini impurity splits and vectorised prediction."""

from dataclasses import dataclass

import numpy as np

_LEAF = -1


@dataclass(frozen=True)
class DecisionTree:
    """A tree stored as parallel arrays, root first. Rows above the threshold go to `children[node, 1]`."""

    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    labels: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Predict a label for each row of the feature matrix."""
        nodes = np.zeros(len(rows), np.int64)
        while len(active_rows := np.flatnonzero(self.features[nodes] != _LEAF)):
            active_nodes = nodes[active_rows]
            above_threshold = (
                rows[active_rows, self.features[active_nodes]]
                > self.thresholds[active_nodes]
            )
            nodes[active_rows] = self.children[
                active_nodes, above_threshold.astype(int)
            ]
        return self.labels[nodes]


def fit_decision_tree(
    rows: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> DecisionTree:
    """Fit a tree to boolean labels. The result is independent of row order, and tied leaves predict True.

    A subtree is pruned unless it removes at least `min_leaf` training errors per additional leaf.
    """
    nodes = []

    def build_subtree(indices: np.ndarray, depth: int) -> tuple[int, int]:
        """Return the new node's id and its cost: training errors plus a per-leaf penalty."""
        node_id = len(nodes)
        majority_label = 2 * labels[indices].sum() >= len(indices)
        leaf_cost = (labels[indices] != majority_label).sum() + min_leaf
        nodes.append((_LEAF, 0.0, (0, 0), majority_label))
        if depth < max_depth and (
            split := _find_best_split(rows[indices], labels[indices], min_leaf)
        ):
            above_threshold = rows[indices, split[0]] > split[1]
            children, child_costs = zip(
                build_subtree(indices[~above_threshold], depth + 1),
                build_subtree(indices[above_threshold], depth + 1),
            )
            if sum(child_costs) <= leaf_cost:
                nodes[node_id] = (*split, children, majority_label)
                return node_id, sum(child_costs)
            del nodes[node_id + 1 :]
        return node_id, leaf_cost

    build_subtree(np.arange(len(rows)), 0)
    return DecisionTree(*map(np.array, zip(*nodes)))


def _find_best_split(
    rows: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[int, float] | None:
    """Return the (feature, threshold) that most reduces Gini impurity, or None if no split reduces it."""
    num_rows, positives = len(labels), labels.sum()
    if num_rows < 2 * min_leaf or positives in (0, num_rows):
        return None
    best_split = None
    best_impurity = positives * (num_rows - positives) / num_rows - 1e-9
    left_sizes = np.arange(1, num_rows)
    for feature, column in enumerate(rows.T):
        order = np.argsort(column)
        values = column[order]
        left_positives = np.cumsum(labels[order])[:-1]
        impurity = left_positives * (1 - left_positives / left_sizes) + (
            positives - left_positives
        ) * (1 - (positives - left_positives) / (num_rows - left_sizes))
        impurity[
            (values[1:] == values[:-1])
            | (np.minimum(left_sizes, num_rows - left_sizes) < min_leaf)
        ] = np.inf
        split_index = impurity.argmin()
        if impurity[split_index] < best_impurity:
            best_split = (feature, (values[split_index] + values[split_index + 1]) / 2)
            best_impurity = impurity[split_index]
    return best_split
