"""Gradient-boosted trees for small tables of integer features, with export to SQL."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillwatch.llm.arrays import sigmoid

_LEAF_PENALTY = 1.0
_MIN_GAIN = 0.5


class Split(NamedTuple):
    """An internal tree node. Rows with feature value <= ``bound`` go to ``low``. Leaves are floats."""

    feature: int
    bound: int
    low: Split | float
    high: Split | float


Tree = Split | float


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    max_depth: int,
    learning_rate: float,
) -> list[Tree]:
    """Fit trees whose outputs sum to log-odds. Each takes a Newton step on the logistic loss."""
    unique_rows, inverse, counts = np.unique(
        features, axis=0, return_inverse=True, return_counts=True
    )
    positives = np.bincount(inverse, labels, len(unique_rows))
    splits = [
        (f, int(bound))
        for f, column in enumerate(unique_rows.T)
        for bound in np.unique(column)[:-1]
    ]
    low_masks = np.array(
        [unique_rows[:, f] <= bound for f, bound in splits], float
    ).T.copy()

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + _LEAF_PENALTY)

    def build_tree(
        indices: np.ndarray, derivatives: np.ndarray, depth_left: int
    ) -> Tree:
        total = derivatives[:, indices].sum(axis=1)
        if depth_left and splits:
            low_sums = derivatives[:, indices] @ low_masks[indices]
            gains = (
                score_node(low_sums)
                + score_node(total[:, None] - low_sums)
                - score_node(total)
            )
            if gains[best := gains.round(6).argmax()] > _MIN_GAIN:
                is_low = low_masks[indices, best] == 1
                children = (
                    build_tree(indices[mask], derivatives, depth_left - 1)
                    for mask in (is_low, ~is_low)
                )
                return Split(*splits[best], *children)
        return round(float(learning_rate * total[0] / (total[1] + _LEAF_PENALTY)), 4)

    trees, margins = [], np.zeros(len(unique_rows))
    for _ in range(n_trees):
        probs = sigmoid(margins)
        derivatives = np.array(
            [positives - counts * probs, counts * probs * (1 - probs)]
        )
        trees.append(build_tree(np.arange(len(unique_rows)), derivatives, max_depth))
        margins += predict_tree(trees[-1], unique_rows)
    return trees


def predict_tree(tree: Tree, features: np.ndarray) -> np.ndarray:
    """Return the predicted leaf value for each row."""
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    child_predictions = predict_tree(tree.low, features), predict_tree(
        tree.high, features
    )
    return np.where(features[:, tree.feature] <= tree.bound, *child_predictions)


def tree_to_sql(tree: Tree, features_sql: str) -> str:
    """Build the SQL equivalent of ``predict_tree`` for a feature array expression."""
    if not isinstance(tree, Split):
        return f"{tree}D"
    low_sql = tree_to_sql(tree.low, features_sql)
    high_sql = tree_to_sql(tree.high, features_sql)
    return f"IF({features_sql}[{tree.feature}] <= {tree.bound}, {low_sql}, {high_sql})"


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log-odds.

    Uses Newton's method with L2 regularisation towards the identity mapping. The regularisation
    only matters when the sample is small or perfectly separable.
    """
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior, coefs = np.array([1.0, 0.0]), np.zeros(2)
    for _ in range(25):
        probs = sigmoid(inputs @ coefs)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + np.eye(2)
        coefs -= np.linalg.solve(hessian, inputs.T @ (probs - labels) + coefs - prior)
    return round(float(coefs[0]), 4), round(float(coefs[1]), 4)
