"""Gradient-boosted trees that are fitted on a bounded sample and applied as a Spark expression.

Fitting follows Friedman (2001), with the second-order split gain of Chen and Guestrin (2016) on
quantile histograms. Scoring uses plain ``CASE`` expressions, so it runs in generated JVM code.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM_BINS = 64
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class Split:
    """An internal tree node. Each child is either another node or a leaf value."""

    feature: str
    threshold: float
    at_most: Split | float
    above: Split | float


@dataclass(frozen=True)
class BoostedTrees:
    """A binary classifier whose log-odds are the sum of its trees. The first is the base score."""

    trees: tuple[Split | float, ...]

    def probability(self) -> Column:
        """Return the positive-class probability, reading each feature from its namesake column."""
        return F.expr(f"1 / (1 + exp(-({' + '.join(map(_tree_to_sql, self.trees))})))")


def fit_trees(
    features: Mapping[str, np.ndarray],
    targets: np.ndarray,
    num_trees: int = 40,
    max_depth: int = 3,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees to boolean targets with logistic loss. With no examples, the model predicts 0.5."""
    trees: list[Split | float] = [
        float(np.log((targets.sum() + 1) / ((~targets).sum() + 1)))
    ]
    if not len(targets):
        return BoostedTrees(tuple(trees))
    quantiles = np.linspace(0, 1, _NUM_BINS)
    bin_edges = {
        name: np.unique(np.quantile(values, quantiles, method="lower"))
        for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(bin_edges[name], values)
        for name, values in features.items()
    }
    log_odds = np.full(len(targets), trees[0])

    def grow_tree(rows: np.ndarray, remaining_depth: int) -> Split | float:
        """Grow a tree over ``rows`` and add its leaf values to their log-odds in place."""
        predicted = 1 / (1 + np.exp(-log_odds[rows]))
        residuals = targets[rows] - predicted
        hessians = predicted * (1 - predicted)
        candidates = (
            (*_find_best_split(bins[name][rows], residuals, hessians), name)
            for name in bins
        )
        gain, split_bin, name = max(candidates) if remaining_depth else (0, 0, "")
        if gain < 1e-6:
            leaf_value = float(
                learning_rate * residuals.sum() / (hessians.sum() + _L2_REGULARIZATION)
            )
            log_odds[rows] += leaf_value
            return leaf_value
        is_left = bins[name][rows] <= split_bin
        children = grow_tree(rows[is_left], remaining_depth - 1), grow_tree(
            rows[~is_left], remaining_depth - 1
        )
        return Split(
            name, float(bin_edges[name][split_bin : split_bin + 2].mean()), *children
        )

    trees += [grow_tree(np.arange(len(targets)), max_depth) for _ in range(num_trees)]
    return BoostedTrees(tuple(trees))


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, int]:
    """Return the highest split gain and the last bin on the left side of that split."""
    cum_residual, cum_hessian = (
        np.cumsum(np.bincount(bins, values)) for values in (residuals, hessians)
    )
    left_score = cum_residual**2 / (cum_hessian + _L2_REGULARIZATION)
    right_score = (cum_residual[-1] - cum_residual) ** 2 / (
        cum_hessian[-1] - cum_hessian + _L2_REGULARIZATION
    )
    gains = left_score + right_score - left_score[-1]
    return gains.max(), int(gains.argmax())


def _tree_to_sql(tree: Split | float) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    branches = f"THEN {_tree_to_sql(tree.at_most)} ELSE {_tree_to_sql(tree.above)}"
    return f"CASE WHEN `{tree.feature}` <= {tree.threshold!r}D {branches} END"
