"""Decision lists of threshold rules, learned by sequential covering.

As in IREP (Fürnkranz and Widmer, 1994; Cohen, 1995), each rule is grown on two thirds of the
remaining examples and pruned on the other third. The examples it covers are then removed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

FeatureArrays = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """The predicate ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: FeatureArrays | Column) -> np.ndarray | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of at least one condition."""

    conditions: tuple[Condition, ...]

    def covers(self, features: FeatureArrays | Column) -> np.ndarray | Column:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """A list of rules evaluated in order."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Column) -> Column:
        """Build a ``CASE WHEN`` mapping a feature struct to its first matching rule's text, or null."""
        case_expr = F.when(F.lit(False), "")
        for rule in self.rules:
            case_expr = case_expr.when(rule.covers(features), str(rule))
        return case_expr


def learn_decision_list(
    features: FeatureArrays,
    labels: np.ndarray,
    min_precision: float = 0.9,
    min_support: int = 3,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn rules that predict the positive class.

    Training stops when the best rule covers fewer than ``min_support`` positive examples, or when
    its precision is below ``min_precision``.
    """
    rules: list[Rule] = []
    remaining = np.ones(len(labels), bool)
    while np.count_nonzero(labels & remaining) >= min_support:
        prune_mask = np.zeros(len(labels), bool)
        for class_mask in (labels, ~labels):
            prune_mask[np.flatnonzero(class_mask & remaining)[2::3]] = True
        conditions = _grow_rule(
            features, labels, remaining & ~prune_mask, max_conditions
        )
        if not conditions:
            break
        rule = _prune_rule(conditions, features, labels, prune_mask)
        covered = rule.covers(features) & remaining
        if labels[covered].sum() < max(min_support, min_precision * covered.sum()):
            break
        rules.append(rule)
        remaining &= ~covered
    return DecisionList(tuple(rules))


def _grow_rule(
    features: FeatureArrays,
    labels: np.ndarray,
    covered: np.ndarray,
    max_conditions: int,
) -> tuple[Condition, ...]:
    """Greedily add the condition with the highest FOIL gain until only positives are covered."""
    conditions: list[Condition] = []
    while len(conditions) < max_conditions and not labels[covered].all():
        candidates = [
            candidate
            for name, values in features.items()
            for candidate in _find_best_splits(name, values[covered], labels[covered])
        ]
        if not candidates:
            break
        conditions.append(max(candidates, key=lambda candidate: candidate[0])[1])
        covered = covered & conditions[-1].holds(features)
    return tuple(conditions)


def _find_best_splits(
    name: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[tuple, Condition]]:
    """Return the best split in each direction, scored by gain with the margin as a tiebreaker."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    cum_counts = np.cumsum(np.bincount(inverse))[:-1]
    cum_positives = np.cumsum(np.bincount(inverse, labels))[:-1]
    split_counts = {
        False: (cum_positives, cum_counts),
        True: (labels.sum() - cum_positives, len(values) - cum_counts),
    }
    candidates = []
    for above, (positives, totals) in split_counts.items():
        gains = positives * np.log2(np.maximum(positives, 1) / totals / labels.mean())
        if gains.max(initial=0) > 0:
            low, high = unique_values[gains.argmax() :][:2]
            score = gains.max(), (high - low) / values.std()
            candidates.append((score, Condition(name, above, float(low + high) / 2)))
    return candidates


def _prune_rule(
    conditions: tuple[Condition, ...],
    features: FeatureArrays,
    labels: np.ndarray,
    prune_mask: np.ndarray,
) -> Rule:
    """Drop trailing conditions, keeping the shortest rule that scores best on the pruning set."""

    def laplace_precision(rule: Rule) -> float:
        covered_labels = labels[rule.covers(features) & prune_mask]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    return max(
        (Rule(conditions[:size]) for size in range(1, len(conditions) + 1)),
        key=laplace_precision,
    )
