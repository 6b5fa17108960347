"""Learn an ordered list of threshold rules by sequential covering.

This follows IREP* from Cohen, "Fast Effective Rule Induction" (1995): grow a conjunction on two
thirds of the rows, prune it on the remaining third, remove the rows it covers, and repeat.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Statistics = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """The predicate ``statistic > threshold`` if ``above``, else ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null."""
    case_expr = F.when(F.lit(False), "")
    for rule in rules:
        predicate = reduce(
            operator.and_, (cond.holds(F.col(cond.statistic)) for cond in rule)
        )
        case_expr = case_expr.when(predicate, " AND ".join(map(str, rule)))
    return case_expr


def learn_rules(
    statistics: Statistics,
    labels: np.ndarray,
    max_rules: int = 16,
    max_conditions: int = 4,
    min_covered: int = 2,
) -> list[Rule]:
    """Return rules that predict the positive ``labels``, in the order they were learned.

    Learning stops when none of the three folds validates the rule grown on the other two. A rule
    must exceed 50% precision on the held-out fold and cover at least ``min_covered`` remaining
    positives overall.
    """
    rules: list[Rule] = []
    uncovered = np.ones(len(labels), bool)
    while len(rules) < max_rules:
        # Stratify the folds by numbering positives and negatives separately.
        folds = (
            np.where(
                labels, np.cumsum(uncovered & labels), np.cumsum(uncovered & ~labels)
            )
            % 3
        )
        for fold in range(3):
            prune_mask = uncovered & (folds == fold)
            unpruned_rule = _grow_rule(
                statistics, labels, uncovered & ~prune_mask, max_conditions
            )
            rule = _prune_rule(unpruned_rule, statistics, labels, prune_mask)
            if (
                rule
                and (uncovered & labels & _coverage_mask(rule, statistics)).sum()
                >= min_covered
            ):
                break
        else:
            break
        rules.append(rule)
        uncovered &= ~_coverage_mask(rule, statistics)
    return rules


def _coverage_mask(rule: Rule, statistics: Statistics) -> np.ndarray:
    return reduce(
        operator.and_, (cond.holds(statistics[cond.statistic]) for cond in rule)
    )


def _grow_rule(
    statistics: Statistics, labels: np.ndarray, mask: np.ndarray, max_conditions: int
) -> Rule:
    """Greedily add up to ``max_conditions`` conditions by gain until only positives are covered."""
    rule: Rule = ()
    while len(rule) < max_conditions and 0 < labels[mask].sum() < mask.sum():
        candidates = (
            _find_best_threshold(name, above, values[mask], labels[mask])
            for name, values in statistics.items()
            for above in (True, False)
        )
        (gain, _), condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        rule += (condition,)
        mask = mask & _coverage_mask(rule, statistics)
    return rule


def _find_best_threshold(
    name: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[tuple[float, float], Condition | None]:
    """Return ((gain, normalized margin), condition) for the split with the highest FOIL gain."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    true_positives = np.cumsum(labels[order])
    splits = np.flatnonzero((values[:-1] != values[1:]) & (true_positives[:-1] > 0))
    if not len(splits):
        return (0.0, 0.0), None
    gains = true_positives[splits] * np.log2(
        true_positives[splits] / (splits + 1) / labels.mean()
    )
    best_split = splits[gains.argmax()]
    last_included = values[best_split]
    first_excluded = values[best_split + 1]
    score = (
        float(gains.max()),
        float(abs(last_included - first_excluded) / values.std()),
    )
    return score, Condition(name, above, float(last_included + first_excluded) / 2)


def _prune_rule(
    rule: Rule, statistics: Statistics, labels: np.ndarray, mask: np.ndarray
) -> Rule:
    """Return the shortest prefix with the best precision on ``mask``; empty if none beats 50%."""
    best_rule, best_precision = (), 0.5
    for length in range(1, len(rule) + 1):
        covered = labels[mask & _coverage_mask(rule[:length], statistics)]
        precision = (covered.sum() + 1) / (len(covered) + 2)
        if precision > best_precision:
            best_rule = rule[:length]
            best_precision = precision
    return best_rule
