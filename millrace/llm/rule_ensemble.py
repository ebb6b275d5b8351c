"""A sparse ensemble of conjunctive rules (RuleFit; Friedman and Popescu, 2008).

Shallow boosted trees generate one candidate rule per root-to-node path, and lasso logistic
regression selects a subset. The model is fitted on a bounded sample and runs as a column expression.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import all_of
from millrace.llm.lasso import lasso_logistic, sigmoid

_BINS = 64
_LEARNING_RATE = 0.3
_MIN_LEAF_ROWS = 3


class Condition(NamedTuple):
    """A split predicate: ``feature > cut`` if ``above`` is true, otherwise ``feature <= cut``."""

    feature: str
    above: bool
    cut: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.cut:.4g}"

    def holds(self, features):
        """Evaluate the predicate on a struct column or a mapping from names to NumPy arrays."""
        value = features[self.feature]
        return value > self.cut if self.above else value <= self.cut


Rule = tuple[Condition, ...]
Features = dict[str, np.ndarray]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds are an intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        rules = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.2f}", *rules])

    def features(self) -> list[str]:
        """Return the sorted names of the features used by any rule."""
        return sorted(
            {condition.feature for rule in self.weights for condition in rule}
        )

    def probability(self, features: Column) -> Column:
        """Return the predicted probability of label 1 for a struct column of features."""
        terms = [
            F.when(
                all_of(condition.holds(features) for condition in rule), weight
            ).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        logit = F.aggregate(
            F.array(F.lit(self.intercept), *terms), F.lit(0.0), lambda acc, x: acc + x
        )
        return 1 / (1 + F.exp(-logit))


def fit_rule_ensemble(
    features: Features,
    labels: np.ndarray,
    trees: int = 40,
    depth: int = 3,
    penalty: float = 1e-3,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 ``labels``. A higher L1 ``penalty`` selects fewer rules.

    If either class is missing, return an intercept-only model that predicts the smoothed base rate.
    """
    prior = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    has_both_classes = 0 < labels.sum() < len(labels)
    candidates = (
        _generate_candidate_rules(features, labels, prior, trees, depth)
        if has_both_classes
        else ()
    )
    rules = sorted(set(candidates))
    if not rules:
        return RuleEnsemble(prior, {})
    rule_matrix = np.column_stack([_evaluate_rule(rule, features) for rule in rules])
    intercept, weights = lasso_logistic(rule_matrix, labels, penalty)
    return RuleEnsemble(
        intercept, {rule: float(w) for rule, w in zip(rules, weights) if w}
    )


def _evaluate_rule(rule: Rule, features: Features) -> np.ndarray:
    return np.logical_and.reduce([condition.holds(features) for condition in rule])


def _generate_candidate_rules(
    features: Features, labels: np.ndarray, prior: float, trees: int, depth: int
) -> Iterator[Rule]:
    """Yield every node path of gradient-boosted trees, each fit on a random half of the features."""
    rng = np.random.default_rng(0)
    binned = [_BinnedFeature(*item) for item in features.items()]
    logits = np.full(len(labels), prior)
    for _ in range(trees):
        probabilities = sigmoid(logits)
        residual = labels - probabilities
        hessian = probabilities * (1 - probabilities)
        feature_subset = rng.choice(binned, math.ceil(len(binned) / 2), replace=False)
        nodes = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            if len(path) < depth and (
                split := _find_best_split(feature_subset, rows, residual, hessian)
            ):
                for condition in (split, split._replace(above=False)):
                    nodes.append(
                        ((*path, condition), rows[condition.holds(features)[rows]])
                    )
                    yield tuple(sorted((*path, condition)))
            else:
                logits[rows] += (
                    _LEARNING_RATE * residual[rows].sum() / (hessian[rows].sum() + 1)
                )


class _BinnedFeature:
    """A feature's split thresholds (midpoints between quantiles) and the bin index of each row."""

    def __init__(self, name: str, values: np.ndarray):
        quantiles = np.unique(np.quantile(values, np.linspace(0, 1, _BINS + 1)))
        self.name = name
        self.cuts = (quantiles[1:] + quantiles[:-1]) / 2
        self.bins = np.searchsorted(self.cuts, values)


def _find_best_split(
    features: Sequence[_BinnedFeature],
    rows: np.ndarray,
    residual: np.ndarray,
    hessian: np.ndarray,
) -> Condition | None:
    """Return the split that most reduces log loss on ``rows``, or None if the gain is too small."""
    best_split, best_gain = None, 1.0
    for feature in features:
        bins, num_bins = feature.bins[rows], len(feature.cuts) + 1
        histograms = [
            np.bincount(bins, weights, num_bins)
            for weights in (residual[rows], hessian[rows], None)
        ]
        left = np.cumsum(histograms, axis=1)
        right = left[:, -1:] - left
        scores = left[0] ** 2 / (left[1] + 1) + right[0] ** 2 / (right[1] + 1)
        gains = np.where(
            np.minimum(left[2], right[2]) >= _MIN_LEAF_ROWS, scores - scores[-1], 0
        )
        if gains.max() > best_gain:
            best_split = Condition(
                feature.name, True, float(feature.cuts[gains.argmax()])
            )
            best_gain = gains.max()
    return best_split
