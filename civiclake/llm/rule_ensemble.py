"""Sparse rule ensembles (RuleFit), based on Friedman and Popescu, "Predictive learning via rule ensembles" (2008).

Shallow boosted trees generate candidate rules, one per root-to-node path. Lasso logistic regression selects
a sparse subset, which is compiled to a single Spark column expression.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM_TREES = 30
_MAX_DEPTH = 3
_SHRINKAGE = 0.3
_MIN_LEAF_ROWS = 2


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.threshold if self.above else values <= self.threshold


Rule = tuple[Condition, ...]


class RuleEnsemble(NamedTuple):
    """A classifier whose log-odds are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def fit(
        cls, features: dict[str, np.ndarray], labels: np.ndarray, penalty: float = 0.05
    ) -> RuleEnsemble:
        """Fit to labels in [0, 1]. The L1 strength is `penalty * sqrt(len(labels))`, so it scales with the noise."""
        prior = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
        rules_by_mask: dict[bytes, Rule] = {}
        for rule in sorted(
            set(_boosted_paths(features, labels, prior)),
            key=lambda rule: (len(rule), rule),
        ):
            mask = reduce(
                and_,
                (condition.holds(features[condition.feature]) for condition in rule),
            )
            rules_by_mask.setdefault(mask.tobytes(), rule)
        if not rules_by_mask:
            return cls(prior, {})
        design_matrix = np.stack(
            [np.frombuffer(mask, bool) for mask in rules_by_mask], axis=1
        )
        intercept, weights = lasso_logistic(
            design_matrix, labels, penalty * np.sqrt(len(labels)), prior
        )
        return cls(
            intercept,
            {
                rule: weight
                for rule, weight in zip(rules_by_mask.values(), weights.tolist())
                if weight
            },
        )

    def probability(self) -> Column:
        """Return the predicted probability as an expression over columns named after the features."""
        terms = [
            F.when(
                reduce(
                    and_,
                    (condition.holds(F.col(condition.feature)) for condition in rule),
                ),
                weight,
            ).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))


def lasso_logistic(
    design_matrix: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    initial_intercept: float,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize total log loss plus `penalty` times the weights' L1 norm.

    Each Newton step solves its quadratic approximation by coordinate descent on the Gram matrix.
    """
    predictors = np.ones((len(labels), design_matrix.shape[1] + 1), np.float32)
    means = design_matrix.mean(axis=0, dtype=np.float32)
    np.subtract(design_matrix, means, out=predictors[:, 1:])
    penalties = np.append(0, np.full(design_matrix.shape[1], penalty))

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        return (predictors @ weights.astype(np.float32)).astype(np.float64)

    def compute_loss(weights: np.ndarray) -> float:
        margins = compute_margins(weights)
        return (np.logaddexp(0, margins) - labels * margins).sum() + penalties @ np.abs(
            weights
        )

    weights = np.append(initial_intercept, np.zeros(design_matrix.shape[1]))
    for _ in range(25):
        predicted = _sigmoid(compute_margins(weights))
        scaled = (
            predictors
            * np.sqrt(predicted * (1 - predicted) + 1e-6).astype(np.float32)[:, None]
        )
        gradient = (predicted - labels).astype(np.float32) @ predictors
        newton_weights = _coordinate_descent(
            (scaled.T @ scaled).astype(np.float64), gradient, weights, penalties
        )
        prev_loss = compute_loss(weights)
        weights = min(
            (
                weights + (newton_weights - weights) / 2**halvings
                for halvings in range(6)
            ),
            key=compute_loss,
        )
        if prev_loss - compute_loss(weights) < 1e-5 * prev_loss:
            break
    return float(weights[0] - means @ weights[1:]), weights[1:]


def _coordinate_descent(
    gram: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    weights = initial_weights.copy()
    gradient = gradient.astype(np.float64)
    for _ in range(100):
        prev_weights = weights.copy()
        for j in np.flatnonzero(
            (weights != 0) | (np.abs(gradient) > penalties)
        ).tolist():
            rho = weights[j] * gram[j, j] - gradient[j]
            new_weight = (
                max(rho - penalties[j], 0) + min(rho + penalties[j], 0)
            ) / gram[j, j]
            gradient += (new_weight - weights[j]) * gram[j]
            weights[j] = new_weight
        if np.abs(weights - prev_weights).max() < 1e-4:
            break
    return weights


def _boosted_paths(
    features: dict[str, np.ndarray], labels: np.ndarray, prior: float
) -> Iterator[Rule]:
    """Yield every root-to-node path of the boosted trees. Each tree samples half of the features for diversity."""
    margins = np.full(len(labels), prior)
    rng = np.random.RandomState(0)
    sort_orders = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    for _ in range(_NUM_TREES):
        predicted = _sigmoid(margins)
        residuals, hessians = labels - predicted, predicted * (1 - predicted)
        sampled_features = rng.permutation(list(features))[
            : len(features) // 2 + 1
        ].tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while nodes:
            path, node_mask = nodes.pop()
            sorted_rows = {
                name: sort_orders[name][node_mask[sort_orders[name]]]
                for name in sampled_features
                if len(path) < _MAX_DEPTH
            }
            splits = [
                (
                    *_best_split(features[name][rows], residuals[rows], hessians[rows]),
                    name,
                )
                for name, rows in sorted_rows.items()
            ]
            gain, threshold, name = max(splits, default=(0.0, 0.0, ""))
            if gain <= 0:
                margins[node_mask] += (
                    _SHRINKAGE
                    * residuals[node_mask].sum()
                    / (hessians[node_mask].sum() + 1)
                )
                continue
            for condition in (
                Condition(name, False, threshold),
                Condition(name, True, threshold),
            ):
                nodes.append(
                    ((*path, condition), node_mask & condition.holds(features[name]))
                )
                yield tuple(sorted(nodes[-1][0]))


def _best_split(
    values: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, float]:
    """Return the gain and threshold of the best split. `values` must be sorted."""
    splits = np.flatnonzero(values[1:] > values[:-1])
    splits = splits[
        (splits + 1 >= _MIN_LEAF_ROWS) & (len(values) - splits > _MIN_LEAF_ROWS)
    ]
    if not len(splits):
        return 0.0, 0.0
    residual_sums = np.cumsum(residuals)
    hessian_sums = np.cumsum(hessians)
    gains = residual_sums[splits] ** 2 / (hessian_sums[splits] + 1) + (
        residual_sums[-1] - residual_sums[splits]
    ) ** 2 / (hessian_sums[-1] - hessian_sums[splits] + 1)
    best = splits[gains.argmax()]
    return (
        float(gains.max() - residual_sums[-1] ** 2 / (hessian_sums[-1] + 1)),
        float(values[best] + values[best + 1]) / 2,
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum the terms pairwise to keep the expression tree shallow."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
