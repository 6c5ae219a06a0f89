"""Sparse rule ensembles, based on RuleFit (Friedman and Popescu, 2008).

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of
conditions. Lasso (L1) logistic regression then fits the rule weights, shrinking most to zero.
The remaining rules are compiled into a single Spark expression.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_LEARNING_RATE = 0.15
_NEWTON_STEPS = 20
_MAX_DESCENT_SWEEPS = 30
_TOLERANCE = 1e-3


class Condition(NamedTuple):
    """The predicate `feature > threshold` if `above`, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on features indexed by name: NumPy arrays or a Spark struct."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]
Features = dict[str, np.ndarray]


def _evaluate_rule(rule: Rule, features):
    return reduce(and_, (condition.holds(features) for condition in rule))


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum terms as a balanced tree; a chain of hundreds of terms is too deep for the planner."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds are `intercept` plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the predicted probability as a Spark expression over a struct of features."""
        terms = [
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _prior_log_odds(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 0.25) / (len(labels) - labels.sum() + 0.25)))


def _find_best_split(
    features: Features, residuals: np.ndarray, rows: np.ndarray
) -> Condition | None:
    """Find the split that minimises squared error, using midpoints between values as thresholds."""
    best_split, best_gain = None, 1e-9
    n_left = np.arange(1, len(rows))
    for name, column in features.items():
        order = rows[np.argsort(column[rows], kind="stable")]
        values = column[order]
        sums = np.cumsum(residuals[order] - residuals[order].mean())[:-1]
        gains = (
            sums**2 * len(rows) / (n_left * n_left[::-1]) * (values[1:] > values[:-1])
        )
        i = gains.argmax()
        if gains[i] > best_gain:
            best_split = Condition(name, True, float(values[i : i + 2].mean()))
            best_gain = gains[i]
    return best_split


def _grow_tree_rules(
    features: Features, residuals: np.ndarray, rows: np.ndarray, depth: int
) -> Iterator[Rule]:
    """Grow a regression tree on `rows` and yield each root-to-leaf path as a rule."""
    split = (
        _find_best_split(features, residuals, rows) if depth and len(rows) > 1 else None
    )
    if split is None:
        yield ()
        return
    for branch in (split, split._replace(above=False)):
        for subpath in _grow_tree_rules(
            features, residuals, rows[branch.holds(features)[rows]], depth - 1
        ):
            yield (branch, *subpath)


def _generate_candidate_rules(
    features: Features, labels: np.ndarray, n_trees: int, max_depth: int, seed: int
) -> list[Rule]:
    """Extract rules from boosted trees, each fitted on a row subsample and half of the features."""
    rng, rules = np.random.default_rng(seed), {}
    margin = np.full(len(labels), _prior_log_odds(labels))
    for _ in range(n_trees):
        predicted = _sigmoid(margin)
        residuals = labels - predicted
        hessian = predicted * (1 - predicted)
        rows = rng.permutation(len(labels))[: max(200, len(labels) // 4)]
        names = rng.permutation(list(features))[: (len(features) + 1) // 2].tolist()
        for path in filter(
            None,
            _grow_tree_rules(
                {n: features[n] for n in names}, residuals, rows, max_depth
            ),
        ):
            for length in range(1, len(path) + 1):
                covered = _evaluate_rule(path[:length], features)
                # Deduplicate rules: those covering the same rows or their complement are redundant.
                rules.setdefault(
                    np.packbits(covered ^ covered[0]).tobytes(), path[:length]
                )
            step = residuals[covered].sum() / (hessian[covered].sum() + 1)
            margin[covered] += _LEARNING_RATE * step
    return list(rules.values())


def _fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit weights using proximal Newton with coordinate descent. Column 0 is the intercept."""

    def compute_margin(weights: np.ndarray) -> np.ndarray:
        return (design @ weights.astype(design.dtype)).astype(float)

    def loss(weights: np.ndarray) -> float:
        margin = compute_margin(weights)
        return np.mean(np.logaddexp(0, margin) - labels * margin) + penalties @ np.abs(
            weights
        )

    weights = np.zeros(design.shape[1])
    weights[0] = _prior_log_odds(labels)
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(compute_margin(weights))
        gradient = (predicted - labels).astype(design.dtype) @ design / len(labels)
        active = np.flatnonzero((weights != 0) | (np.abs(gradient) >= penalties))
        scaled = design[:, active]
        scaled *= np.sqrt(predicted * (1 - predicted) + 1e-6)[:, None]
        hessian = (scaled.T @ scaled).astype(float) / len(labels)
        step = np.zeros(len(weights))
        step[active] = _coordinate_descent(
            hessian, gradient[active], weights[active], penalties[active]
        )
        while np.abs(step).max() > _TOLERANCE and loss(weights + step) > loss(weights):
            step /= 2
        if np.abs(step).max() <= _TOLERANCE:
            break
        weights += step
    return weights


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Return the step from `initial_weights` towards the minimum of an L1-penalised quadratic."""
    weights = initial_weights.copy()
    gradient = gradient.astype(float)
    for _ in range(_MAX_DESCENT_SWEEPS):
        for j in np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties)):
            rho = weights[j] * hessian[j, j] - gradient[j]
            new_weight = np.sign(rho) * max(abs(rho) - penalties[j], 0) / hessian[j, j]
            gradient += (new_weight - weights[j]) * hessian[j]
            weights[j] = new_weight
    return weights - initial_weights


def fit_ensemble(
    features: Features,
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 3e-4,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit an ensemble to labels in [0, 1], penalising longer rules more to favour simple ones.

    If no rule separates the labels, the model predicts their smoothed mean.
    """
    rules = _generate_candidate_rules(features, labels, n_trees, max_depth, seed)
    if not rules:
        return RuleEnsemble(_prior_log_odds(labels), {})
    design = np.ones((len(labels), 1 + len(rules)), np.float32, order="F")
    for column, rule in enumerate(rules, 1):
        design[:, column] = _evaluate_rule(rule, features)
    penalties = penalty * np.sqrt([0, *map(len, rules)])
    intercept, *weights = _fit_lasso_logistic(design, labels, penalties).tolist()
    return RuleEnsemble(intercept, {rule: w for rule, w in zip(rules, weights) if w})
