"""Fit a sparse rule ensemble to a bounded sample, following RuleFit (Friedman and Popescu, 2008)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LEARNING_RATE = 0.2
ROW_SAMPLE_FRACTION = 0.7
FEATURE_SAMPLE_FRACTION = 0.6
MIN_LEAF_ROWS = 2
MIN_GAIN = 0.01
NEWTON_STEPS = 30
MAX_SWEEPS = 30
TOLERANCE = 1e-4


class Condition(NamedTuple):
    """A split condition on a tree path: ``feature > threshold`` if ``above``, otherwise its negation."""

    feature: int
    above: bool
    threshold: float


Conjunction = tuple[Condition, ...]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def evaluate_rule(rule: Conjunction, features: np.ndarray) -> np.ndarray:
    mask = np.ones(len(features), bool)
    for condition in rule:
        mask &= (
            features[:, condition.feature] > condition.threshold
        ) == condition.above
    return mask


def _find_best_split(
    features: np.ndarray, residuals: np.ndarray, feature_ids: np.ndarray
) -> tuple[int, float] | None:
    """Return the feature and threshold that most reduce the squared residuals, or None if no split qualifies."""
    n_rows = len(residuals)
    if n_rows < 2 * MIN_LEAF_ROWS:
        return None
    order = np.argsort(features[:, feature_ids], axis=0)
    values = np.take_along_axis(features[:, feature_ids], order, axis=0)
    n_left = np.arange(1, n_rows)[:, None]
    sum_left = np.cumsum((residuals - residuals.mean())[order], axis=0)[:-1]
    is_valid_split = (values[:-1] < values[1:]) & (
        np.minimum(n_left, n_rows - n_left) >= MIN_LEAF_ROWS
    )
    gains = is_valid_split * sum_left**2 * n_rows / (n_left * (n_rows - n_left))
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    if gains[row, column] < MIN_GAIN:
        return None
    return int(feature_ids[column]), float(values[row : row + 2, column].mean())


def _leaf_paths(
    features: np.ndarray, residuals: np.ndarray, feature_ids: np.ndarray, depth: int
) -> Iterator[Conjunction]:
    """Grow a regression tree and yield the path to each leaf."""
    split = _find_best_split(features, residuals, feature_ids) if depth else None
    if split is None:
        yield ()
        return
    for above in (False, True):
        condition = Condition(split[0], above, split[1])
        mask = evaluate_rule((condition,), features)
        for subpath in _leaf_paths(
            features[mask], residuals[mask], feature_ids, depth - 1
        ):
            yield condition, *subpath


def _simplify_path(path: Conjunction) -> Conjunction:
    """Keep only the last condition per feature and direction, since it is always the tightest bound."""
    return tuple(
        sorted(
            {
                (condition.feature, condition.above): condition for condition in path
            }.values()
        )
    )


def extract_rules(
    features: np.ndarray, labels: np.ndarray, n_trees: int, depth: int, seed: int
) -> list[Conjunction]:
    """Fit gradient-boosted trees and return the distinct paths to all non-root nodes, shortest first."""
    rng = np.random.default_rng(seed)
    n_rows, n_features = features.shape
    margins, rules = np.zeros(n_rows), {}
    for _ in range(n_trees):
        probs = _sigmoid(margins)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        sample_mask = rng.random(n_rows) < ROW_SAMPLE_FRACTION
        feature_ids = rng.permutation(n_features)[
            : max(1, round(FEATURE_SAMPLE_FRACTION * n_features))
        ]
        for path in _leaf_paths(
            features[sample_mask], residuals[sample_mask], feature_ids, depth
        ):
            leaf_mask = evaluate_rule(path, features)
            margins[leaf_mask] += (
                LEARNING_RATE
                * residuals[leaf_mask].sum()
                / (hessians[leaf_mask].sum() + 1)
            )
            rules |= dict.fromkeys(
                _simplify_path(path[:length]) for length in range(1, len(path) + 1)
            )
    return sorted(rules, key=len)


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise a quadratic plus an L1 penalty, one weight at a time."""
    weights = initial_weights.copy()
    gradient = gradient.copy()
    for _ in range(MAX_SWEEPS):
        prev_weights = weights.copy()
        for index in np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties)):
            rho = hessian[index, index] * weights[index] - gradient[index]
            weight = (
                np.copysign(max(abs(rho) - penalties[index], 0), rho)
                / hessian[index, index]
            )
            gradient += (weight - weights[index]) * hessian[index]
            weights[index] = weight
        if np.abs(weights - prev_weights).max() < TOLERANCE:
            break
    return weights


def lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return the weights for a boolean design matrix that minimise total log loss plus per-weight L1 ``penalties``."""
    _, unique_indices, inverse = np.unique(
        np.packbits(design, axis=1), axis=0, return_index=True, return_inverse=True
    )
    design, n_rows, n_positive = (
        design[unique_indices].astype(float),
        np.bincount(inverse),
        np.bincount(inverse, labels),
    )

    def objective(weights: np.ndarray) -> float:
        margins = design @ weights
        return (
            n_rows @ np.logaddexp(0, margins)
            - n_positive @ margins
            + penalties @ np.abs(weights)
        )

    weights = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = _sigmoid(design @ weights)
        loss = objective(weights)
        hessian = (design.T * (n_rows * probs * (1 - probs))) @ design + 1e-9 * np.eye(
            len(weights)
        )
        new_weights = _coordinate_descent(
            hessian, design.T @ (n_rows * probs - n_positive), weights, penalties
        )
        while objective(new_weights) > loss + TOLERANCE:
            new_weights = (new_weights + weights) / 2
        weights = new_weights
        if loss - objective(weights) < TOLERANCE * loss:
            break
    return weights


def fit_rules(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    penalty: float,
    seed: int,
) -> tuple[float, dict[Conjunction, float]]:
    """Fit a rule ensemble and return the intercept and the weight of each rule selected by the lasso."""
    # Deduplicate rules that match the same rows, keeping the shortest. The empty rule is the intercept.
    rules_by_mask: dict[bytes, Conjunction] = {}
    for rule in [(), *extract_rules(features, labels, n_trees, depth, seed)]:
        rules_by_mask.setdefault(
            np.packbits(evaluate_rule(rule, features)).tobytes(), rule
        )
    rules = list(rules_by_mask.values())
    design = np.column_stack([evaluate_rule(rule, features) for rule in rules])
    weights = lasso_logistic(
        design, labels, penalty * np.sqrt([len(rule) for rule in rules])
    )
    return float(weights[0]), {
        rule: float(weight) for rule, weight in zip(rules[1:], weights[1:]) if weight
    }
