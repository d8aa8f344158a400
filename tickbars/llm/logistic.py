"""Sparse logistic regression on a bounded sample, fitted by coordinate descent on a growing working set."""

from collections.abc import Hashable, Mapping

import numpy as np

GROWTH_STEPS = 8
FEATURES_PER_STEP = 48
SWEEPS = 12
# Relaxed lasso: the full penalty only selects features. Their weights are then refitted with this fraction of it.
RELAXATION = 0.1

# Maps each feature to a sparse column of (row indices, values).
Features = Mapping[Hashable, tuple[np.ndarray, np.ndarray | float]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: Features, labels: np.ndarray, penalty: float
) -> tuple[float, dict, np.ndarray]:
    """Return the fitted intercept, non-zero weights and per-row probabilities. NaN-labelled rows are only scored.

    The L1 penalty is ``penalty`` times the square root of the label count, matching how spurious correlations grow.
    """
    is_labelled = ~np.isnan(labels)
    labels, penalty = np.nan_to_num(labels), penalty * np.sqrt(is_labelled.sum())
    intercept = np.log((labels.sum() + 0.5) / (is_labelled.sum() - labels.sum() + 0.5))
    logits, weights = np.full(len(labels), intercept), {}

    def newton_step(
        rows: np.ndarray | slice,
        values: np.ndarray | float,
        weight: float,
        shrinkage: float,
    ) -> float:
        probability = sigmoid(logits[rows])
        masked_values = values * is_labelled[rows]
        hessian = (
            np.sum(masked_values * values * probability * (1 - probability)) + 0.05
        )
        raw_weight = (
            weight + np.sum(masked_values * (labels[rows] - probability)) / hessian
        )
        updated = np.clip(
            np.sign(raw_weight) * max(abs(raw_weight) - shrinkage / hessian, 0),
            weight - 1,
            weight + 1,
        )
        logits[rows] += (updated - weight) * values
        return updated

    def run_coordinate_descent(shrinkage: float) -> None:
        nonlocal intercept, weights
        for _ in range(SWEEPS):
            new_weights = {
                name: newton_step(*features[name], weight, shrinkage)
                for name, weight in weights.items()
            }
            weights = {name: weight for name, weight in new_weights.items() if weight}
            intercept = newton_step(slice(None), 1.0, intercept, 0)

    for _ in range(GROWTH_STEPS):
        residuals = is_labelled * (labels - sigmoid(logits))
        abs_grad = {
            name: abs(np.sum(residuals[rows] * values))
            for name, (rows, values) in features.items()
        }
        candidates = sorted(
            (
                name
                for name in abs_grad
                if abs_grad[name] > penalty and name not in weights
            ),
            key=abs_grad.get,
        )
        if not candidates:
            break
        weights |= dict.fromkeys(candidates[::-1][:FEATURES_PER_STEP], 0.0)
        run_coordinate_descent(penalty)
    run_coordinate_descent(penalty * RELAXATION)
    return intercept, weights, sigmoid(logits)
