"""Lasso logistic regression on binary features, solved to optimality with an active-set method.

Newton steps update the nonzero weights. A weight that reaches zero leaves the active set, and once
the rest are nearly optimal, the feature with the largest optimality violation enters it. Steps are
damped using the bound from Bach (2010), which guarantees that the loss decreases.
"""

import numpy as np

# The fit has converged when no weight violates its optimality condition by more than this.
TOLERANCE = 1e-8
# Keeps the Hessian nonsingular when features are linearly dependent.
_DAMPING = 1e-12


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


def lasso_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit the intercept and weights that minimize mean log loss plus an L1 ``penalty`` on weights.

    ``features`` has one row of booleans per label. Duplicate rows are aggregated first.
    """
    _, unique_indices, inverse_indices = np.unique(
        np.packbits(features, axis=1), axis=0, return_index=True, return_inverse=True
    )
    design = np.ascontiguousarray(
        np.vstack([np.ones(len(unique_indices)), features[unique_indices].T])
    )
    row_freqs, positive_freqs = (
        np.bincount(inverse_indices, w) / len(labels) for w in (None, labels)
    )
    penalties = np.append(0, np.full(features.shape[1], penalty))
    weights = np.zeros(len(design))
    while True:
        active = (weights != 0) | (penalties == 0)
        probs = sigmoid(weights[active] @ design[active])
        loss_gradient = design @ (row_freqs * probs - positive_freqs)
        signs = np.where(active, np.sign(weights), -np.sign(loss_gradient))
        neg_gradient = -(loss_gradient + penalties * signs)
        violations = np.where(
            active, np.abs(neg_gradient), np.abs(loss_gradient) - penalties
        )
        if violations.max() <= TOLERANCE:
            return float(weights[0]), weights[1:]

        curvature = row_freqs * probs * (1 - probs)
        entering_index = violations.argmax()
        step = None
        if violations[entering_index] > 2 * violations[active].max():
            step = _compute_newton_step(
                design,
                curvature,
                neg_gradient,
                np.append(np.flatnonzero(active), entering_index),
            )
        if step is None or step[entering_index] * signs[entering_index] <= 0:
            step = _compute_newton_step(
                design, curvature, neg_gradient, np.flatnonzero(active)
            )
        weights = _apply_damped_step(
            weights, step, np.abs(step @ design).max(), penalties > 0
        )


def _compute_newton_step(
    design: np.ndarray,
    curvature: np.ndarray,
    neg_gradient: np.ndarray,
    active_indices: np.ndarray,
) -> np.ndarray:
    features = design[active_indices]
    step = np.zeros(len(design))
    hessian = (features * curvature) @ features.T + _DAMPING * np.eye(
        len(active_indices)
    )
    step[active_indices] = np.linalg.solve(hessian, neg_gradient[active_indices])
    return step


def _apply_damped_step(
    weights: np.ndarray,
    step: np.ndarray,
    max_logit_change: float,
    is_penalized: np.ndarray,
) -> np.ndarray:
    """Apply ``step``, damped by its largest logit change, stopping if a penalized weight hits 0."""
    is_shrinking = is_penalized & (weights * step < 0)
    zero_crossings = np.divide(
        -weights, step, out=np.full(len(step), np.inf), where=is_shrinking
    )
    step_size = min(
        np.log1p(max_logit_change) / max_logit_change if max_logit_change else 1,
        zero_crossings.min(),
    )
    return np.where(zero_crossings <= step_size, 0, weights + step_size * step)
