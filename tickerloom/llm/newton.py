"""Newton's method for logistic losses, which needs few passes over data that is costly to read."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

WEIGHT_DECAY = 1e-3
# Stop when the predicted loss reduction falls below TOLERANCE, or after MAX_PASSES passes.
TOLERANCE = 1e-4
MAX_PASSES = 40
BISECTION_STEPS = 16


class QuadraticApproximation(NamedTuple):
    """Second-order Taylor expansion of a loss: value, gradient (`slope`), Hessian (`curvature`)."""

    value: float
    slope: np.ndarray
    curvature: np.ndarray

    def after(self, step: np.ndarray) -> float:
        return self.value + step @ (self.slope + self.curvature @ step / 2)


def weighted_sum(
    *terms: tuple[float, QuadraticApproximation]
) -> QuadraticApproximation:
    return QuadraticApproximation(
        *(sum(weight * loss[i] for weight, loss in terms) for i in range(3))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def logistic_loss(
    rows: np.ndarray, weights: np.ndarray, label: int
) -> QuadraticApproximation:
    """Return the mean logistic loss, gradient and Hessian for rows that all share one label."""
    logits = (rows @ weights.astype(rows.dtype)).astype(float)
    probs = sigmoid(logits)
    scaled_rows = rows * np.sqrt(probs * (1 - probs)).astype(rows.dtype)[:, None]
    return QuadraticApproximation(
        np.logaddexp(0, -logits if label else logits).mean(),
        ((probs - label).astype(rows.dtype) @ rows).astype(float) / len(rows),
        (scaled_rows.T @ scaled_rows).astype(float) / len(rows),
    )


def _minimax_step(losses: Sequence[QuadraticApproximation]) -> np.ndarray:
    """Return the step that minimises the maximum of up to two quadratic approximations.

    Bisects for the convex combination whose Newton step makes the two losses equal.
    """
    low, high = 0.0, 1.0
    for _ in range(BISECTION_STEPS if len(losses) > 1 else 1):
        alpha = (low + high) / 2
        combined = weighted_sum((1 - alpha, losses[0]), (alpha, losses[-1]))
        step = -np.linalg.solve(combined.curvature, combined.slope)
        second_is_larger = losses[-1].after(step) > losses[0].after(step)
        low, high = (alpha, high) if second_is_larger else (low, alpha)
    return step


def minimise(
    loss_fn: Callable[[np.ndarray], Sequence[QuadraticApproximation]], width: int
) -> np.ndarray:
    """Return the weights that minimise a convex loss, or the maximum of two, plus weight decay.

    Each call to `loss_fn` is one pass over the data. A step that does not reduce the loss is halved.
    """
    decay = WEIGHT_DECAY * np.eye(width)
    weights, step, best_loss = np.zeros(width), np.zeros(width), np.inf
    for _ in range(MAX_PASSES):
        candidate = weights + step
        penalty = QuadraticApproximation(
            candidate @ decay @ candidate / 2, decay @ candidate, decay
        )
        losses = [weighted_sum((1, loss), (1, penalty)) for loss in loss_fn(candidate)]
        if (candidate_loss := max(loss.value for loss in losses)) >= best_loss:
            step = step / 2
            continue
        weights, step, best_loss = candidate, _minimax_step(losses), candidate_loss
        if best_loss - max(loss.after(step) for loss in losses) < TOLERANCE:
            break
    return weights
