"""L-BFGS optimisation of a weight vector, for a loss summed over all rows by a Spark job.

The history size, line search and tolerance match Spark ML, so both take the same steps up to
rounding error.
"""

import math
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 10
_TOLERANCE = 1e-6
_PATIENCE = 20
_MAX_TRIALS = 20
_DECREASE, _CURVATURE = 1e-4, 0.9


class _LineSearchTrial(NamedTuple):
    step: float
    loss: float
    slope: float
    gradient: np.ndarray


def minimise(
    objective: Objective, weights: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Run L-BFGS for up to ``max_iterations`` steps and return the final weights.

    ``objective`` returns the loss and its gradient for a weight vector.
    """
    loss, gradient = objective(weights)
    history = deque(maxlen=_HISTORY_SIZE)
    losses = deque([math.inf], maxlen=_PATIENCE)
    for iteration in range(max_iterations):
        gradient_norm = np.linalg.norm(gradient)
        if (
            gradient_norm <= max(_TOLERANCE * loss, 1e-8)
            or losses[0] - loss <= _TOLERANCE
        ):
            break
        direction = _compute_search_direction(gradient, history)
        start = _LineSearchTrial(0.0, loss, gradient @ direction, gradient)
        initial_step = 1 if iteration else 1 / gradient_norm
        trial = _line_search(objective, weights, direction, start, initial_step)
        if trial is not None:
            history.append((trial.step * direction, trial.gradient - gradient))
            weights = weights + trial.step * direction
            loss = trial.loss
            gradient = trial.gradient
            losses.append(loss)
        elif history:
            history.clear()
        else:
            break
    return weights


def _compute_search_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the descent direction using the L-BFGS two-loop recursion.

    ``history`` holds recent pairs of weight updates ``s`` and gradient differences ``y``.
    """
    direction, alphas = -gradient, []
    for s, y in reversed(history):
        alphas.append(s @ direction / (s @ y))
        direction -= alphas[-1] * y
    if history:
        s, y = history[-1]
        direction *= s @ y / (y @ y)
    for (s, y), alpha in zip(history, reversed(alphas)):
        direction += (alpha - y @ direction / (s @ y)) * s
    return direction


def _line_search(
    objective: Objective,
    weights: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchTrial,
    step: float,
) -> _LineSearchTrial | None:
    """Return a trial that satisfies the strong Wolfe conditions, or None if the search fails."""
    low, high = start, None
    for _ in range(_MAX_TRIALS if start.slope < 0 else 0):
        loss, gradient = objective(weights + step * direction)
        trial = _LineSearchTrial(step, loss, gradient @ direction, gradient)
        if not loss < min(low.loss, start.loss + _DECREASE * step * start.slope):
            high = trial
        elif abs(trial.slope) <= -_CURVATURE * start.slope:
            return trial
        else:
            overshot = trial.slope * (high.step - low.step if high else 1) >= 0
            low, high = trial, low if overshot else high
        step = _interpolate_cubic(low, high) if high else 1.5 * step
    return None


def _interpolate_cubic(*endpoints: _LineSearchTrial) -> float:
    """Return the minimiser of the cubic through two trials, clipped to the bracket's middle 80%."""
    left, right = sorted(endpoints, key=lambda trial: trial.step)
    width = np.float64(right.step - left.step)
    with np.errstate(all="ignore"):
        d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
        d2 = np.sqrt(d1**2 - left.slope * right.slope)
        fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.step - width * np.clip(np.nan_to_num(fraction, nan=0.5), 0.1, 0.9)
