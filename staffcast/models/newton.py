"""Newton's method for fitting many L2-regularised logistic models in shared passes over the data."""

from __future__ import annotations

import itertools
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np

MAX_PASSES = 200

Derivatives = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
"""(model indices, coefficients) -> gradient and Hessian of each model's summed log loss."""

_MAX_SAFE_STEP = 1.5
"""A Newton step that changes all log-odds by at most this much always decreases the loss.

See Bach, "Self-concordant analysis for logistic regression" (2010).
"""


class ConvergenceError(ArithmeticError):
    """Raised when a model fails to converge within `MAX_PASSES` passes."""


def newton_steps(
    derivatives: Derivatives,
    initial_coefs: np.ndarray,
    l2_penalty: np.ndarray,
    feature_bounds: np.ndarray,
    tolerance: float,
) -> Iterator[np.ndarray]:
    """Yield all models' coefficients after each pass, until every model has converged.

    The arrays have shape (n_models, n_coefficients). `l2_penalty` multiplies half the squared
    coefficient, and `feature_bounds` bounds each feature's absolute value. A model has converged,
    and is skipped in later passes, once a step changes all log-odds by at most `tolerance`.
    """
    coefs = initial_coefs.astype(float)
    step = np.zeros(initial_coefs.shape)
    active = np.arange(len(initial_coefs))
    diagonal = np.arange(initial_coefs.shape[1])

    def log_odds_bound(model_indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.vecdot(np.abs(weights[model_indices]), feature_bounds[model_indices])

    for _ in range(MAX_PASSES):
        if not len(active):
            break
        trial_coefs = coefs[active] + step[active]
        gradient, hessian = derivatives(active, trial_coefs)
        gradient = gradient + l2_penalty[active] * trial_coefs
        # Diagonal jitter keeps a singular system solvable without changing the optimum.
        hessian[:, diagonal, diagonal] *= 1 + 1e-12
        hessian[:, diagonal, diagonal] += l2_penalty[active] + 1e-100

        # By convexity, the loss decreased if its slope is still negative at the end of the step.
        overshot = (np.vecdot(gradient, step[active]) > 0) & (
            log_odds_bound(active, step) > _MAX_SAFE_STEP
        )
        step[active[overshot]] /= 2

        accepted = active[~overshot]
        coefs[accepted] = trial_coefs[~overshot]
        step[accepted] = -np.linalg.solve(
            hessian[~overshot], gradient[~overshot, :, None]
        )[..., 0]
        max_step = 64 + 4 * log_odds_bound(accepted, coefs)
        step[accepted] /= np.maximum(1, log_odds_bound(accepted, step) / max_step)[
            :, None
        ]

        active = active[log_odds_bound(active, step) > tolerance]
        yield coefs + step
    if len(active):
        raise ConvergenceError(
            f"{len(active)} logistic models still moved after {MAX_PASSES} passes"
        )


def minimise(
    derivatives: Derivatives,
    initial_coefs: np.ndarray,
    l2_penalty: np.ndarray,
    feature_bounds: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Run `newton_steps` to convergence and return the final coefficients."""
    steps = newton_steps(
        derivatives, initial_coefs, l2_penalty, feature_bounds, tolerance
    )
    return deque(itertools.chain([initial_coefs], steps), maxlen=1).pop()


def class_probabilities(log_odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the probabilities of class 0 and class 1 without losing precision near zero."""
    odds = np.exp(np.minimum(log_odds, 700))
    p_negative = 1 / (1 + odds)
    return p_negative, odds * p_negative
