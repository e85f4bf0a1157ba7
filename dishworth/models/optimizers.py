"""Gradient descent optimizers. Each updates the parameters and both moment estimates in place."""

import math

import numpy as np

BETA_1, BETA_2, EPSILON = 0.9, 0.999, 1e-8
# Update parameters in chunks of this size so they stay in the CPU cache between operations.
CHUNK_SIZE = 1 << 15


def clip_gradient(gradient: np.ndarray, max_norm: float) -> np.ndarray:
    norm = float(np.linalg.norm(gradient))
    return gradient * (max_norm / norm) if norm > max_norm else gradient


def adamw(
    parameters: np.ndarray,
    gradient: np.ndarray,
    momentum: np.ndarray,
    variance: np.ndarray,
    step: float,
    rate: float,
    weight_decay: float,
) -> None:
    """Adam with decoupled weight decay (Loshchilov and Hutter, 2019)."""
    for start in range(0, len(parameters), CHUNK_SIZE):
        chunk = slice(start, start + CHUNK_SIZE)
        update, denom = _update_moments(
            gradient[chunk], momentum[chunk], variance[chunk], step
        )
        update *= rate
        update /= denom
        chunk_params = parameters[chunk]
        chunk_params *= 1 - rate * weight_decay
        chunk_params -= update


def radam(
    parameters: np.ndarray,
    gradient: np.ndarray,
    momentum: np.ndarray,
    variance: np.ndarray,
    step: float,
    rate: float,
    weight_decay: float,
) -> None:
    """Rectified Adam (Liu et al., 2020). Uses plain momentum until the variance is tractable."""
    update, denom = _update_moments(
        gradient + weight_decay * parameters, momentum, variance, step
    )
    rho_inf = 2 / (1 - BETA_2) - 1
    rho_t = rho_inf - 2 * step * BETA_2**step / (1 - BETA_2**step)
    if rho_t > 5:
        rect_squared = (
            (rho_t - 4)
            * (rho_t - 2)
            * rho_inf
            / ((rho_inf - 4) * (rho_inf - 2) * rho_t)
        )
        update = math.sqrt(rect_squared) * update / denom
    parameters -= rate * update


OPTIMIZERS = {"adamw": adamw, "radam": radam}


def _update_moments(
    gradient: np.ndarray, momentum: np.ndarray, variance: np.ndarray, step: float
) -> tuple[np.ndarray, np.ndarray]:
    """Update the moment estimates and return the bias-corrected mean and root mean square."""
    mean = gradient - momentum
    mean *= 1 - BETA_1
    momentum += mean
    squared = gradient * gradient
    squared -= variance
    squared *= 1 - BETA_2
    variance += squared
    np.divide(momentum, 1 - BETA_1**step, out=mean)
    rms = np.sqrt(np.divide(variance, 1 - BETA_2**step, out=squared), out=squared)
    rms += EPSILON
    return mean, rms
