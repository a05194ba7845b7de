"""Exact Gaussian ARMA likelihood evaluation and maximisation, vectorised over a batch of series.

Filtering a series with zero initial conditions gives its innovations, up to the effect of a small unknown
initial state. That state is integrated out, and the mean and variance have closed-form estimates, so only the
coefficients are optimised numerically. Series arrays have shape (time, series) and are padded at the end.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Coefficients are parameterised as the inverse tanh of partial autocorrelations, which keeps every model
# stationary and invertible (Jones, 1980). The optimiser clips the parameters to this bound.
_PARAMETER_BOUND = 11.0
# Maximum modulus of an inverse root. Prevents the AR and MA roots of a mixed model from cancelling on the unit circle.
_MA_ROOT_LIMIT = 0.9999
_MIXED_AR_ROOT_LIMIT = 0.999
_MAX_ITERATIONS = 60
_FINITE_DIFFERENCE_STEP = 1e-6
# Stop when a step's predicted gain in log likelihood falls below this threshold.
_CONVERGENCE_TOLERANCE = 1e-5


class LikelihoodResult(NamedTuple):
    """The log likelihood, maximum-likelihood mean and variance, and expected innovations for fixed coefficients.

    ``unexplained`` is the ratio of the innovation variance to the variance of the modelled process.
    """

    log_likelihood: np.ndarray
    mean: np.ndarray
    variance: np.ndarray
    unexplained: np.ndarray
    residuals: Callable[[], np.ndarray]


def coefficients(params: np.ndarray, p: int) -> tuple[np.ndarray, np.ndarray]:
    """Convert optimiser parameters to autoregressive and moving-average coefficients."""

    def pacf_to_coefficients(pacf: np.ndarray, root_limit: float) -> np.ndarray:
        coeffs = pacf[:, :0]
        for partial_corr in pacf.T[:, :, None]:
            coeffs = np.hstack([coeffs - partial_corr * coeffs[:, ::-1], partial_corr])
        return coeffs * root_limit ** np.arange(1, coeffs.shape[1] + 1)

    ar, ma = np.hsplit(np.tanh(params), [p])
    return pacf_to_coefficients(
        ar, _MIXED_AR_ROOT_LIMIT if ma.size else 1.0
    ), -pacf_to_coefficients(ma, _MA_ROOT_LIMIT)


def evaluate_likelihood(
    values: np.ndarray, lengths: np.ndarray, ar: np.ndarray, ma: np.ndarray
) -> LikelihoodResult:
    """Evaluate the likelihood of each series using its corresponding row of ``ar`` and ``ma``."""
    (n_steps, n_series), p, q = values.shape, ar.shape[1], ma.shape[1]
    state_dim = max(p, q, 1)
    # Apply the inverse filter to the series, a constant and a unit impulse in one pass.
    signals = np.zeros((state_dim + n_steps, 3, n_series))
    signals[state_dim:, 0], signals[state_dim:, 1], signals[state_dim, 2] = values, 1, 1
    for lag, coeff in enumerate(ar.T, 1):
        signals[state_dim + lag :, 0] -= coeff * values[:-lag]
        signals[state_dim + lag :, 1] -= coeff
    if q:
        reversed_ma = np.ascontiguousarray(ma.T[::-1])
        for t in range(state_dim, state_dim + n_steps):
            signals[t] -= np.einsum("jks,js->ks", signals[t - q : t], reversed_ma)
    by_series = np.ascontiguousarray(signals.T)
    impulse_responses = [
        by_series[:, 2, state_dim - delay : state_dim - delay + n_steps]
        for delay in range(state_dim)
    ]
    columns = np.stack(
        [by_series[:, 0, state_dim:], by_series[:, 1, state_dim:], *impulse_responses],
        axis=1,
    )
    columns *= (np.arange(n_steps) < lengths[:, None])[:, None]
    gram = columns @ columns.mT

    prior_cov = _initial_state_covariance(ar, ma, state_dim)
    posterior_factor = np.eye(state_dim) + prior_cov @ gram[:, 2:, 2:]
    sign, log_determinant = np.linalg.slogdet(posterior_factor)
    posterior_factor[~(sign > 0)] = np.nan
    initial_state = np.linalg.solve(posterior_factor, prior_cov @ gram[:, 2:, :2])
    reduced_gram = gram[:, :2, :2] - gram[:, :2, 2:] @ initial_state
    mean = reduced_gram[:, 0, 1] / reduced_gram[:, 1, 1]
    variance = (reduced_gram[:, 0, 0] - mean * reduced_gram[:, 0, 1]) / lengths
    log_likelihood = -0.5 * (
        lengths * (np.log(2 * np.pi * variance) + 1) + log_determinant
    )

    def compute_residuals() -> np.ndarray:
        centring = np.stack([np.ones(n_series), -mean], axis=1)[:, None]
        return (centring @ (columns[:, :2] - initial_state.mT @ columns[:, 2:]))[:, 0]

    return LikelihoodResult(
        log_likelihood, mean, variance, 1 / (1 + prior_cov[:, 0, 0]), compute_residuals
    )


def _initial_state_covariance(
    ar: np.ndarray, ma: np.ndarray, state_dim: int
) -> np.ndarray:
    """Compute the stationary covariance of the initial state with the doubling algorithm.

    The state is the contribution of the pre-sample history to the next ``state_dim`` values.
    """
    ar, ma = (
        np.hstack([coeffs, np.zeros((len(coeffs), state_dim - coeffs.shape[1]))])
        for coeffs in (ar, ma)
    )
    transition = np.tile(np.eye(state_dim, k=1), (len(ar), 1, 1))
    transition[:, :, 0] = ar
    covariance = (ar + ma)[:, :, None] * (ar + ma)[:, None, :]
    active_idx = np.arange(len(ar))
    for _ in range(60):
        covariance[active_idx] += transition @ covariance[active_idx] @ transition.mT
        transition = transition @ transition
        not_converged = np.abs(transition).max(axis=(1, 2)) > 1e-8
        active_idx = active_idx[not_converged]
        transition = transition[not_converged]
        if not len(active_idx):
            break
    return covariance


def maximize_likelihood(
    values: np.ndarray, lengths: np.ndarray, p: int, initial_params: np.ndarray
) -> np.ndarray:
    """Optimise each series' parameters from ``initial_params`` using BFGS with a backtracking line search.

    Series that have converged are skipped in later iterations.
    """
    n_series, n_params = initial_params.shape
    if not n_params:
        return initial_params
    perturbations = np.vstack(
        [np.zeros(n_params), np.eye(n_params) * _FINITE_DIFFERENCE_STEP]
    )

    def loss_and_gradient(
        series_idx: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        repeated_idx = np.repeat(series_idx, n_params + 1)
        perturbed = (candidates[:, None] + perturbations).reshape(-1, n_params)
        fit = evaluate_likelihood(
            values[: lengths[series_idx].max(), repeated_idx],
            lengths[repeated_idx],
            *coefficients(perturbed, p),
        )
        losses = (-fit.log_likelihood / lengths[repeated_idx]).reshape(-1, n_params + 1)
        return losses[:, 0], (losses[:, 1:] - losses[:, :1]) / _FINITE_DIFFERENCE_STEP

    params = initial_params.copy()
    step_size = np.ones(n_series)
    inverse_hessian = np.tile(np.eye(n_params), (n_series, 1, 1))
    loss, gradient = loss_and_gradient(np.arange(n_series), params)
    for _ in range(_MAX_ITERATIONS):
        direction = -np.matvec(inverse_hessian, gradient)
        direction *= (step_size / np.maximum(1, np.abs(direction).max(axis=1)))[:, None]
        step = np.clip(params + direction, -_PARAMETER_BOUND, _PARAMETER_BOUND) - params
        active_idx = np.flatnonzero(
            -np.vecdot(step, gradient) * lengths > _CONVERGENCE_TOLERANCE
        )
        if not len(active_idx):
            break
        new_loss, new_gradient = loss_and_gradient(
            active_idx, (params + step)[active_idx]
        )
        improved = (new_loss < loss[active_idx]) & np.isfinite(new_gradient).all(axis=1)
        step_size[active_idx] = np.where(improved, 1, step_size[active_idx] / 4)
        accepted_idx = active_idx[improved]
        inverse_hessian[accepted_idx] = _update_inverse_hessian(
            inverse_hessian[accepted_idx],
            step[accepted_idx],
            new_gradient[improved] - gradient[accepted_idx],
        )
        params[accepted_idx] += step[accepted_idx]
        loss[accepted_idx], gradient[accepted_idx] = (
            new_loss[improved],
            new_gradient[improved],
        )
    return params


def _update_inverse_hessian(
    inverse_hessian: np.ndarray, step: np.ndarray, gradient_delta: np.ndarray
) -> np.ndarray:
    """Apply the BFGS update. If the curvature condition fails, double the inverse Hessian to lengthen the next step."""
    curvature = np.vecdot(step, gradient_delta)[:, None, None]
    projection = (
        np.eye(step.shape[1])
        - step[:, :, None] * gradient_delta[:, None, :] / curvature
    )
    updated = (
        projection @ inverse_hessian @ projection.mT
        + step[:, :, None] * step[:, None, :] / curvature
    )
    return np.where(curvature > 1e-14, updated, 2 * inverse_hessian)
