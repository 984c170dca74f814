"""Penalised least squares solvers that operate on sufficient statistics.

Input sizes depend on the number of features, not the number of rows: ``gram`` is X^T X and
``xty`` is X^T y, both computed from centred columns.
"""

import numpy as np

# Shape and rate of the Gamma priors on the noise and weight precisions in Bayesian ridge.
GAMMA_PRIOR = 1e-6
MAX_EVIDENCE_ITERATIONS = 300
# Small ridge term, relative to the diagonal, that keeps exactly collinear features solvable without an L2 penalty.
JITTER = 1e-12


def ridge(gram: np.ndarray, xty: np.ndarray, penalty: float) -> np.ndarray:
    """Minimise ||y - Xw||^2 + penalty * ||w||^2."""
    return np.linalg.solve(gram + penalty * np.eye(len(xty)), xty)


def elastic_net(gram: np.ndarray, xty: np.ndarray, l1: float, l2: float) -> np.ndarray:
    """Minimise ||y - Xw||^2 / 2 + l1 * ||w||_1 + l2 * ||w||^2 / 2 using an active-set method.

    Unlike coordinate descent, it reaches the exact minimum in a few steps even when features are collinear.
    """
    hessian = gram + np.diag(l2 + JITTER * np.diag(gram))
    weights = np.zeros(len(xty))
    signs = np.zeros(len(xty))
    tolerance = 1e-10 * np.abs(xty).max(initial=0)
    for _ in range(100 * len(xty)):
        neg_gradient = np.where(signs == 0, xty - hessian @ weights, 0)
        entering_idx = np.argmax(np.abs(neg_gradient))
        if abs(neg_gradient[entering_idx]) <= l1 + tolerance:
            break
        signs[entering_idx] = np.sign(neg_gradient[entering_idx])
        while True:
            active = np.flatnonzero(signs)
            candidate = np.zeros(len(xty))
            candidate[active] = np.linalg.solve(
                hessian[np.ix_(active, active)], (xty - l1 * signs)[active]
            )
            sign_changes = np.flatnonzero(candidate * signs < 0)
            if not sign_changes.size:
                weights = candidate
                break
            step_sizes = weights[sign_changes] / (
                weights[sign_changes] - candidate[sign_changes]
            )
            weights += step_sizes.min() * (candidate - weights)
            leaving_idx = sign_changes[step_sizes.argmin()]
            weights[leaving_idx] = signs[leaving_idx] = 0
    return weights


def bayesian_ridge(
    gram: np.ndarray, xty: np.ndarray, ss_total: float, n: int
) -> np.ndarray:
    """Fit Bayesian ridge, maximising the evidence over noise and weight precisions by MacKay's fixed-point updates."""
    if ss_total <= 0 or not len(xty):
        return np.zeros(len(xty))
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    eigenvalues = eigenvalues.clip(min=0)
    projected_xty = eigenvectors.T @ xty
    penalty = ss_total / n
    for _ in range(MAX_EVIDENCE_ITERATIONS):
        weights = projected_xty / (eigenvalues + penalty)
        effective_dof = np.sum(eigenvalues / (eigenvalues + penalty))
        ss_residual = max(
            ss_total - weights @ (2 * projected_xty - eigenvalues * weights), 0
        )
        weight_precision = (effective_dof + 2 * GAMMA_PRIOR) / (
            weights @ weights + 2 * GAMMA_PRIOR
        )
        noise_precision = (n - effective_dof + 2 * GAMMA_PRIOR) / (
            ss_residual + 2 * GAMMA_PRIOR
        )
        previous_penalty = penalty
        penalty = weight_precision / noise_precision
        if abs(penalty - previous_penalty) <= 1e-12 * previous_penalty:
            break
    return eigenvectors @ (projected_xty / (eigenvalues + penalty))
