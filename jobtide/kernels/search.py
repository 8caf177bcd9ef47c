"""Batched Newton's method for small bound-constrained optimisation problems.

Each problem iterates and converges independently, so its solution does not depend on the other series in
the batch.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

CostFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]

MIN_IMPROVEMENT = 1e-4
DERIVATIVE_STEP = 1e-3
MAX_STEP_LENGTH = 0.5
STEP_SIZES = np.array([1.0, 0.3, 0.05])
PERTURBATION = 0.01
POINTS_PER_CALL = 2048


@dataclass(frozen=True)
class SearchLimits:
    """Optimiser limits: up to `restarts` runs of `steps` Newton steps, with coefficients in `[-bound, bound]`.

    If several coefficients are closer to 1 than the default bound, the likelihood is no longer accurate to three
    decimal places in double precision.
    """

    bound: float = 0.995
    steps: int = 40
    restarts: int = 40

    def __post_init__(self):
        if not 0 < self.bound < 1:
            raise ValueError(f"The bound must lie between 0 and 1, not {self.bound}")


def select_best_candidates(
    cost_fn: CostFunction, problem_ids: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each problem's lowest-cost point in `candidates[problem, candidate]`, along with its cost."""
    costs = _evaluate_candidates(cost_fn, problem_ids, candidates)
    return candidates[np.arange(len(problem_ids)), costs.argmin(axis=1)], costs.min(
        axis=1
    )


def minimise(
    cost_fn: CostFunction,
    initial_points: np.ndarray,
    lower: float,
    upper: float,
    limits: SearchLimits,
) -> tuple[np.ndarray, np.ndarray]:
    """Find a local minimum in `[lower, upper]`, starting from the best of `initial_points[problem, candidate]`.

    `cost_fn(problem_ids, points)` returns one value per row. A problem has converged when neither a Newton step
    nor a single-coordinate perturbation improves it. Return the final points and a mask of the problems that
    converged within `limits`.
    """
    active_ids = np.arange(len(initial_points))
    points, costs = select_best_candidates(cost_fn, active_ids, initial_points)
    perturbations = PERTURBATION * np.vstack(
        [np.eye(points.shape[1]), -np.eye(points.shape[1])]
    )

    def accept_improvements(
        problem_ids: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        best_points, best_costs = select_best_candidates(
            cost_fn, problem_ids, candidates.clip(lower, upper)
        )
        improvement = costs[problem_ids] - best_costs
        improved = improvement > 0
        points[problem_ids[improved]], costs[problem_ids[improved]] = (
            best_points[improved],
            best_costs[improved],
        )
        return problem_ids[improvement > MIN_IMPROVEMENT]

    for _ in range(limits.restarts):
        improving_ids = active_ids
        for _ in range(limits.steps):
            improving_ids = accept_improvements(
                improving_ids,
                _newton_candidates(
                    cost_fn,
                    improving_ids,
                    points[improving_ids],
                    costs[improving_ids],
                    lower,
                    upper,
                ),
            )
            if not len(improving_ids):
                break
        active_ids = accept_improvements(
            active_ids, points[active_ids, None] + perturbations
        )
        if not len(active_ids):
            break
    return points, ~np.isin(np.arange(len(points)), active_ids)


def _evaluate_candidates(
    cost_fn: CostFunction, problem_ids: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    repeated_ids = np.repeat(problem_ids, candidates.shape[1])
    points = candidates.reshape(len(repeated_ids), -1)
    batches = [
        slice(start, start + POINTS_PER_CALL)
        for start in range(0, len(repeated_ids), POINTS_PER_CALL)
    ]
    costs = np.concatenate(
        [cost_fn(repeated_ids[batch], points[batch]) for batch in batches]
    )
    return np.where(np.isnan(costs), np.inf, costs).reshape(len(problem_ids), -1)


def _newton_candidates(
    cost_fn: CostFunction,
    problem_ids: np.ndarray,
    points: np.ndarray,
    costs: np.ndarray,
    lower: float,
    upper: float,
) -> np.ndarray:
    """Return line-search candidates along the Newton direction.

    The bounds are enforced by a sine reparameterisation, which turns a minimum on a bound into a smooth one.
    Along directions of negative curvature, the largest allowed descent step is taken.
    """
    midpoint = (lower + upper) / 2
    radius = (upper - lower) / 2
    angles = np.arcsin(((points - midpoint) / radius).clip(-1, 1))[:, None]
    n_params = points.shape[1]
    identity = np.eye(n_params)
    pairs = list(combinations(range(n_params), 2))
    stencil = DERIVATIVE_STEP * np.array(
        [*identity, *-identity, *(identity[i] + identity[j] for i, j in pairs)]
    )
    cost_diffs = (
        _evaluate_candidates(
            cost_fn, problem_ids, midpoint + radius * np.sin(angles + stencil)
        )
        - costs[:, None]
    )
    forward_diffs, backward_diffs, cross_diffs = np.split(
        np.where(np.isfinite(cost_diffs), cost_diffs, 0),
        [n_params, 2 * n_params],
        axis=1,
    )

    gradient = (forward_diffs - backward_diffs) / (2 * DERIVATIVE_STEP)
    hessian = (forward_diffs + backward_diffs)[:, None] * identity
    for (i, j), cross_diff in zip(pairs, cross_diffs.T):
        hessian[:, i, j] = hessian[:, j, i] = (
            cross_diff - forward_diffs[:, i] - forward_diffs[:, j]
        )
    eigenvalues, eigenvectors = np.linalg.eigh(hessian / DERIVATIVE_STEP**2)

    eigenbasis_gradient = sum(
        eigenvectors[:, i] * gradient[:, i, None] for i in range(n_params)
    )
    eigenbasis_step = (-eigenbasis_gradient / np.maximum(eigenvalues, 1e-9)).clip(
        -MAX_STEP_LENGTH, MAX_STEP_LENGTH
    )
    direction = sum(
        eigenvectors[:, :, i] * eigenbasis_step[:, i, None] for i in range(n_params)
    )
    return midpoint + radius * np.sin(angles + STEP_SIZES[:, None] * direction[:, None])
