"""The bin packing configuration linear program (LP), solved by Gilmore-Gomory column generation.

A configuration specifies how many items of each size go in one bin. The LP relaxation minimises the
fractional number of bins needed to meet the demand for each size. The problem size depends only on
the number of distinct sizes, not on the number of items.
"""

import numpy as np

_TOLERANCE = 1e-7
_MAX_PRICING_ROUNDS = 400


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one configuration per size, as rows of item counts, and the bin count for each.

    Every simplex iteration satisfies the demands exactly, so early stopping is safe.
    """
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / np.diag(basis))
    # Perturb the demands to prevent cycling on degenerate solutions.
    bins = basis_inv @ (demands + 1e-4 * np.random.default_rng(0).random(len(sizes)))
    volume_bound = sizes @ demands / capacity
    for _ in range(_MAX_PRICING_ROUNDS):
        duals = basis_inv.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, duals, capacity)
        # The objective divided by the highest configuration value is also a lower bound (Farley).
        if (
            bins.sum() - max(volume_bound, bins.sum() / (candidates @ duals).max())
            < 0.5
        ):
            break
        for _ in sizes:
            candidate_values = candidates @ duals
            if candidate_values.max() < 1 + _TOLERANCE:
                break
            entering = candidates[candidate_values.argmax()]
            nonzero_idx = np.flatnonzero(entering)
            direction = basis_inv[:, nonzero_idx] @ entering[nonzero_idx]
            eligible_idx = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible_idx[
                np.argmin(bins[eligible_idx] / direction[eligible_idx])
            ]
            row = basis_inv[leaving] / direction[leaving]
            step = bins[leaving] / direction[leaving]
            basis_inv -= np.outer(direction, row)
            bins = np.maximum(bins - direction * step, 0)
            basis_inv[leaving], bins[leaving], basis[leaving] = row, step, entering
            duals -= (candidate_values.max() - 1) * row
    return basis, bins


def _solve_pricing_knapsack(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value configuration containing each size."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        remaining = capacities[:, None] - sizes
        values = np.where(remaining >= 0, best_value[remaining] + duals, 0)
        best_value[capacities] = np.maximum(values.max(axis=1), 0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, values.argmax(axis=1), -1
        )
    candidates = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active_idx := np.flatnonzero(last_item[capacities] >= 0)):
        items = last_item[capacities[active_idx]]
        candidates[active_idx, items] += 1
        capacities[active_idx] -= sizes[items]
    return candidates
