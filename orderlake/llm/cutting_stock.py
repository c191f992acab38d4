"""Cutting-stock solver using column generation (Gilmore and Gomory, 1961).

Its input is a histogram with one entry per piece size, so the work does not grow with the corpus.
"""

import numpy as np

# Stop once within this relative gap plus half a bin of the lower bound, or after the maximum
# number of pricing rounds. Every intermediate solution is feasible.
_OPTIMALITY_GAP = 1e-5
_MAX_PRICING_ROUNDS = 300
_PIVOTS_PER_PRICING = 16
_DAMPING = 0.05
_PIVOT_TOLERANCE = 1e-7

Plan = list[tuple[np.ndarray, int]]


def solve(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> Plan:
    """Return (pattern, count) pairs that meet the demand exactly in a near-minimal number of bins.

    ``sizes`` must be ascending and at most ``capacity``. A pattern gives the number of pieces of
    each size in one bin.
    """
    basis = _solve_lp_relaxation(sizes, demand, capacity)
    patterns = basis.patterns
    lp_counts = basis.uses
    remaining = demand.astype(np.int64)
    counts = np.zeros(len(patterns), np.int64)
    # Round down, then round up by largest fractional part where enough pieces remain.
    for targets in (np.floor(lp_counts), np.ceil(lp_counts)):
        for i in np.argsort(-(lp_counts % 1), kind="stable"):
            added = min(
                int(targets[i]) - counts[i], _max_pattern_uses(patterns[i], remaining)
            )
            counts[i] += added
            remaining -= added * patterns[i]
    plan = [(pattern, int(count)) for pattern, count in zip(patterns, counts) if count]
    while remaining.any():
        pattern = _build_greedy_pattern(sizes, remaining, capacity)
        count = _max_pattern_uses(pattern, remaining)
        plan.append((pattern, count))
        remaining -= count * pattern
    return plan


def drop_underfilled_bins(
    plan: Plan, sizes: np.ndarray, capacity: int, max_waste: float
) -> Plan:
    """Drop the fewest bins needed to limit waste. Their pieces must be concatenated instead.

    Total waste is then less than ``max_waste`` times the total piece size, plus one bin.
    """
    slacks = [capacity - int(pattern @ sizes) for pattern, _ in plan]
    counts = [count for _, count in plan]
    waste = sum(slack * count for slack, count in zip(slacks, counts))
    allowed_waste = int(max_waste * (sum(counts) * capacity - waste))
    excess_waste = (waste - allowed_waste) // capacity * capacity
    for i in np.argsort(slacks, kind="stable")[::-1]:
        if excess_waste <= 0:
            break
        removed = min(counts[i], -(-excess_waste // slacks[i]))
        counts[i] -= removed
        excess_waste -= removed * slacks[i]
    return [(pattern, count) for (pattern, _), count in zip(plan, counts) if count]


class _SimplexBasis:
    """Basis for the revised simplex method, initialized with one bin per piece."""

    def __init__(self, demand: np.ndarray):
        self.patterns = np.eye(len(demand), dtype=np.int64)
        self.uses = demand.copy()
        self.prices = np.ones(len(demand))
        self._inverse = np.eye(len(demand))

    def enter(self, pattern: np.ndarray) -> int:
        """Pivot a pattern into the basis using the minimum ratio test, and return its index."""
        direction = pattern[pattern > 0] @ self._inverse[pattern > 0]
        candidates = np.flatnonzero(direction > _PIVOT_TOLERANCE)
        pivot = candidates[np.argmin(self.uses[candidates] / direction[candidates])]
        multipliers = direction / direction[pivot]
        multipliers[pivot] -= 1 / direction[pivot]
        self.uses = (self.uses - self.uses[pivot] * multipliers).clip(0)
        self.prices -= self._inverse[:, pivot] * multipliers.sum()
        self._inverse -= np.outer(self._inverse[:, pivot], multipliers)
        self.patterns[pivot] = pattern
        return pivot


def _solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> _SimplexBasis:
    """Solve the LP relaxation, starting from greedy patterns."""
    # Perturb the demand to break ties, so the simplex method cannot cycle.
    basis = _SimplexBasis(
        demand + np.random.default_rng(0).uniform(0, 1e-3, len(demand))
    )
    lower_bound = basis.uses @ sizes / capacity
    is_singleton = np.ones(len(sizes), bool)
    while (remaining := np.ceil(basis.uses * is_singleton).astype(np.int64)).any():
        is_singleton[basis.enter(_build_greedy_pattern(sizes, remaining, capacity))] = (
            False
        )

    for _ in range(_MAX_PRICING_ROUNDS):
        candidates = _price_patterns(sizes, basis.prices, capacity)
        lower_bound = max(
            lower_bound, basis.uses.sum() / (candidates @ basis.prices).max()
        )
        if basis.uses.sum() <= (1 + _OPTIMALITY_GAP) * lower_bound + 0.5:
            break
        # Early dual prices oscillate. Damping them towards the sizes favours well-filled patterns.
        damped_prices = (
            sizes / capacity + _DAMPING * basis.prices / np.abs(basis.prices).max()
        )
        candidates = np.vstack(
            [candidates, _price_patterns(sizes, damped_prices, capacity)]
        )
        for _ in range(_PIVOTS_PER_PRICING):
            best_pattern = candidates[np.argmax(candidates @ basis.prices)]
            if best_pattern @ basis.prices <= 1 + _OPTIMALITY_GAP:
                break
            basis.enter(best_pattern)
    return basis


def _price_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value pattern containing each size, using a single knapsack DP table."""
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(sizes)))
    for subcapacity in range(sizes[0], capacity + 1):
        num_feasible = np.searchsorted(sizes, subcapacity, side="right")
        values = best_values[subcapacity - sizes[:num_feasible]] + prices[:num_feasible]
        best_index = values.argmax()
        if values[best_index] > 0:
            best_values[subcapacity] = values[best_index]
            best_patterns[subcapacity] = best_patterns[subcapacity - sizes[best_index]]
            best_patterns[subcapacity, best_index] += 1
    return best_patterns[capacity - sizes] + np.eye(len(sizes))


def _build_greedy_pattern(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(demand)
    for i in np.flatnonzero(demand)[::-1]:
        pattern[i] = min(demand[i], capacity // sizes[i])
        capacity -= pattern[i] * sizes[i]
    return pattern


def _max_pattern_uses(pattern: np.ndarray, demand: np.ndarray) -> int:
    return int((demand[pattern > 0] // pattern[pattern > 0]).min())
