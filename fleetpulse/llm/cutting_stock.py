"""Cutting stock solver that plans sequence packing from a histogram of piece lengths alone.

A *configuration* is a list of lengths that fit in one sequence. The configuration linear program (LP)
chooses how often to use each one to cover the histogram with the fewest sequences (Gilmore and Gomory,
1961). It is solved with multiplicative weights (Young, FOCS 2001): a length's price decays exponentially
as its demand is covered, and a knapsack finds the highest-value configurations at those prices.
The solution is rounded down, and the remaining pieces are packed with best-fit decreasing.

Time and memory depend on the sequence capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

Configuration = tuple[int, ...]
Plan = Mapping[Configuration, int]

# Initial prices are slightly superlinear in length, which saves short pieces for filling the last gaps.
_PRICE_EXPONENT = 1.02
_LEARNING_RATE = 0.01
# Maximum fraction of a length's demand that one iteration may cover before prices are updated.
_STEP_SIZE = 0.25
_EPSILON = 1e-6


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, tolerance: float = 0.01
) -> Plan:
    """Return the number of sequences per configuration needed to pack exactly the pieces in ``histogram``.

    The LP solver stops once at most a ``tolerance`` fraction of the tokens remains uncovered.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be between 1 and {capacity}")
    return _round_solution(
        solve_relaxation(histogram, capacity, tolerance), histogram, capacity
    )


def solve_relaxation(
    histogram: Mapping[int, int], capacity: int, tolerance: float
) -> dict[Configuration, float]:
    """Return fractional configuration counts that never exceed a length's demand and fully cover most lengths."""
    demand = np.zeros(capacity + 1)
    demand[list(histogram)] = list(histogram.values())
    uncovered = demand.copy()
    usage = defaultdict(float)
    lengths = np.arange(capacity + 1)
    prices = lengths**_PRICE_EXPONENT
    # Each iteration exhausts the step budget of at least one length, so the loop terminates.
    while uncovered @ lengths > tolerance * (demand @ lengths):
        prices[uncovered <= _EPSILON * np.maximum(demand, 2 * capacity)] = 0
        active_lengths = np.flatnonzero(prices)
        if not len(active_lengths):
            break
        # One knapsack table prices many LP columns: for each length, the best configuration containing it.
        best_value, choice = _solve_knapsack(prices)
        budget = np.minimum(uncovered, _STEP_SIZE * demand)
        remaining_budget = budget.tolist()
        for seed_length in active_lengths[
            np.argsort(
                -prices[active_lengths] - best_value[capacity - active_lengths],
                kind="stable",
            )
        ].tolist():
            pieces, free_space = {seed_length: 1}, capacity - seed_length
            while length := choice[free_space]:
                pieces[length], free_space = (
                    pieces.get(length, 0) + 1,
                    free_space - length,
                )
            amount = min(
                remaining_budget[length] / count for length, count in pieces.items()
            )
            if amount > _EPSILON:
                usage[tuple(sorted(Counter(pieces).elements(), reverse=True))] += amount
                for length, count in pieces.items():
                    remaining_budget[length] -= amount * count
        covered = budget - remaining_budget
        uncovered -= covered
        prices[active_lengths] *= np.exp(
            -_LEARNING_RATE * covered[active_lengths] / demand[active_lengths]
        )
    return usage


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int, initial_plan: Plan
) -> Plan:
    """Add pieces, longest first, to the fullest sequence they fit in. Identical sequences are updated in bulk."""
    groups = sorted(
        (capacity - sum(pieces), pieces, count)
        for pieces, count in initial_plan.items()
    )
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining:
            index = bisect_left(groups, (length,))
            free_space, pieces, count = (
                groups.pop(index) if index < len(groups) else (capacity, (), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(count, remaining // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    pieces + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if pieces and num_filled < count:
                insort(groups, (free_space, pieces, count - num_filled))
            remaining -= per_sequence * num_filled
    plan: Counter[Configuration] = Counter()
    for _, pieces, count in groups:
        plan[tuple(sorted(pieces, reverse=True))] += count
    return plan


def _solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Solve the unbounded knapsack for every capacity, returning the best value and one chosen length (0 if none)."""
    best_value = np.zeros(len(prices))
    choice = [0] * len(prices)
    for capacity in range(1, len(prices)):
        candidates = prices[capacity:0:-1] + best_value[:capacity]
        remainder = int(candidates.argmax())
        best_value[capacity] = candidates[remainder]
        choice[capacity] = (
            capacity - remainder if prices[capacity - remainder] else choice[remainder]
        )
    return best_value, choice


def _round_solution(
    usage: Mapping[Configuration, float], histogram: Mapping[int, int], capacity: int
) -> Plan:
    remaining, plan = Counter(histogram), {}
    for configuration, amount in usage.items():
        piece_counts = Counter(configuration).items()
        available = min(
            remaining[length] // per_sequence for length, per_sequence in piece_counts
        )
        if count := min(int(amount + _EPSILON), available):
            plan[configuration] = count
            remaining.subtract(
                {length: count * per_sequence for length, per_sequence in piece_counts}
            )
    return best_fit_decreasing(remaining, capacity, plan)
