"""Sequence packing plans from a length histogram, using the configuration linear program (LP).

A configuration is a multiset of piece lengths that fits in one sequence. The LP (Gilmore and
Gomory, 1961) minimizes the fractional number of sequences needed to cover the demand for every
length. It is solved by multiplicative weights (Garg and Könemann, 1998): each length has a price
that decays exponentially as its demand is covered, and a knapsack finds the highest-value
configuration. The cost depends on the sequence length, not on the corpus size.
"""

from collections import Counter, defaultdict

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# (length, multiplicity) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

# Covering the full demand for a length multiplies its price by exp(-_DECAY).
_DECAY = 0.02
# Each step covers at most this fraction of a length's demand, or one sequence if that is more.
_STEP = 0.25
# Reuse a knapsack table until its configurations fall below its optimum by this fraction.
_STALENESS_TOLERANCE = 0.0005
# Initial prices are length ** _POWER, which prioritizes long pieces as the hardest to place.
_POWER = 1.02
_BLOCK_SIZE = 32


def plan_packing(histogram: np.ndarray) -> Counter[Configuration]:
    """Return the sequence count per configuration, given `histogram[n]` pieces of length n.

    The sequence capacity is the histogram's last index. Every piece gets exactly one slot. The
    fractional solution is rounded down, and the remaining pieces are packed by best-fit decreasing.
    """
    remaining = histogram.astype(np.int64)
    plan = Counter()
    for configuration, amount in solve_lp_relaxation(histogram).items():
        plan[configuration] = min(
            int(amount + 1e-6), *(remaining[n] // m for n, m in configuration)
        )
        for length, multiplicity in configuration:
            remaining[length] -= multiplicity * plan[configuration]
    return best_fit_decreasing(remaining, +plan)


def solve_lp_relaxation(histogram: np.ndarray) -> dict[Configuration, float]:
    """Return a near-optimal LP solution as a fractional sequence count per configuration."""
    capacity = len(histogram) - 1
    remaining = histogram.astype(float)
    prices = np.where(remaining > 0, np.arange(capacity + 1) ** _POWER, -np.inf)
    solution: dict[Configuration, float] = defaultdict(float)
    while remaining.any():
        table = knapsack_table(prices)
        upper_bounds = prices + table[::-1]
        min_value = (1 - _STALENESS_TOLERANCE) * table[-1]
        for attempt, first_length in enumerate(
            np.argsort(-upper_bounds, kind="stable")
        ):
            if upper_bounds[first_length] < min_value:
                break
            if not remaining[first_length]:
                continue
            configuration = _backtrack_configuration(
                int(first_length), prices, table, remaining
            )
            if (
                attempt
                and sum(
                    prices[length] * multiplicity
                    for length, multiplicity in configuration
                )
                < min_value
            ):
                continue
            amount = min(
                min(remaining[n], max(m, _STEP * histogram[n])) / m
                for n, m in configuration
            )
            solution[configuration] += amount
            for length, multiplicity in configuration:
                remaining[length] -= amount * multiplicity
                prices[length] *= np.exp(
                    -_DECAY * amount * multiplicity / histogram[length]
                )
                if remaining[length] < 1e-6:
                    remaining[length], prices[length] = 0, -np.inf
    return solution


def knapsack_table(prices: np.ndarray) -> np.ndarray:
    """Solve the unbounded knapsack problem, returning the maximum total price per capacity."""
    best = np.zeros(len(prices))
    for capacity in range(1, min(_BLOCK_SIZE, len(prices))):
        best[capacity] = max(
            best[capacity - 1],
            (prices[1 : capacity + 1] + best[capacity - 1 :: -1]).max(),
        )
    # Fill the rest of the table one block at a time. After the first piece that crosses into a
    # block, the residual capacity is smaller than a block, so that subproblem is already solved.
    residuals = np.subtract.outer(np.arange(_BLOCK_SIZE), np.arange(_BLOCK_SIZE))
    residual_values = np.where(
        residuals >= 0, best.take(residuals, mode="clip"), -np.inf
    )
    for start in range(_BLOCK_SIZE, len(prices), _BLOCK_SIZE):
        candidates = (
            sliding_window_view(prices[1 : start + _BLOCK_SIZE], start)
            + best[:start][::-1]
        )
        entry_values = np.maximum(candidates.max(axis=1), best[start - 1])
        size = len(entry_values)
        best[start : start + size] = (entry_values + residual_values[:size, :size]).max(
            axis=1
        )
    return best


def best_fit_decreasing(
    histogram: np.ndarray, plan: Counter[Configuration]
) -> Counter[Configuration]:
    """Add pieces to a plan, longest first, placing each in the fullest sequence it fits in."""
    capacity = len(histogram) - 1
    by_free_space: list[Counter[Configuration]] = [
        Counter() for _ in range(capacity + 1)
    ]
    for configuration, count in plan.items():
        by_free_space[capacity - sum(n * m for n, m in configuration)][
            configuration
        ] += count
    by_free_space[capacity][()] = int(histogram.sum())
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space = next(
                free_space
                for free_space in range(length, capacity + 1)
                if by_free_space[free_space]
            )
            configuration, count = by_free_space[free_space].popitem()
            multiplicity = min(free_space // length, remaining)
            n_extended = min(count, remaining // multiplicity)
            if n_extended < count:
                by_free_space[free_space][configuration] = count - n_extended
            extended = _to_configuration(
                Counter(dict(configuration)) + Counter({length: multiplicity})
            )
            by_free_space[free_space - multiplicity * length][extended] += n_extended
            remaining -= multiplicity * n_extended
    return Counter(
        {
            c: int(count)
            for bucket in by_free_space[:capacity]
            for c, count in bucket.items()
        }
    )


def _backtrack_configuration(
    first_length: int, prices: np.ndarray, table: np.ndarray, remaining: np.ndarray
) -> Configuration:
    """Reconstruct the best configuration containing `first_length`, within the remaining demand."""
    length_counts = Counter()
    free_space = len(prices) - 1
    length = first_length
    available_prices = prices.copy()
    while available_prices[length] > 0:
        length_counts[length] += 1
        free_space -= length
        if length_counts[length] >= remaining[length]:
            available_prices[length] = -np.inf
        length = int(
            (available_prices[: free_space + 1] + table[free_space::-1]).argmax()
        )
    return _to_configuration(length_counts)


def _to_configuration(length_counts: Counter) -> Configuration:
    return tuple(sorted(length_counts.items(), reverse=True))
