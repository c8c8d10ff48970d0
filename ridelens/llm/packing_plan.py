"""Plan how to bin-pack pieces into sequences, using only the histogram of their lengths.

A *configuration* is a multiset of lengths that fits in one sequence. The configuration linear program (LP)
minimises the fractional number of sequences whose configurations cover the histogram. It is solved by
multiplicative weights: each length has a price, a knapsack finds the highest-priced configuration, some
sequences of it are added to the solution, and its lengths' prices decay with the fraction of each just covered.

Each *pass* covers the histogram once, and the next starts from its average prices, so lengths that were covered
late become more expensive. Any prices also give a lower bound: the total price of all pieces divided by the
maximum price of one sequence. Passes stop once the best cover is close to that bound. The fractional solution
is then rounded, and the remaining pieces are placed by best-fit decreasing.
"""

import logging
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import as_strided

log = logging.getLogger(__name__)

Configuration = tuple[int, ...]

# (steps, decay) per pass: the number of steps to cover a length, and the resulting drop in its log price.
# The first pass suffices when there are many short pieces. The rest allow large price changes, then converge.
PASS_SCHEDULE = (
    (2, 0.002),
    *((8, decay) for decay in (0.4, 0.4, 0.2, 0.2, 0.1, 0.1, 0.05, 0.05, 0.02, 0.02)),
)
# Accept a cover that exceeds the lower bound by at most this fraction, plus one sequence.
GAP_TOLERANCE = 0.001
# Initial prices are this power of the length, because long pieces are harder to place.
PRICE_EXPONENT = 1.005
# Reuse a knapsack table while it yields configurations within this fraction of its optimum, or
# within a third of one price step.
PRICING_SLACK = 0.0003


class Relaxation(NamedTuple):
    """An LP solution: fractional counts of `sequences` covering a histogram, and a `lower_bound` on any packing."""

    sequences: dict[Configuration, float]
    lower_bound: float

    @property
    def total(self) -> float:
        """The number of sequences in the cover."""
        return sum(self.sequences.values())


def plan_sequences(histogram: np.ndarray) -> dict[Configuration, int]:
    """Return sequence counts per configuration that pack exactly `histogram[length]` pieces of each length.

    The sequence capacity is the last index of the histogram. Logs the plan size and the lower bound.
    """
    relaxation = solve_relaxation(histogram)
    plan = round_solution(relaxation.sequences, histogram)
    log.info(
        "planned %d sequences; no packing needs fewer than %.1f",
        sum(plan.values()),
        relaxation.lower_bound,
    )
    return plan


def knapsack_values(prices: np.ndarray) -> np.ndarray:
    """Solve the unbounded knapsack problem, returning the maximum total price for every capacity.

    A solution for a capacity up to 1.5 times `solved` is either one piece plus a short remainder, or two
    solutions for capacities up to `solved`. The table can therefore grow by half in each iteration.
    """
    values = np.maximum.accumulate(prices)
    solved = 1
    capacity = len(prices) - 1
    while solved < capacity:
        upper = min(capacity, max(solved + 1, solved * 3 // 2))
        half = upper // 2
        new_range = slice(solved + 1, upper + 1)
        larger_parts = as_strided(
            values[solved + 1 - half :], (upper - solved, half), values.strides * 2
        )
        values[new_range] = np.maximum(
            values[new_range], (larger_parts + values[half:0:-1].copy()).max(axis=1)
        )
        solved = upper
    return values


def solve_relaxation(histogram: np.ndarray) -> Relaxation:
    """Approximate the LP optimum, returning the smallest cover and the tightest lower bound across passes."""
    relative_lengths = np.arange(len(histogram)) / (len(histogram) - 1)
    prices = relative_lengths**PRICE_EXPONENT * (histogram > 0)
    bound = histogram @ relative_lengths
    covers = []
    if not prices.any():
        return Relaxation({}, 0.0)
    for steps, decay in PASS_SCHEDULE:
        cover, prices = _run_covering_pass(histogram, prices, steps, decay)
        covers.append(cover)
        best = min(covers, key=lambda candidate: candidate.total)
        bound = max(bound, cover.lower_bound)
        if best.total <= (1 + GAP_TOLERANCE) * bound + 1:
            break
    return Relaxation(best.sequences, float(bound))


def round_solution(
    solution: dict[Configuration, float], histogram: np.ndarray
) -> dict[Configuration, int]:
    """Round down, round up the fullest configurations while pieces remain, then place the rest by best fit."""
    capacity = len(histogram) - 1
    remaining = histogram.tolist()
    plan = Counter()

    def add_sequences(configuration, requested):
        length_counts = Counter(configuration)
        num_sequences = min(
            requested,
            *(remaining[length] // count for length, count in length_counts.items()),
        )
        plan[configuration] += num_sequences
        for length, count in length_counts.items():
            remaining[length] -= num_sequences * count

    for configuration, num_sequences in solution.items():
        add_sequences(configuration, int(num_sequences))
    for configuration in sorted(
        solution, key=lambda config: (-sum(config), -(solution[config] % 1))
    ):
        add_sequences(configuration, 1)
    return _best_fit_decreasing(+plan, remaining, capacity)


def _run_covering_pass(
    histogram: np.ndarray, start_prices: np.ndarray, steps: int, decay: float
) -> tuple[Relaxation, np.ndarray]:
    """Run one pass from `start_prices`. Return the cover and each price's geometric mean over the sequences added."""
    prices = start_prices.astype(np.float32)
    uncovered = histogram.astype(float)
    solution = defaultdict(float)
    slack = max(PRICING_SLACK, decay / steps / 3)
    bound = 0.0
    # The running sequence count, and for each length the mean value of that count when its pieces were placed.
    total_sequences = 0.0
    mean_position = np.zeros(len(histogram))
    while prices.any():
        values = knapsack_values(prices)
        bound = max(bound, histogram @ prices / values[-1])
        while (
            prices[
                list(configuration := _backtrack_configuration(prices, values))
            ].sum()
            >= (1 - slack) * values[-1]
        ):
            length_counts = Counter(configuration)
            step_size = max(
                1,
                min(
                    histogram[length] / count for length, count in length_counts.items()
                )
                / steps,
            )
            num_sequences = min(
                step_size,
                *(uncovered[length] / count for length, count in length_counts.items()),
            )
            solution[configuration] += num_sequences
            total_sequences += num_sequences
            for length, count in length_counts.items():
                fraction = num_sequences * count / histogram[length]
                uncovered[length] -= num_sequences * count
                mean_position[length] += fraction * total_sequences
                prices[length] *= (
                    np.exp(-decay * fraction)
                    if uncovered[length] > 1e-12 * histogram[length]
                    else 0
                )
    return Relaxation(solution, bound), start_prices * np.exp(
        decay * (mean_position / total_sequences - 1)
    )


def _backtrack_configuration(prices: np.ndarray, values: np.ndarray) -> Configuration:
    """Backtrack through a knapsack table to build a configuration, scoring each piece by its current price."""
    free_space, lengths = len(prices) - 1, []
    masked_prices = np.where(prices > 0, prices, -np.inf)
    while length := int(
        (masked_prices[: free_space + 1] + values[free_space::-1]).argmax()
    ):
        lengths.append(length)
        free_space -= length
    return tuple(sorted(lengths, reverse=True))


def _best_fit_decreasing(
    plan: dict[Configuration, int], remaining: list[int], capacity: int
) -> dict[Configuration, int]:
    """Add the `remaining` pieces, longest first, to the tightest-fitting sequence, or to a new one if none fits."""
    by_space = [Counter() for _ in range(capacity + 1)]
    for configuration, num_sequences in plan.items():
        by_space[capacity - sum(configuration)][configuration] = num_sequences
    for length in range(capacity, 0, -1):
        while remaining[length]:
            space = next(
                (space for space in range(length, capacity) if by_space[space]),
                capacity,
            )
            configuration, available = (
                by_space[space].popitem()
                if space < capacity
                else ((), remaining[length])
            )
            count = min(space // length, remaining[length])
            num_sequences = min(available, remaining[length] // count)
            if configuration and num_sequences < available:
                by_space[space][configuration] = available - num_sequences
            by_space[space - count * length][
                tuple(sorted(configuration + (length,) * count, reverse=True))
            ] += num_sequences
            remaining[length] -= num_sequences * count
    return {
        configuration: num_sequences
        for group in by_space
        for configuration, num_sequences in sorted(group.items())
    }
