"""Sequence packing plans computed from a histogram of piece lengths.

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The problem size
depends only on the context window, not on the corpus.
"""

from collections import defaultdict
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A combination of piece lengths and the number of sequences that use it."""

    lengths: tuple[int, ...]
    repeats: int


def plan_packing(histogram: np.ndarray) -> list[PackingPattern]:
    """Return packing patterns that use each length exactly ``histogram[length]`` times.

    The last index is the window size. Non-negative least squares finds a repeat count for each
    combination of up to three lengths that fills it. Pieces left after rounding are packed greedily.
    """
    combinations = find_exact_fits(histogram)
    repeats = solve_repeat_counts(combinations, histogram)
    # Rounding down further leaves more short pieces for the greedy step to fill gaps with.
    roundings = (np.floor(repeats + shift) for shift in (0.5, 0, -0.5, -1))
    plans = [_complete_plan(combinations, counts, histogram) for counts in roundings]
    return min(plans, key=lambda plan: sum(pattern.repeats for pattern in plan))


def find_exact_fits(histogram: np.ndarray) -> np.ndarray:
    """Return all descending triples of observed lengths that fill the window; 0 is an empty slot."""
    window = len(histogram) - 1
    available = histogram > 0
    available[0] = True
    lengths = np.flatnonzero(available)
    combinations = []
    for first in lengths:
        remaining = window - first
        second = lengths[
            (2 * lengths >= remaining) & (lengths <= min(first, remaining))
        ]
        second = second[available[remaining - second]]
        combinations.append(
            np.column_stack([np.full_like(second, first), second, remaining - second])
        )
    return np.concatenate(combinations)


def solve_repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit repeat counts to the histogram by non-negative least squares (Lawson and Hanson).

    The solution uses no more combinations than there are lengths, so rounding has little effect.
    The inverse Gram matrix is updated incrementally as combinations are added and removed.
    """
    size = len(histogram)
    slot_lengths = combinations.T.copy()
    selected = np.empty(0, np.int64)
    repeats = np.empty(0)
    gram_inv = np.empty((0, 0))

    def build_histogram(indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
        total = np.bincount(combinations[indices].ravel(), counts.repeat(3), size)
        total[0] = 0
        return total

    def sum_by_combination(
        indices: np.ndarray, length_weights: np.ndarray
    ) -> np.ndarray:
        return length_weights[combinations[indices]].sum(axis=1)

    for _ in range(4 * size if len(combinations) else 0):
        gains = (
            (histogram - build_histogram(selected, repeats))
            .take(slot_lengths)
            .sum(axis=0)
        )
        best = gains.argmax(keepdims=True)
        column = build_histogram(best, np.ones(1))
        gram_column = sum_by_combination(selected, column)
        direction = np.append(gram_inv @ gram_column, -1)
        schur_complement = column @ column - gram_column @ direction[:-1]
        # Stop if the gain is under a tenth of a piece or due only to floating-point error.
        if gains[best[0]] < 0.1 or schur_complement < 1e-6:
            break
        expanded_inv = np.outer(direction, direction / schur_complement)
        expanded_inv[:-1, :-1] += gram_inv
        selected = np.append(selected, best)
        repeats = np.append(repeats, 0)
        gram_inv = expanded_inv

        while True:
            step = gram_inv @ sum_by_combination(
                selected, histogram - build_histogram(selected, repeats)
            )
            infeasible = np.flatnonzero(repeats + step < 0)
            if not len(infeasible):
                repeats += step
                break
            step_sizes = repeats[infeasible] / -step[infeasible]
            removed = infeasible[step_sizes.argmin()]
            last = len(selected) - 1
            repeats = np.maximum(repeats + step_sizes.min() * step, 0)
            gram_inv -= np.outer(
                gram_inv[removed], gram_inv[removed] / gram_inv[removed, removed]
            )
            for values in (selected, repeats, gram_inv, gram_inv.T):
                values[removed] = values[last]
            selected = selected[:last]
            repeats = repeats[:last]
            gram_inv = gram_inv[:last, :last]
    return np.bincount(selected, repeats, len(combinations))


def _complete_plan(
    combinations: np.ndarray, counts: np.ndarray, histogram: np.ndarray
) -> list[PackingPattern]:
    """Apply combinations longest first, capped by the available pieces, then best-fit the rest."""
    remaining, plan = histogram.astype(np.int64), []
    for index in np.flatnonzero(counts > 0)[::-1]:
        lengths = tuple(int(length) for length in combinations[index] if length)
        max_repeats = min(
            int(remaining[length]) // lengths.count(length) for length in lengths
        )
        if count := min(int(counts[index]), max_repeats):
            plan.append(PackingPattern(lengths, count))
            np.subtract.at(remaining, list(lengths), count)
    return plan + _pack_best_fit(remaining)


def _pack_best_fit(histogram: np.ndarray) -> list[PackingPattern]:
    """Pack pieces using best-fit decreasing, filling identical sequences in bulk."""
    window = len(histogram) - 1
    by_capacity: dict[int, list[PackingPattern]] = defaultdict(list)
    by_capacity[window].append(PackingPattern((), int(histogram.sum())))
    for length in range(window, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            capacity = next(
                capacity
                for capacity in range(length, window + 1)
                if by_capacity.get(capacity)
            )
            lengths, repeats = by_capacity[capacity].pop()
            per_sequence = min(capacity // length, remaining)
            num_filled = min(repeats, remaining // per_sequence)
            by_capacity[capacity - per_sequence * length].append(
                PackingPattern(lengths + (length,) * per_sequence, num_filled)
            )
            if num_filled < repeats:
                by_capacity[capacity].append(
                    PackingPattern(lengths, repeats - num_filled)
                )
            remaining -= per_sequence * num_filled
    return [
        pattern
        for patterns in by_capacity.values()
        for pattern in patterns
        if pattern.lengths
    ]
