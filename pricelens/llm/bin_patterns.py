"""Bin packing over a length histogram, so the cost depends on bin capacity rather than item count.

The reduction is procedure MTRP of Martello and Toth, "Lower bounds and reduction procedures for the bin
packing problem" (1990), applied to all items of the same length at once.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from operator import itemgetter
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A group of ``n_bins`` identical bins, with ``content`` given as (length, count per bin) pairs."""

    content: tuple[tuple[int, int], ...]
    n_bins: int


def pack_histogram(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack ``counts[length]`` items of each length using dominance reduction, then best-fit decreasing."""
    fixed, remaining_counts = fix_dominant_bins(counts, capacity)
    return fixed + best_fit(remaining_counts, capacity)


def fix_dominant_bins(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return the bins guaranteed to be part of some optimal packing, and the remaining item counts.

    A dominant set stays dominant as other items are removed, so it is repeated until its items run out.
    Fixing one set can make another dominant, so the lengths are rescanned until nothing changes.
    """
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[list(counts)] = list(counts.values())
    fixed: list[BinPattern] = []
    while True:
        n_fixed_before = len(fixed)
        for length in np.flatnonzero(histogram)[::-1].tolist():
            while (
                histogram[length]
                and (dominant_items := _find_dominant_items(length, histogram))
                is not None
            ):
                content = Counter([length, *dominant_items])
                n_bins = int(
                    min(histogram[item] // per_bin for item, per_bin in content.items())
                )
                histogram[list(content)] -= n_bins * np.array(list(content.values()))
                fixed.append(BinPattern(tuple(content.items()), n_bins))
        if len(fixed) == n_fixed_before:
            return fixed, {
                length: int(histogram[length])
                for length in np.flatnonzero(histogram).tolist()
            }


def best_fit(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack with best-fit decreasing: place each item, longest first, in the fullest bin that can hold it."""
    space_key = itemgetter(0)
    by_space: list[tuple[int, BinPattern]] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_index = bisect_left(by_space, length, key=space_key)
            is_new = best_index == len(by_space)
            space, bins = (
                (capacity, BinPattern((), remaining))
                if is_new
                else by_space.pop(best_index)
            )
            per_bin = min(space // length, remaining)
            n_used = min(bins.n_bins, remaining // per_bin)
            insort(
                by_space,
                (
                    space - per_bin * length,
                    BinPattern((*bins.content, (length, per_bin)), n_used),
                ),
                key=space_key,
            )
            if not is_new and n_used < bins.n_bins:
                insort(
                    by_space,
                    (space, BinPattern(bins.content, bins.n_bins - n_used)),
                    key=space_key,
                )
            remaining -= n_used * per_bin
    return [bins for _, bins in by_space]


def _find_dominant_items(length: int, histogram: np.ndarray) -> list[int] | None:
    """Return up to two items that form a dominant bin with ``length``, or None if dominance can't be proven."""
    space = len(histogram) - 1 - length
    sizes = np.arange(space + 1)
    # The checks below need at most three items of each length.
    candidates = np.repeat(
        sizes, np.minimum(histogram[: space + 1] - (sizes == length), 3)
    )
    if not len(candidates):
        return []
    largest = int(candidates[-1])
    if largest == space:
        return [largest]
    if len(candidates) >= 3 and candidates[:3].sum() <= space:
        return None
    # At most two candidates fit together. Pair each with the largest preceding candidate that still fits.
    pair_indices = (
        np.minimum(
            np.searchsorted(candidates, space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    if np.all((candidates + candidates[pair_indices])[pair_indices >= 0] <= largest):
        return [largest]
    if pair_indices[-1] < 0:
        return None
    second = int(candidates[pair_indices[-1]])
    alternative_pair = candidates[candidates > second][:2]
    return (
        [largest, second]
        if len(alternative_pair) < 2 or alternative_pair.sum() > space
        else None
    )
