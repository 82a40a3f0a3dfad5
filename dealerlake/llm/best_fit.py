"""Best-fit decreasing bin packing, planned from a histogram of item lengths.

Items of equal length are interchangeable, as are bins with equal free space. Items can therefore be assigned in bulk
to ranges of bins, and the plan's size depends only on the capacity: each length adds at most two bin ranges, and each
range holds fewer than ``sqrt(2 * capacity)`` distinct lengths.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of equal-length items ``[first_rank, end_rank)`` to bins from ``first_bin``, ``per_bin`` in each."""

    length: int
    first_rank: int
    end_rank: int
    first_bin: int
    per_bin: int
    filled: int


class OpenBins:
    """Ranges of open bins, indexed by free space using a max segment tree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, bins: range) -> None:
        """Add a range of bins that each have ``free_space`` remaining."""
        if free_space and bins:
            self._runs[free_space].append(bins)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Remove and return a bin range with the least free space that fits ``length``, in logarithmic time."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._greatest[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        bins = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, bins

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._greatest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> Iterator[Placement]:
    """Yield best-fit decreasing placements for ``counts[length]`` items of each length from 1 to ``capacity``."""
    open_bins, num_bins = OpenBins(capacity), 0
    for length in sorted(counts, reverse=True):
        num_placed = 0
        while num_remaining := counts[length] - num_placed:
            if best_fit := open_bins.take_tightest(length):
                free_space, bins = best_fit
            else:
                free_space = capacity
                bins = range(
                    num_bins, num_bins + max(1, num_remaining // (capacity // length))
                )
                num_bins = bins.stop
            # Once a bin receives an item, it remains the best fit as long as another item of this length fits.
            per_bin = min(free_space // length, num_remaining)
            used_bins = bins[: num_remaining // per_bin]
            yield Placement(
                length,
                num_placed,
                num_placed + per_bin * len(used_bins),
                used_bins.start,
                per_bin,
                capacity - free_space,
            )
            num_placed += per_bin * len(used_bins)
            open_bins.add(free_space - per_bin * length, used_bins)
            open_bins.add(free_space, bins[len(used_bins) :])
