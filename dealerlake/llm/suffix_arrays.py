"""Suffix arrays and longest previous factors for a single partition of a corpus's suffixes."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Return the sort order and the longest common prefix (LCP) length of each adjacent pair.
    """
    suffixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(suffixes.view(f"S{depth}").ravel())
    suffixes = suffixes[order]
    mismatches = np.ones((len(order) - 1, depth + 1), bool)
    np.not_equal(suffixes[1:], suffixes[:-1], out=mismatches[:, :depth])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length (up to ``depth``) and source index of each suffix's longest match earlier in ``starts``.

    Crochemore and Ilie, "Computing Longest Previous Factor in Linear Time and Applications" (2008): the best earlier
    match is the previous or the next smaller position in suffix order. The source is undefined where the length is 0.
    """
    order, lcp = suffix_array(data, starts, depth)
    prev_smaller, prev_lcp = _previous_smaller(order, lcp)
    next_smaller, next_lcp = (
        result[::-1] for result in _previous_smaller(order[::-1], lcp[::-1])
    )
    lengths = np.empty_like(order)
    sources = np.empty_like(order)
    lengths[order] = np.maximum(prev_lcp, next_lcp)
    sources[order] = np.where(prev_lcp >= next_lcp, prev_smaller, next_smaller)
    return lengths, sources


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find each position's previous smaller value and the minimum ``lcp`` between the two, using pointer jumping."""
    pointers = np.arange(len(positions)) - 1
    min_lcp = np.append(0, lcp)
    active = np.arange(len(positions))
    while len(
        active := active[
            (min_lcp[active] > 0) & (positions[pointers[active]] > positions[active])
        ]
    ):
        skipped = pointers[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        pointers[active] = pointers[skipped]
    return positions[pointers], min_lcp
