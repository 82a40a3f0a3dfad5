"""Partition sliding text windows by minimizer, co-locating identical windows without shuffling each individually.

Roberts et al., "Reducing Storage Requirements for Biological Sequence Comparison" (2004). A window's anchor (minimizer)
is its fixed-length substring with the smallest hash. Identical windows have the same anchor, and adjacent windows
usually do too, so a run of them can be shuffled as a single segment.
"""

from typing import NamedTuple, Self

import numpy as np

from dealerlake.llm.arrays import GOLDEN_RATIO_64, run_offsets

# Windows are hashed in blocks that fit in the CPU cache.
_BLOCK_SIZE = 1 << 15


class Segments(NamedTuple):
    """Runs of ``count`` windows in text ``row``, starting at byte ``first`` and sharing ``anchor`` at byte ``at``."""

    row: np.ndarray
    first: np.ndarray
    count: np.ndarray
    at: np.ndarray
    anchor: np.ndarray

    def where(self, mask: np.ndarray) -> Self:
        """Return the segments selected by ``mask``."""
        return self._make(column[mask] for column in self)


def find_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_length: int
) -> Segments:
    """Split the texts delimited by ``offsets`` into segments that cover each window exactly once.

    The input must contain at least one full window.
    """
    num_windows = len(data) - window_size + 1
    positions = np.arange(_BLOCK_SIZE + window_size, dtype=np.uint64)
    position_mask = np.uint64(2 ** len(positions).bit_length() - 1)
    runs = []
    for block_start in range(0, num_windows, _BLOCK_SIZE):
        hashes = _substring_hashes(
            data[block_start : block_start + _BLOCK_SIZE + window_size - 1],
            anchor_length,
        )
        minimizers = hashes & ~position_mask | positions[: len(hashes)]
        for shift in _doubling_shifts(1, window_size - anchor_length + 1):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        starts = run_offsets(minimizers)[:-1]
        anchor_positions = (minimizers[starts] & position_mask).astype(np.int64)
        runs.append(
            np.stack(
                [
                    block_start + starts,
                    block_start + anchor_positions,
                    hashes[anchor_positions].view(np.int64),
                ]
            )
        )
    runs = np.concatenate(runs, axis=1)
    starts, anchor_positions, anchors = runs[:, run_offsets(runs[1])[:-1]]

    rows = offsets.searchsorted(anchor_positions, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], num_windows), offsets[rows + 1] - window_size + 1
    )
    starts = np.maximum(starts, offsets[rows])
    return Segments(rows, starts, ends - starts, anchor_positions, anchors).where(
        ends > starts
    )


def find_consecutive_duplicates(
    data: np.ndarray, segments: Segments, window_size: int
) -> np.ndarray:
    """Flag segments that are byte-identical to their predecessor, as nearly all are in text with a short period."""
    is_duplicate = np.ones(len(segments.row), bool)
    is_duplicate[run_offsets(segments.row, segments.anchor, segments.count)[:-1]] = (
        False
    )
    for period in np.unique(segments.count[is_duplicate]):
        candidates = np.flatnonzero(is_duplicate & (segments.count == period))
        mismatches = np.flatnonzero(data[period:] != data[:-period])
        starts = segments.first[candidates]
        is_duplicate[candidates] = mismatches.searchsorted(
            starts - period
        ) == mismatches.searchsorted(starts + window_size - 1)
    return is_duplicate


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    width = 8 if length >= 8 else 1
    hashes = (
        np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,)).astype(
            np.uint64
        )
        * GOLDEN_RATIO_64
    )
    hashes ^= hashes >> np.uint64(32)
    for level, shift in enumerate(_doubling_shifts(width, length), 1):
        hashes = (
            hashes[:-shift] * np.uint64(pow(int(GOLDEN_RATIO_64), 2**level, 2**64))
            + hashes[shift:]
        )
    return hashes


def _doubling_shifts(width: int, target_width: int) -> list[int]:
    """Return the shifts that grow a span from ``width`` to ``target_width`` by combining it with shifted copies."""
    shifts = []
    while width < target_width:
        shifts.append(min(width, target_width - width))
        width += shifts[-1]
    return shifts
