"""MinHash LSH forest over word shingles: signatures, candidate generation and exact Jaccard verification.

Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005). In each tree a text maps to a
path of MinHash labels, and two texts with similarity s share the first d labels with probability s ** d. Each tree is
stored as a sorted list of paths, so every trie node corresponds to a contiguous range of rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dealerlake.llm.arrays import (
    GOLDEN_RATIO_64,
    byte_view,
    from_bytes,
    hash_strings,
    mix_hashes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    batch_ranges,
    ranges,
)

LABEL_BYTES = 2

# Fraction of the false-negative budget reserved for pruning pairs with too few matching labels in the full signature.
_SKIPPED_SHARE = 0.05
_PAIR_BATCH_SIZE = 1 << 14
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Forest:
    """LSH forest that finds pairs at ``threshold`` similarity with probability ``recall`` (higher for closer pairs)."""

    threshold: float = 0.8
    recall: float = 0.9999
    shingle_words: int = 5
    trees: int = 24
    depth: int = 8

    @cached_property
    def prefix_lengths(self) -> list[int]:
        """The prefix length that must match in each tree. The longest is shortened until the target recall is met."""
        lengths = [self.depth] * self.trees
        while math.prod(1 - self.threshold**length for length in lengths) > (
            1 - self.recall
        ) * (1 - _SKIPPED_SHARE):
            if max(lengths) == 1:
                raise ValueError(
                    f"{self.trees} trees cannot reach a recall of {self.recall} at {self.threshold}"
                )
            lengths[lengths.index(max(lengths))] -= 1
        return lengths

    @cached_property
    def _least_agreement(self) -> int:
        """The minimum number of matching labels: a lower-tail binomial quantile for a pair at the threshold."""
        num_labels = self.trees * self.depth
        p = self.threshold
        pmf = (
            math.comb(num_labels, k) * p**k * (1 - p) ** (num_labels - k)
            for k in range(num_labels)
        )
        return sum(cdf <= (1 - self.recall) * _SKIPPED_SHARE for cdf in accumulate(pmf))

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all word shingles and the offsets of each text's shingles.

        Words are split on whitespace and lowercased. A text with fewer than ``shingle_words`` words has one shingle.
        """
        words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
        lengths = words.value_lengths().to_numpy()
        encoded = words.flatten().dictionary_encode()
        starts = lengths_to_offsets(lengths + self.shingle_words)
        padded = np.zeros(starts[-1], np.uint64)
        padded[ranges(starts[:-1], lengths)] = hash_strings(
            pc.utf8_lower(encoded.dictionary)
        )[encoded.indices]
        rolling_hashes = padded
        for shift in range(1, self.shingle_words):
            rolling_hashes = rolling_hashes[:-1] * GOLDEN_RATIO_64 + padded[shift:]
        counts = np.maximum(1, lengths - self.shingle_words + 1)
        return mix_hashes(
            rolling_hashes[ranges(starts[:-1], counts)]
        ), lengths_to_offsets(counts)

    def signatures(self, texts: pa.Array) -> pa.BinaryArray:
        """Compute each text's MinHash signature, with labels concatenated in tree order."""
        shingles, offsets = self.shingles(texts)
        shingles = shingles.astype(np.uint32)
        multipliers = (
            mix_hashes(
                np.arange(self.trees * self.depth, dtype=np.uint64) + GOLDEN_RATIO_64
            ).astype(np.uint32)
            | 1
        )
        min_hashes = np.stack(
            [
                np.minimum.reduceat(shingles * multiplier, offsets[:-1])
                for multiplier in multipliers
            ],
            1,
        )
        labels = mix_hashes(min_hashes.astype(np.uint64)).astype(f"<u{LABEL_BYTES}")
        return from_bytes(
            labels.ravel().view(np.uint8),
            np.arange(len(texts) + 1) * labels[0].nbytes,
            pa.binary(),
        )

    def candidates(
        self, signatures: pa.Array, tree_ids: np.ndarray, trie_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of row pairs that collide in a trie. ``trie_offsets`` delimits each trie's sorted paths.

        The prefix is shortened one label at a time, and each step pairs a row with the rows newly included in its node.
        A pair that collides in several trees is emitted only for the first of them.
        """
        labels = (
            byte_view(signatures)[0]
            .view(f"<u{LABEL_BYTES}")
            .reshape(len(tree_ids), self.trees, self.depth)
        )
        rows = np.arange(len(tree_ids))
        paths = labels[rows, tree_ids]
        common_prefix_lengths = np.concatenate(
            [[0], np.cumprod(paths[1:] == paths[:-1], axis=1).sum(axis=1), [0]]
        )
        common_prefix_lengths[trie_offsets] = 0
        levels = np.arange(self.depth, dtype=np.uint64)
        prefix_hashes = np.einsum(
            "rtl,tl->rt",
            labels,
            mix_hashes(levels + GOLDEN_RATIO_64)
            * np.greater.outer(self.prefix_lengths, levels),
        )

        next_unpaired = rows + 1
        for length in range(self.depth, min(self.prefix_lengths) - 1, -1):
            node_offsets = np.flatnonzero(common_prefix_lengths < length)
            pair_counts = (
                np.repeat(node_offsets[1:], np.diff(node_offsets)) - next_unpaired
            )
            for start, end in batch_ranges(
                lengths_to_offsets(pair_counts), _PAIR_BATCH_SIZE
            ):
                batch = slice(start, end)
                pairs = np.stack(
                    [
                        np.repeat(rows[batch], pair_counts[batch]),
                        ranges(next_unpaired[batch], pair_counts[batch]),
                    ]
                )
                pairs = pairs[
                    :,
                    np.equal(*prefix_hashes[pairs]).argmax(axis=1)
                    == tree_ids[pairs[0]],
                ]
                yield pairs[
                    :,
                    np.equal(*labels[pairs]).sum(axis=(1, 2), dtype=np.int32)
                    >= self._least_agreement,
                ]
            next_unpaired = next_unpaired + pair_counts


def jaccard_matrix(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the exact pairwise Jaccard similarity of the shingle lists delimited by ``offsets``."""
    num_texts = len(offsets) - 1
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    rows = offsets_to_parent_indices(offsets)[order]
    is_new = np.append(True, shingles[1:] != shingles[:-1])
    is_distinct = is_new | np.append(True, rows[1:] != rows[:-1])
    rows = rows[is_distinct]
    is_new = is_new[is_distinct]
    sizes = np.bincount(rows, minlength=num_texts)

    is_shared = ~(is_new & np.append(is_new[1:], True))
    rows = rows[is_shared]
    columns = np.cumsum(is_new[is_shared]) - 1
    intersections = np.zeros((num_texts, num_texts))
    block_width = max(1, _MATRIX_CELLS // num_texts)
    for start in range(0, columns.max(initial=-1) + 1, block_width):
        block = slice(*columns.searchsorted([start, start + block_width]))
        incidence = np.zeros((num_texts, columns[block][-1] + 1 - start), np.float32)
        incidence[rows[block], columns[block] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections)
