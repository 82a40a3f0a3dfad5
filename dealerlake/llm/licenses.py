"""Detect license notices using patience alignment against templates.

Matching ignores case and punctuation, so reflowed notices and notices in code comments still match. A notice's coverage
is the fraction of its template's words that were aligned.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dealerlake.llm.arrays import (
    byte_view,
    character_offsets,
    offsets_to_parent_indices,
    run_offsets,
)
from dealerlake.llm.corpus import add_fields, text_or_empty
from dealerlake.llm.license_templates import TEMPLATES, Template
from dealerlake.llm.patience import align
from dealerlake.llm.words import find_words
from dealerlake.llm.workers import map_column

_NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "notices": pa.list_(_NOTICE_TYPE),
    }
)
_PASSAGE_BATCH_SIZE = 4096


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
    max_gap: int = 8,
    text: str = "text",
    max_insertion_ratio: float = 1.0,
) -> DataFrame:
    """Add a ``notices`` column, sorted best match first, and the ``license`` and ``coverage`` of the best match.

    A notice must cover at least ``min_coverage`` of a template. Consecutive aligned words may be separated by up to
    ``max_gap`` words. Longer insertions, such as a copyright holder's name, may total ``max_insertion_ratio`` times the
    template length. Each notice has ``license``, ``coverage``, and zero-based code point offsets ``start`` and ``end``.

    Among overlapping matches, the highest score (aligned words minus missing and inserted words) wins. Ties are broken
    by earliest position, then by template order. A long insertion counts as ``max_gap`` words, or as one word if no
    template words are missing, and may itself contain notices.

    Texts are scanned in full. Those with no notice, including null and empty texts, get a null license and coverage 0.
    Rows, including duplicates, are processed independently, and empty input gives empty output. Other columns pass
    through unchanged unless an output column has the same name. No shuffle is required.
    """
    scanner = _Scanner(templates, min_coverage, max_gap, max_insertion_ratio)
    return add_fields(
        docs,
        map_column(scanner.scan, text_or_empty(text), _SCAN_RESULT_TYPE),
        _SCAN_RESULT_TYPE.names,
    )


class _Match(NamedTuple):
    """A template match over words ``first`` to ``last``, split into ``pieces`` at long insertions. Sorts best first."""

    cost: int
    first: int
    template: int
    last: int
    coverage: float
    pieces: list[list[int]]


class _Scanner:
    """Matches texts against license templates encoded as sequences of token IDs."""

    def __init__(
        self,
        templates: Sequence[Template],
        min_coverage: float,
        max_gap: int,
        max_insertion_ratio: float,
    ) -> None:
        texts = [template.text for template in templates] + [
            template.required for template in templates
        ]
        words = find_words(*byte_view(pa.array(texts, pa.string())))
        vocabulary = words.vocabulary.dictionary_encode()
        token_ids = vocabulary.indices.to_numpy()[words.codes]
        sequences = [
            token_ids[start:end].tolist() for start, end in pairwise(words.offsets)
        ]
        self._vocabulary = vocabulary.dictionary
        self._licenses = [template.license for template in templates]
        self._templates = sequences[: len(templates)]
        self._required = [set(required) for required in sequences[len(templates) :]]
        self._needed = [
            max(1, math.ceil(min_coverage * len(template) - 1e-9))
            for template in self._templates
        ]
        self._max_gap = max_gap
        self._allowances = [
            int(max_insertion_ratio * len(template)) for template in self._templates
        ]
        self._word_counts = np.zeros(
            (len(self._vocabulary), len(templates)), np.float32
        )
        for template_idx, template in enumerate(self._templates):
            np.add.at(self._word_counts[:, template_idx], template, 1)

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return the best-matching license, its coverage and all detected notices for each text."""
        data, offsets = byte_view(texts)
        words = find_words(data, offsets)
        token_ids = (
            pc.index_in(words.vocabulary, value_set=self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        rows = offsets_to_parent_indices(words.offsets)
        matches = [
            match
            for candidate in self._candidates(token_ids, rows)
            for match in self._matches(token_ids, *candidate)
        ]

        selected = []
        is_covered = np.zeros(len(token_ids), bool)
        for match in sorted(matches):
            positions = np.concatenate(
                [np.arange(piece[0], piece[-1] + 1) for piece in match.pieces]
            )
            if not is_covered[positions].any():
                is_covered[positions] = True
                selected.append(match)

        first_words = [match.first for match in selected]
        last_words = [match.last for match in selected]
        byte_offsets = np.stack(
            [
                offsets[rows[first_words]],
                words.starts[first_words],
                words.ends[last_words],
            ]
        )
        text_starts, starts, ends = character_offsets(data, byte_offsets)
        notices = [[] for _ in range(len(texts))]
        for match, start, end in zip(
            selected, starts - text_starts, ends - text_starts
        ):
            notices[rows[match.first]].append(
                (self._licenses[match.template], match.coverage, start, end)
            )
        return pa.array(
            [
                (*row_notices[0][:2], row_notices) if row_notices else (None, 0.0, [])
                for row_notices in notices
            ],
            _SCAN_RESULT_TYPE,
        )

    def _candidates(
        self, token_ids: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield candidate passages as (template index, first word position, last word position, insertion budget).

        Passages with no long gap are also aligned separately, so words from a nearby notice cannot skew the alignment.
        """
        in_vocab_positions = np.flatnonzero(token_ids >= 0)
        for template_idx, passage in self._passages(
            token_ids, rows, in_vocab_positions, self._max_gap
        ):
            yield template_idx, passage[0], passage[-1], 0
        for template_idx, passage in self._passages(
            token_ids, rows, in_vocab_positions, max(self._allowances, default=0)
        ):
            insertion_budget, passage_tokens = (
                self._allowances[template_idx],
                token_ids[passage],
            )
            if insertion_budget > self._max_gap and all(
                token in passage_tokens for token in self._required[template_idx]
            ):
                matching_positions = passage[
                    self._word_counts[passage_tokens, template_idx] > 0
                ]
                for candidate_idx, subpassage in self._passages(
                    token_ids, rows, matching_positions, insertion_budget
                ):
                    if candidate_idx == template_idx:
                        yield template_idx, subpassage[0], subpassage[
                            -1
                        ], insertion_budget

    def _passages(
        self,
        token_ids: np.ndarray,
        rows: np.ndarray,
        positions: np.ndarray,
        max_gap: int,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (template index, passage) pairs where the passage contains enough template words to match.

        A passage is a run of ``positions`` separated by at most ``max_gap`` other words. This word-count prefilter
        never rejects a passage that alignment would accept.
        """
        all_offsets = run_offsets(
            rows[positions], np.cumsum(np.diff(positions, prepend=0) > max_gap + 1)
        )
        for batch_start in range(0, len(all_offsets) - 1, _PASSAGE_BATCH_SIZE):
            offsets = all_offsets[batch_start : batch_start + _PASSAGE_BATCH_SIZE + 1]
            present = np.zeros((len(offsets) - 1, len(self._vocabulary)), np.float32)
            present[
                offsets_to_parent_indices(offsets),
                token_ids[positions[offsets[0] : offsets[-1]]],
            ] = 1
            for passage_idx, template_idx in np.argwhere(
                present @ self._word_counts >= self._needed
            ):
                yield template_idx, positions[
                    offsets[passage_idx] : offsets[passage_idx + 1]
                ]

    def _matches(
        self,
        token_ids: np.ndarray,
        template_idx: int,
        first: int,
        last: int,
        insertion_budget: int,
    ) -> Iterator[_Match]:
        """Yield matches found by aligning a template against overlapping windows of the passage."""
        template = self._templates[template_idx]
        min_aligned = self._needed[template_idx]
        max_span = len(template) * (self._max_gap + 1) + insertion_budget
        windows = [
            (start, min(start + 2 * max_span, last + 1))
            for start in range(first, last + 1, max_span)
        ]
        while windows:
            start, end = windows.pop()
            window_tokens = token_ids[start:end].tolist()
            if len(window_tokens) < min_aligned or not self._required[
                template_idx
            ].issubset(window_tokens):
                continue
            if aligned := [
                start + offset for offset, _ in align(window_tokens, template)
            ]:
                pieces = self._pieces(aligned)
                matches = list(
                    self._joined(token_ids, template_idx, pieces, insertion_budget)
                )
                yield from matches
                consumed = min(matches).pieces if matches else [max(pieces, key=len)]
                windows += [(start, consumed[0][0]), (consumed[-1][-1] + 1, end)]

    def _pieces(self, positions: list[int]) -> list[list[int]]:
        split_points = [
            i
            for i in range(1, len(positions))
            if positions[i] - positions[i - 1] > self._max_gap + 1
        ]
        return [
            positions[start:end]
            for start, end in pairwise([0, *split_points, len(positions)])
        ]

    def _joined(
        self,
        token_ids: np.ndarray,
        template_idx: int,
        pieces: list[list[int]],
        insertion_budget: int,
    ) -> Iterator[_Match]:
        """Yield each run of ``pieces`` that forms a notice, with gaps totalling at most ``insertion_budget`` words."""
        template_length = len(self._templates[template_idx])
        for start in range(len(pieces)):
            aligned, total_gap = [], 0
            for end, piece in enumerate(pieces[start:], start):
                total_gap += piece[0] - aligned[-1] - 1 if aligned else 0
                if total_gap > insertion_budget:
                    break
                aligned += piece
                if len(aligned) >= self._needed[template_idx] and self._required[
                    template_idx
                ].issubset(token_ids[aligned].tolist()):
                    missing = template_length - len(aligned)
                    inserted = aligned[-1] + 1 - aligned[0] - len(aligned) - total_gap
                    cost = (
                        missing
                        + inserted
                        + (end - start) * (self._max_gap if missing else 1)
                        - len(aligned)
                    )
                    yield _Match(
                        cost,
                        aligned[0],
                        template_idx,
                        aligned[-1],
                        len(aligned) / template_length,
                        pieces[start : end + 1],
                    )
