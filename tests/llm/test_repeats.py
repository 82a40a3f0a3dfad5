"""Tests for exact substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealerlake.llm.minimizers import find_segments
from dealerlake.llm.queries import repeated_bytes
from dealerlake.llm.repeats import find_repeats, remove_repeats
from dealerlake.llm.suffix_arrays import longest_previous_factors
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    create_docs_df,
    generate_text,
    perturb_text,
    table,
    with_extra_columns,
)
from tests.support import collect_tuples


def brute_force_spans(texts, window_size, keep_first):
    texts = [(text or "").encode() for text in texts]

    def hash_windows(text):
        return (
            hash(text[pos : pos + window_size])
            for pos in range(len(text) - window_size + 1)
        )

    counts = Counter(
        window_hash for text in texts for window_hash in hash_windows(text)
    )
    seen = set()
    result = []
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for pos, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                if window_hash in seen or not keep_first:
                    duplicate_mask[pos : pos + window_size] = b"x" * window_size
                seen.add(window_hash)
        result.append([run.span() for run in re.finditer(b"x+", duplicate_mask)])
    return result


def spans(repeats_df):
    return [
        [(span["start"], span["end"]) for span in row["spans"]]
        for row in collect_dicts(repeats_df, "doc_id", "text")
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 200]), min_size=6, max_size=60), st.integers(1, 6)
)
def test_longest_previous_factors(values, depth):
    suffixes = [
        bytes(values[pos : pos + depth]) for pos in range(len(values) - depth + 1)
    ]
    lengths, sources = longest_previous_factors(
        np.array(values, np.uint8), np.arange(len(suffixes)), depth
    )
    for pos, (suffix, length, source) in enumerate(zip(suffixes, lengths, sources)):
        assert length == max(
            (len(commonprefix([suffix, previous])) for previous in suffixes[:pos]),
            default=0,
        )
        assert (
            not length or source < pos and suffixes[source][:length] == suffix[:length]
        )


@pytest.mark.parametrize("anchor_length", [1, 5, 9, 16])
def test_each_window_is_assigned_once_and_equal_windows_share_minimizer(anchor_length):
    data = np.random.default_rng(1).integers(0, 2, 70_000, np.uint8)
    offsets = np.array([0, 5, 21, 21, 40_000, 70_000])
    segments = find_segments(data, offsets, 16, anchor_length)
    minimizer_by_window = {}
    assigned_positions = []
    for start, count, minimizer in zip(segments.first, segments.count, segments.anchor):
        for pos in range(start, start + count):
            assert (
                minimizer_by_window.setdefault(
                    data[pos : pos + 16].tobytes(), minimizer
                )
                == minimizer
            )
            assigned_positions.append(pos)
    assert assigned_positions == [
        5,
        *range(21, 40_000 - 15),
        *range(40_000, 70_000 - 15),
    ]


@pytest.mark.parametrize("keep_first", [True, False])
def test_spans_match_brute_force(spark, keep_first):
    passage = generate_text(1, 150).replace("é", "e")
    texts = [
        f"{generate_text(n + 10, n * 7)}<{n}{passage[: 197 + n]}{n}>{generate_text(n + 30, 20)}"
        for n in range(6)
    ]
    texts += [
        f"[{passage[300:499]}]",
        f"({passage[550:750]})",
        passage,
        perturb_text(passage, 1, 2),
        generate_text(2, 60) * 2,
    ]
    texts += [
        "a" * 200,
        "b" * 201,
        "xyz" * 500 + "!" + "xyz" * 70,
        "é" * 333,
        *EDGE_CASE_TEXTS,
    ]
    repeats_df = find_repeats(create_docs_df(spark, texts), keep_first=keep_first)
    assert spans(repeats_df) == brute_force_spans(texts, 200, keep_first)


@pytest.mark.parametrize("keep_first", [True, False])
def test_splits_skewed_buckets_without_losing_matches(spark, keep_first):
    rng = random.Random(3)
    texts = [
        "".join(
            rng.choices(["a", "b", "a shared line"], [9, 9, 1], k=rng.randint(0, 60))
        )
        for _ in range(150)
    ]
    repeats_df = find_repeats(
        create_docs_df(spark, texts),
        min_length=20,
        keep_first=keep_first,
        bucket_segments=8,
    )
    assert spans(repeats_df) == brute_force_spans(texts, 20, keep_first)


def test_matches_across_chunk_boundaries_in_long_text(spark):
    long_text = generate_text(4, 100_000).replace("é", "e")
    texts = [long_text, f"<{long_text[2**19 - 100 : 2**19 + 100]}>", "z" * 1_200_000]
    assert spans(find_repeats(create_docs_df(spark, texts))) == [
        [],
        [(1, 201)],
        [(1, 1_200_000)],
    ]


@pytest.mark.parametrize("keep_first", [True, False])
def test_handles_duplicate_rows_and_null_ids(spark, keep_first):
    text_a, text_b = (
        generate_text(seed, 80).replace("é", "e")[:300] for seed in (5, 6)
    )
    docs_df = with_extra_columns(
        table(spark, [(1, text_a), (1, text_a), (9, text_b), (None, text_b)]),
        "doc",
        "check",
        "row",
        "spans",
    )
    first_spans = [] if keep_first else [(0, 300)]
    assert spans(find_repeats(docs_df, keep_first=keep_first)) == [
        first_spans,
        first_spans,
        first_spans,
        [(0, 300)],
    ]


def test_removal_preserves_first_occurrence_character_boundaries_and_other_columns(
    spark,
):
    passage = generate_text(7, 60)
    docs_df = with_extra_columns(
        create_docs_df(spark, [f"á{passage}é", f"š{passage}è!", passage, None, ""]),
        "spans",
        "bytes",
    )
    rows = collect_dicts(remove_repeats(docs_df))
    assert [row["text"] for row in rows] == [f"á{passage}é", "šè!", "", None, ""]
    assert list(rows[0]) == docs_df.columns and rows[0]["spans"] == "extra"


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(table(spark, [])).count() == 0


def test_report_matches_brute_force(spark, sample, documents):
    expected = []
    for (doc_id, text), duplicate_spans in zip(
        documents.items(), brute_force_spans(documents.values(), 200, False)
    ):
        deduped = bytearray(text.encode())
        for start, end in reversed(duplicate_spans):
            del deduped[start:end]
        size = len(text.encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(deduped),
                len(duplicate_spans),
                hashlib.sha256(deduped).hexdigest(),
            )
        )
    assert collect_tuples(repeated_bytes(spark, sample)) == sorted(expected)
