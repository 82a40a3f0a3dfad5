"""Tests for sequence packing against sequential best-fit decreasing, and for chunking against the tokenizer."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dealerlake.llm import production
from dealerlake.llm.best_fit import plan_best_fit
from dealerlake.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from dealerlake.llm.queries import packed_pieces
from dealerlake.llm.vocabularies import get_tokenizer_path
from dealerlake.session import create_small_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    create_docs_df,
    generate_text,
    table,
    with_extra_columns,
)
from tests.support import collect_tuples


def compute_reference_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidate_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def get_contiguous_loads(placements):
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    return sorted(loads.values())


def compute_reference_chunks(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(tokenizer_name)))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_idx, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_idx, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


@settings(deadline=None, database=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 16), st.integers(1, 12)), st.integers(16, 33))
def test_plan_matches_sequential_best_fit(length_counts, capacity):
    placements = [
        (
            step.first_bin + rank // step.per_bin,
            step.filled + rank % step.per_bin * step.length,
            step.length,
        )
        for step in plan_best_fit(length_counts, capacity)
        for rank in range(step.end_rank - step.first_rank)
    ]
    assert Counter(length for *_, length in placements) == length_counts
    assert get_contiguous_loads(placements) == compute_reference_loads(
        Counter(length_counts).elements(), capacity
    )


def test_plan_size_does_not_grow_with_chunk_count():
    length_counts = dict(
        enumerate(np.random.default_rng(1).integers(1, 10**9, 4096).tolist(), 1)
    )
    assert len(list(plan_best_fit(length_counts, 4096))) < 5 * 4096


@pytest.mark.parametrize("name", [production.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_chunk_token_ids_match_tokenizer(spark, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "a " * 15),
        (21, "a " * 16),
        *[(None, "twice")] * 2,
        (22, generate_text(1, 30_000)),
    ]
    chunks_df = tokenize_and_split(
        with_extra_columns(table(spark, rows), "piece", "ids", "length"),
        get_tokenizer_path(name),
        16,
        1,
    )
    assert Counter(collect_tuples(chunks_df)) == Counter(
        compute_reference_chunks(rows, name, 16)
    )


def test_packs_duplicate_chunks_and_leaves_invalid_lengths_unassigned(spark):
    lengths = [7] * 40 + [3] * 25 + [10, 4, 4, 1]
    rows = [(None, 0, None, length) for length in [*lengths, None, 0, 11]]
    chunks_df = create_small_df(
        spark, rows, "doc_id bigint, piece int, ids binary, length int"
    )
    packed_df = pack_pieces(
        with_extra_columns(chunks_df, "rank", "filled", "offset", "turn"), 10
    )
    placements = collect_tuples(
        packed_df.where("rank = 'extra'"), "sequence_id", "offset", "length"
    )
    assert placements[:3] == [(None, None, None), (None, None, 0), (None, None, 11)]
    assert get_contiguous_loads(placements[3:]) == compute_reference_loads(lengths, 10)


def test_sequences_contain_each_chunk_at_its_offset(spark):
    docs_df = create_docs_df(spark, [generate_text(n, n) for n in range(40)])
    packed_df = pack_pieces(
        tokenize_and_split(
            docs_df, get_tokenizer_path(production.PACKING_TOKENIZER), 64, 1
        ),
        64,
    )
    sequences = {
        row["sequence_id"]: row
        for row in collect_dicts(assemble_sequences(packed_df), "sequence_id")
    }
    for chunk in collect_dicts(packed_df):
        sequence = sequences[chunk["sequence_id"]]
        assert sequence["ids"][4 * chunk["offset"] :].startswith(chunk["ids"])
        assert chunk["offset"] in sequence["offsets"]


def test_written_sequences_match_manifest(spark, tmp_path):
    docs_df = table(
        spark,
        [
            *enumerate(generate_text(n, 150 * n) for n in range(20)),
            (20, None),
            (None, "a"),
            (None, "a"),
        ],
    )
    production.write_training_data(docs_df, str(tmp_path))
    manifest_df, sequences_df = (
        spark.read.parquet(str(tmp_path / f"{name}.parquet"))
        for name in ("pieces", "sequences")
    )
    assert collect_tuples(manifest_df) == collect_tuples(
        production.build_packing_manifest(docs_df)
    )
    written_chunks = [
        (
            row["sequence_id"],
            start,
            end - start,
            zlib.crc32(row["ids"][4 * start : 4 * end]),
        )
        for row in collect_dicts(sequences_df, "sequence_id")
        for start, end in zip(
            row["offsets"], [*row["offsets"][1:], len(row["ids"]) // 4]
        )
    ]
    assert written_chunks == collect_tuples(
        manifest_df, "sequence_id", "offset", "length", "ids_crc32"
    )


def test_empty_input_returns_no_rows(spark):
    assert production.build_packing_manifest(table(spark, [])).count() == 0


def test_sample_packing_matches_sequential_best_fit(spark, sample, documents):
    rows = collect_tuples(packed_pieces(spark, sample))
    expected = compute_reference_chunks(
        documents.items(), production.PACKING_TOKENIZER, 4096
    )
    assert [row[:5] for row in rows] == sorted(
        (*chunk, zlib.crc32(ids)) for *chunk, ids in expected
    )
    placements = [
        (sequence_id, offset, length)
        for _, _, _, length, _, sequence_id, offset in rows
    ]
    assert get_contiguous_loads(placements) == compute_reference_loads(
        [length for *_, length in placements], 4096
    )
