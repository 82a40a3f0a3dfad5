"""Tests for backtracking BPE, using tiktoken's merge-based encoder as the reference."""

import base64
import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from dealerlake.llm import production
from dealerlake.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairEncoding,
    decode_ids,
    encode_texts,
    load_encoding,
)
from dealerlake.llm.queries import token_round_trip
from dealerlake.llm.vocabularies import get_tokenizer_path
from dealerlake.llm.words import CachedWordEncoder
from dealerlake.session import create_small_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    generate_text,
    table,
    with_extra_columns,
)
from tests.support import collect_tuples


def build_reference_encoder(tokenizer_name):
    lines = map(
        bytes.split, get_tokenizer_path(tokenizer_name).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        tokenizer_name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(
    scope="module", params=[production.BYTE_PAIR_RANKS, "byte_bpe_50k.tiktoken"]
)
def assert_exact(request):
    encoding = load_encoding(get_tokenizer_path(request.param).read_bytes())
    ref_encode = build_reference_encoder(request.param)

    def assert_matches_reference(texts):
        ids = encoding.encode(pa.array(texts))
        assert [
            text
            for text, actual in zip(texts, ids.to_pylist())
            if actual != ref_encode(text)
        ][:3] == []
        assert encoding.decode(ids).to_pylist() == [text.encode() for text in texts]

    return assert_matches_reference


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | st.text("aest'. ,\n\t  é1"), min_size=1, max_size=4))
def test_encoding_matches_reference_for_arbitrary_text(assert_exact, texts):
    assert_exact(texts)


def test_unicode_pretokenization_matches_reference(assert_exact):
    code_points = [cp for cp in range(0x34000) if not 0xD800 <= cp < 0xE000]
    assert_exact(
        [f"{chr(cp)}'s  {chr(cp)}" for cp in code_points if cp < 0x3100 or cp % 5 == 0]
    )


def test_long_pretokens_encode_in_linear_time(assert_exact):
    assert_exact(
        [
            "a" * 30_001,
            "ab" * 9_000,
            "=" * 20_003,
            " " * 9_000,
            generate_text(1, 5_000).replace(" ", ""),
        ]
    )


def test_rejects_token_unreachable_by_merges():
    tokens = [bytes([byte]) for byte in range(256)] + [b"abc"]
    with pytest.raises(ValueError, match="not a merge"):
        BytePairEncoding(
            b"\n".join(
                b"%s %d" % (base64.b64encode(token), rank)
                for rank, token in enumerate(tokens)
            )
        )


def test_full_word_cache_does_not_affect_results():
    def encode_as_bytes(words):
        return pa.array([list(word.encode()) for word in words], pa.list_(pa.int32()))

    encoder = CachedWordEncoder(encode_as_bytes, max_bytes=500)
    for seed in range(20):
        texts = [generate_text(seed % 7, 50), "", generate_text(seed, 20)]
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            list(text.encode()) for text in texts
        ]


def test_edge_case_rows_round_trip(spark):
    ranks_path = get_tokenizer_path(production.BYTE_PAIR_RANKS)
    ref_encode = build_reference_encoder(production.BYTE_PAIR_RANKS)
    docs_df = table(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, "twice"),
            (None, "twice"),
            (99, generate_text(2, 2_000) * 600),
        ],
    )
    rows = collect_dicts(
        decode_ids(
            encode_texts(
                with_extra_columns(docs_df, "ids", "decoded", "tokens"), ranks_path
            ),
            ranks_path,
        )
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3 and rows[0]["tokens"] == "extra"
    assert all(
        (row["ids"], row["decoded"])
        == (ref_encode(row["text"] or ""), (row["text"] or "").encode())
        for row in rows
    )


def test_handles_null_ids_and_empty_input(spark):
    ranks_path = get_tokenizer_path(production.BYTE_PAIR_RANKS)
    ids_df = create_small_df(spark, [(None,), ([None, 0],)], "ids array<int>")
    assert collect_tuples(decode_ids(ids_df, ranks_path), "decoded") == [
        (b"",),
        (b"!",),
    ]
    assert (
        decode_ids(encode_texts(table(spark, []), ranks_path), ranks_path).count() == 0
    )


def test_round_trip_report_matches_reference(spark, sample, documents):
    ref_encode = build_reference_encoder(production.BYTE_PAIR_RANKS)
    expected = []
    for doc_id, text in documents.items():
        ids = ref_encode(text)
        digests = (
            hashlib.sha256(content.encode()).hexdigest()
            for content in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_tuples(token_round_trip(spark, sample)) == sorted(expected)
