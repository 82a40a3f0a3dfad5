"""Byte-level BPE encoding and decoding, without replaying merges.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that the
pair's bytes encode to those same two tokens. The encoder greedily takes the longest match at each position, found by
an Aho-Corasick automaton, and backtracks to shorter tokens until adjacent tokens are compatible. Each prefix has only
one valid encoding, so failed positions are never revisited and the running time is linear in the text length.

The automaton operates on strings, so bytes are represented as Latin-1 characters.
"""

import base64
import math
from functools import lru_cache
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from dealerlake.llm.arrays import byte_view, from_bytes, lengths_to_offsets
from dealerlake.llm.corpus import add_fields, text_or_empty
from dealerlake.llm.words import CachedWordEncoder
from dealerlake.llm.workers import map_column

# GPT-2 style pre-tokenization: contractions, words, numbers, symbols and whitespace are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODE_BATCH_BYTES = 6 << 20


def encode_texts(
    df: DataFrame,
    rank_file: str | Path,
    text_col: str = "text",
    output_col: str = "ids",
) -> DataFrame:
    """Add a column of token ids, using a rank file with one base64 token and its rank per line.

    Null and empty texts produce no ids. Texts are never truncated, and special token strings are treated as ordinary
    text. Rows are encoded independently, including duplicates, and empty input produces empty output. Existing
    columns are preserved, except that ``output_col`` is overwritten. No shuffle is required.
    """
    ranks = Path(rank_file).read_bytes()
    ids = map_column(
        lambda texts: load_encoding(ranks).encode(texts),
        text_or_empty(text_col),
        "array<int>",
        _ENCODE_BATCH_BYTES,
    )
    return df.withColumn(output_col, ids)


def decode_ids(
    df: DataFrame,
    rank_file: str | Path,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode token ids into a binary column. Nulls decode to empty bytes, and unknown ids raise an error."""
    ranks = Path(rank_file).read_bytes()
    return df.withColumn(
        output_col,
        map_column(
            lambda id_lists: load_encoding(ranks).decode(id_lists),
            F.col(ids_col),
            "binary",
        ),
    )


def encode_and_decode(
    df: DataFrame, rank_file: str | Path, text_col: str = "text"
) -> DataFrame:
    """Add ``ids`` and ``decoded`` as in ``encode_texts`` and ``decode_ids``, using one Python worker per task."""
    ranks = Path(rank_file).read_bytes()

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = load_encoding(ranks).encode(texts)
        return pa.StructArray.from_arrays(
            [ids, load_encoding(ranks).decode(ids)], ["ids", "decoded"]
        )

    result_struct = map_column(
        round_trip,
        text_or_empty(text_col),
        "struct<ids: array<int>, decoded: binary>",
        _ENCODE_BATCH_BYTES,
    )
    return add_fields(df, result_struct, ("ids", "decoded"))


class BytePairEncoding:
    """A BPE tokenizer whose token ids are its zero-based merge ranks."""

    def __init__(self, rank_data: bytes) -> None:
        lines = (line.split() for line in rank_data.splitlines() if line)
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        self._bytes = pa.array(
            [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))], pa.binary()
        )
        self._ids = {
            tokens_by_rank[rank].decode("latin-1"): rank
            for rank in range(len(tokens_by_rank))
        }
        self._lengths = [len(token) for token in self._ids]
        self._shorter = [self._longest_proper_prefix(token) for token in self._ids]
        self._parts: dict[int, tuple[int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in self._ids.items():
            self._automaton.add_word(token, rank)
            if len(token) > 1:
                self._parts[rank] = self._last_merge(token, rank)
                self._merges[self._parts[rank]] = rank
        self._automaton.make_automaton()
        self._compatible = lru_cache(maxsize=1 << 17)(self._stay_apart)
        # This regex engine matches tiktoken's set of Unicode letters; the regex module also includes newer ones.
        self._split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        self._wordwise = CachedWordEncoder(self._encode_words)

    def __len__(self) -> int:
        return len(self._bytes)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return self._wordwise.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        data, token_offsets = byte_view(self._bytes.take(ids.flatten()))
        return from_bytes(
            data,
            token_offsets[
                lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ],
            pa.binary(),
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        ids = [
            [
                token
                for piece, _ in self._split(word)
                for token in self._encode_piece(piece.encode().decode("latin-1"))
            ]
            for word in words
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def _encode_piece(self, piece: str) -> list[int]:
        lengths = self._lengths
        longest_prefix = self._shorter
        is_compatible = self._compatible
        longest_match = [0] * len(piece)
        for last_index, token in self._automaton.iter(piece):
            longest_match[last_index + 1 - lengths[token]] = token

        tokens, failed_positions = [], set()
        start, token = 0, longest_match[0]
        while True:
            end = start + lengths[token]
            if end not in failed_positions and (
                not tokens or is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                if end == len(piece):
                    return tokens
                start, token = end, longest_match[end]
            elif longest_prefix[token] is not None:
                token = longest_prefix[token]
            else:
                failed_positions.add(start)
                token = tokens.pop()
                start -= lengths[token]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undo their merges in reverse order and check that no merge across the boundary would have applied earlier.
        Merges of equal rank apply left to right, so a boundary merge wins a tie only against the right token.
        """
        parts, merges = self._parts, self._merges
        rank_limit = math.inf
        while merges.get((left, right), math.inf) >= rank_limit:
            if left in parts and (left > right or right not in parts):
                rank_limit, left = left, parts[left][1]
            elif right in parts:
                rank_limit, right = right + 1, parts[right][0]
            else:
                return True
        return False

    def _longest_proper_prefix(self, token: str) -> int | None:
        prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
        return next(
            (self._ids[prefix] for prefix in prefixes if prefix in self._ids), None
        )

    def _last_merge(self, token: str, rank: int) -> tuple[int, int]:
        """Return the pair of lower-rank tokens that BPE merges to form this token."""
        left = self._shorter[rank]
        while left is not None:
            right = self._ids.get(token[self._lengths[left] :], rank)
            if left < rank and right < rank and self._stay_apart(left, right):
                return left, right
            left = self._shorter[left]
        raise ValueError(f"Token {rank} is not a merge of two tokens of lower rank")


@lru_cache(maxsize=2)
def load_encoding(rank_data: bytes) -> BytePairEncoding:
    """Build an encoding from the contents of a rank file, cached per worker process."""
    return BytePairEncoding(rank_data)
