"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024). The steps are ``tokenize_and_split``,
``pack_pieces`` and ``assemble_sequences``. Token ids are stored as binary, four bytes each, little-endian.
"""

from collections.abc import Callable
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dealerlake.llm.arrays import (
    from_bytes,
    from_values,
    list_view,
    lengths_to_offsets,
    ranges,
)
from dealerlake.llm.best_fit import Placement, plan_best_fit
from dealerlake.llm.corpus import (
    number_in_hash_order,
    stored,
    text_or_empty,
    unwrap_columns,
    wrap_columns,
)
from dealerlake.llm.words import CachedWordEncoder
from dealerlake.llm.workers import map_column
from dealerlake.session import create_small_df

_ID_BYTES = 4
_ENCODE_BATCH_BYTES = 6 << 20


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str | Path, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split it into pieces of ``capacity`` tokens plus a remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``. Null
    or empty text yields one piece containing only ``end_id``. Every row is treated as a document, even with a null or
    duplicate id. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    split_batch = partial(
        _tokenize_and_split_batch,
        definition=Path(tokenizer_path).read_text(encoding="utf-8"),
        capacity=capacity,
        end_id=end_id,
    )
    pieces = map_column(
        split_batch, text_or_empty(), "array<binary>", _ENCODE_BATCH_BYTES
    )
    return docs.select("doc_id", F.posexplode(pieces).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        F.expr(f"length(ids) DIV {_ID_BYTES}").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    identity: tuple[str, ...] = ("doc_id", "piece", "ids"),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` using global best-fit decreasing bin packing on ``length``.

    The result matches a sequential run regardless of partitioning. Only the length histogram, at most ``capacity``
    rows, is collected to the driver. Each piece is then joined to the plan on its rank among pieces of equal length,
    ordered by a hash of the ``identity`` columns. Duplicate rows are packed separately. Both output columns are null
    if the length is null, non-positive or greater than ``capacity``. Empty input returns an empty DataFrame. Other
    columns are preserved unless their names collide with an output column.
    """
    length = (
        F.when(F.col("length").between(1, capacity), F.col("length"))
        .otherwise(0)
        .cast("bigint")
    )
    keyed_pieces = stored(
        wrap_columns(pieces, length=length, turn=F.xxhash64(*identity))
    )
    length_counts = dict(
        keyed_pieces.where("length > 0").groupBy("length").count().collect()
    )
    plan_schema = ", ".join(f"{name} bigint" for name in Placement._fields)
    plan = create_small_df(
        pieces.sparkSession, plan_best_fit(length_counts, capacity), plan_schema
    )
    pieces_with_plan = number_in_hash_order(
        keyed_pieces, "length", "turn", "rank"
    ).join(
        F.broadcast(plan.withColumnRenamed("length", "planned_length")),
        F.expr("length = planned_length AND rank >= first_rank AND rank < end_rank"),
        "left",
    )
    placement_columns = {
        "sequence_id": F.expr("first_bin + (rank - first_rank) DIV per_bin"),
        "offset": F.expr("filled + (rank - first_rank) % per_bin * length"),
    }
    return unwrap_columns(pieces_with_plan, placement_columns)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, token ``ids`` and the ``offsets`` where attention must reset."""
    return packed.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sort_array(F.collect_list("offset")).alias("offsets"),
    )


def _tokenize_and_split_batch(
    texts: pa.Array, definition: str, capacity: int, end_id: int
) -> pa.ListArray:
    ids, offsets = list_view(_load_tokenizer(definition)(texts))
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
    offsets = offsets + np.arange(len(offsets))
    piece_counts = -(-np.diff(offsets) // capacity)
    piece_starts = (
        np.repeat(offsets[:-1], piece_counts)
        + ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    )
    pieces = from_bytes(
        ids.view(np.uint8), np.append(piece_starts, len(ids)) * _ID_BYTES, pa.binary()
    )
    return from_values(pieces, lengths_to_offsets(piece_counts))


@lru_cache(maxsize=2)
def _load_tokenizer(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a batch encoder once per worker process, caching token ids per word if that gives identical output."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = partial(tokenizer.encode, add_special_tokens=False)

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [encode(text).ids for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    def encode_words(words: list[str]) -> pa.ListArray:
        encoded = encode(" ".join(words))
        token_starts = np.array([start for start, _ in encoded.offsets], np.int64)
        word_starts = lengths_to_offsets(np.array([len(word) + 1 for word in words]))
        return from_values(
            np.array(encoded.ids, np.int32), token_starts.searchsorted(word_starts)
        )

    return (
        CachedWordEncoder(encode_words).encode
        if _separates_words(tokenizer)
        else encode_texts
    )


def _separates_words(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer drops whitespace and splits periods and commas from letters."""
    pre_tokens = (
        tokenizer.pre_tokenizer.pre_tokenize_str(" a,\nb.  c")
        if tokenizer.pre_tokenizer is not None
        else []
    )
    added_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return [word for word, _ in pre_tokens] == ["a", ",", "b", ".", "c"] and set(
        added_chars
    ).isdisjoint(" \n.,")
