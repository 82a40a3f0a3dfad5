"""Encode chat transcripts as token ids with a loss mask, and decode them.

A turn is ``<|im_start|>role\\ntext<|im_end|>\\n``. Its segments are encoded separately and the markers are inserted
as reserved ids, so no token spans a mask boundary and input text cannot inject a marker. Control strings in roles
and texts are also escaped, which keeps the transcript unambiguous when it is rendered as a string.
"""

import re
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.llm.arrays import from_values, list_view, lengths_to_offsets, ranges
from dealerlake.llm.byte_pairs import load_encoding
from dealerlake.llm.corpus import add_fields, stored, text_or_empty
from dealerlake.llm.workers import map_column
from dealerlake.operators.ranking import add_row_numbers

START_MARKER = "<|im_start|>"
END_MARKER = "<|im_end|>"

_TOKENS_DDL = "struct<input_ids: array<int>, loss_mask: array<boolean>>"
_TRANSCRIPT = pa.struct(
    {
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
        "formatted": pa.string(),
    }
)


def escape(text: str) -> str:
    """Escape control strings by adding a backslash between each ``<`` and ``|`` separated by zero or more backslashes."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Reverse ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    """Escape a role, including backslashes and newlines, so that it stays on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(
        r"\\([\\n])", lambda match: "\n" if match[1] == "n" else "\\", unescape(role)
    )


@dataclass(frozen=True)
class ChatTemplate:
    """A BPE vocabulary and loss mask settings.

    The first three ids after the vocabulary are reserved for the end-of-text token and the start and end markers.
    """

    ranks: bytes = field(repr=False)
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end_marker: bool = False

    @classmethod
    def from_file(cls, rank_file: str | Path, **options) -> Self:
        """Create a template from a byte-level BPE rank file."""
        return cls(Path(rank_file).read_bytes(), **options)

    @property
    def marker_ids(self) -> tuple[int, int]:
        """The token ids of a turn's start and end markers."""
        vocab_size = len(load_encoding(self.ranks))
        return vocab_size + 1, vocab_size + 2

    def assemble(self, conversations: pa.ListArray) -> pa.StructArray:
        """Encode each list of turns as ``input_ids`` and ``loss_mask``."""
        encode = load_encoding(self.ranks).encode
        roles, texts = (
            conversations.flatten().field(name).to_pylist() for name in ("role", "text")
        )
        marker_offsets = np.arange(len(roles) + 1)
        start_marker, end_marker = (
            (np.full(len(roles), marker_id), marker_offsets)
            for marker_id in self.marker_ids
        )
        header = list_view(
            encode(pa.array([_escape_role(role) + "\n" for role in roles]))
        )
        content = list_view(encode(pa.array([escape(text) for text in texts])))
        segments = [
            start_marker,
            header,
            content,
            end_marker,
            list_view(encode(pa.array(["\n"] * len(roles)))),
        ]

        lengths = np.stack([np.diff(offsets) for _, offsets in segments], axis=1)
        segment_offsets = lengths_to_offsets(lengths.ravel())
        starts = segment_offsets[:-1].reshape(lengths.shape).T
        ids = np.empty(segment_offsets[-1], np.int32)
        for (values, _), segment_starts, segment_lengths in zip(
            segments, starts, lengths.T
        ):
            ids[ranges(segment_starts, segment_lengths)] = values

        _, _, content_start, content_end, marker_end = starts[
            :, [role in self.trained_roles for role in roles]
        ]
        mask_deltas = np.zeros(len(ids), np.int8)
        mask_deltas[content_start] += 1
        mask_deltas[marker_end if self.train_on_end_marker else content_end] -= 1
        mask = np.cumsum(mask_deltas, dtype=np.int8).astype(bool)

        offsets = segment_offsets[
            lengths_to_offsets(conversations.value_lengths().to_numpy()) * len(segments)
        ]
        columns = [from_values(ids, offsets), from_values(mask, offsets)]
        return pa.StructArray.from_arrays(columns, ["input_ids", "loss_mask"])

    def read(self, tokenized: pa.StructArray) -> pa.StructArray:
        """Decode each row into ``turns``, ``loss_text`` and ``formatted``, using only its token ids and loss mask."""
        ids, offsets = list_view(tokenized.field("input_ids"))
        mask, _ = list_view(tokenized.field("loss_mask"))
        starts, ends = (
            np.flatnonzero(ids == marker_id) for marker_id in self.marker_ids
        )
        turn_offsets = np.append(starts, len(ids))
        is_text = ~np.isin(ids, self.marker_ids)
        in_turn = np.zeros(len(ids), bool)
        in_turn[ranges(starts, ends - starts)] = True

        def decode_per_turn(token_mask: np.ndarray) -> list[str]:
            id_lists = from_values(
                ids[token_mask & is_text],
                lengths_to_offsets(token_mask & is_text)[turn_offsets],
            )
            return (
                load_encoding(self.ranks).decode(id_lists).cast(pa.string()).to_pylist()
            )

        bodies = decode_per_turn(in_turn)
        turns = [
            (_unescape_role(role), unescape(text))
            for role, text in (body.split("\n", 1) for body in bodies)
        ]
        loss_texts = [unescape(text) for text in decode_per_turn(mask)]
        rendered_turns = [
            START_MARKER + body + END_MARKER + suffix
            for body, suffix in zip(bodies, decode_per_turn(~in_turn))
        ]
        rows = [
            (
                turns[start:end],
                "".join(loss_texts[start:end]),
                "".join(rendered_turns[start:end]),
            )
            for start, end in pairwise(starts.searchsorted(offsets))
        ]
        return pa.array(rows, _TRANSCRIPT)


def format_conversations(
    turns: DataFrame, template: ChatTemplate, part_turns: int = 128
) -> DataFrame:
    """Group rows of ``turn``, ``role`` and ``text`` by ``conv_id`` and encode them as ``input_ids`` and ``loss_mask``.

    Each conversation produces one row with ``part`` 0. Conversations with more than ``part_turns`` turns are split
    into multiple parts without dropping turns, so that no task has to hold an arbitrarily large conversation.

    Null roles and texts are treated as empty, and texts are never truncated. Turns are sorted by ``turn`` (nulls
    last), then by role and text; duplicate rows count as separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    sort_cols = [F.isnull("turn").alias("unnumbered"), "turn"]
    entries_df = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.struct(
            *sort_cols,
            text_or_empty("role").alias("role"),
            text_or_empty().alias("text"),
        ).alias("entry"),
    )
    long_conversations_df = stored(
        entries_df.groupBy("conversation")
        .count()
        .where(F.col("count") > part_turns)
        .drop("count")
    )
    numbered_df = add_row_numbers(
        entries_df.join(long_conversations_df, "conversation", "left_semi"),
        ["conversation"],
        ["entry"],
    )
    parts_df = (
        entries_df.join(long_conversations_df, "conversation", "left_anti")
        .withColumn("part", F.lit(0))
        .unionByName(
            numbered_df.selectExpr(
                "conversation", "entry", f"(position - 1) DIV {part_turns} AS part"
            )
        )
        .groupBy("conversation.conv_id", "part")
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    )
    broadcast_template = turns.sparkSession.sparkContext.broadcast(template)
    tokens = map_column(
        lambda entries: broadcast_template.value.assemble(entries),
        F.col("entries"),
        _TOKENS_DDL,
    )
    return add_fields(parts_df, tokens, ("input_ids", "loss_mask")).drop("entries")


def read_conversations(tokenized_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode ``input_ids`` and ``loss_mask``, adding the ``turns``, ``loss_text`` and ``formatted`` columns."""
    broadcast_template = tokenized_df.sparkSession.sparkContext.broadcast(template)
    transcript = map_column(
        lambda batch: broadcast_template.value.read(batch),
        F.struct("input_ids", "loss_mask"),
        _TRANSCRIPT,
    )
    return add_fields(tokenized_df, transcript, _TRANSCRIPT.names)
