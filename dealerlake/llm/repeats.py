"""Exact substring deduplication using longest previous factor (LPF) arrays.

Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022), build one suffix array on one machine.
Here suffixes are partitioned into buckets by the anchor of their first ``min_length`` bytes (see ``minimizers``), so
all suffixes sharing that prefix are in the same bucket. Each bucket gets its own suffix array, and a suffix whose LPF
is at least ``min_length`` starts a duplicate. Hashes are used only for bucketing; matching compares the actual bytes.

Segments with a unique anchor are dropped before the shuffle. Skewed anchors are salted across several buckets, and
their suffixes with no earlier match in the same bucket go through another pass with a longer, more selective anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealerlake.llm.arrays import (
    byte_view,
    from_bytes,
    lengths_to_offsets,
    batch_ranges,
    ranges,
    run_offsets,
)
from dealerlake.llm.corpus import stored, text_or_empty, unwrap_columns, wrap_columns
from dealerlake.llm.minimizers import find_consecutive_duplicates, find_segments
from dealerlake.llm.suffix_arrays import longest_previous_factors
from dealerlake.llm.workers import map_column, map_groups, map_rows
from dealerlake.operators.joins import union_all

# Documents are keyed by id and text hash. This key also defines the corpus order.
_DOCUMENT_KEY = ["doc", "check"]
_CHUNK_KEY = [*_DOCUMENT_KEY, "start"]

# A byte range in a document. If ``bytes`` is set, it still needs matching; if null, it is marked for removal.
_RANGES_SCHEMA = "doc bigint, check bigint, start bigint, end bigint, bytes binary"

_WINDOWS_PER_CHUNK = 1 << 19
_SUFFIX_BATCH_SIZE = 1 << 16
_BATCH_BYTES = 1 << 20


def find_repeats(
    docs: DataFrame,
    min_length: int = 200,
    keep_first: bool = True,
    bucket_segments: int = 1024,
) -> DataFrame:
    """Add ``spans``, the maximal duplicate ranges of each ``text``, as ``start`` and ``end`` UTF-8 byte offsets.

    A duplicate is a substring of ``min_length`` bytes that also starts earlier in the corpus, or anywhere else if
    ``keep_first`` is false. It may overlap its match but never crosses a document boundary. The corpus is ordered by
    integer ``doc_id``, nulls last, with ties broken by text hash. ``bucket_segments`` must be at least 2; it bounds
    memory per task and does not affect the result.

    Null, empty and short texts have no spans; long texts are split across tasks. Rows with the same id and text get
    the same spans: they count as one document if ``keep_first`` is true, and as duplicates of each other otherwise.
    Empty input returns an empty DataFrame. Other columns, null or not, are preserved unless named ``spans``.
    """
    key_columns = {
        "doc": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)),
        "check": F.xxhash64(text_or_empty(), F.isnull("doc_id")),
    }
    keyed_docs = wrap_columns(docs, **key_columns, bytes=text_or_empty().cast("binary"))
    eligible_docs = keyed_docs.drop("row").where(F.length("bytes") >= min_length)
    chunks = eligible_docs.selectExpr(
        *_DOCUMENT_KEY,
        "bytes",
        f"explode(sequence(0L, length(bytes) - {min_length}, {_WINDOWS_PER_CHUNK})) AS start",
    ).withColumn(
        "bytes",
        F.expr(
            f"substring(bytes, int(start) + 1, {_WINDOWS_PER_CHUNK + min_length - 1})"
        ),
    )

    ranges_by_pass = []
    n_anchor_positions = min_length - min_length // 4
    while chunks is not None:
        duplicate_ranges, chunks = _SuffixMatchPass(
            min_length, min_length - n_anchor_positions + 1, keep_first, bucket_segments
        ).run(chunks)
        ranges_by_pass.append(duplicate_ranges)
        n_anchor_positions = -(-n_anchor_positions // 8)
    docs_with_spans = keyed_docs.drop("bytes").join(
        _merge_ranges(union_all(ranges_by_pass)), _DOCUMENT_KEY, "left"
    )
    return unwrap_columns(docs_with_spans, {"spans": F.coalesce("spans", F.array())})


def deduplicated_bytes() -> Column:
    """Return ``text`` as bytes with its ``spans`` removed. The result may contain partial UTF-8 characters."""
    return _without_spans(pa.binary())


def remove_repeats(
    docs: DataFrame, min_length: int = 200, keep_first: bool = True
) -> DataFrame:
    """Remove the spans detected by ``find_repeats`` from ``text``, preserving all rows and columns.

    Characters only partly inside a span are kept. Null text stays null, and fully duplicated text becomes empty.
    """
    docs_with_spans = find_repeats(
        wrap_columns(docs, doc_id=F.col("doc_id"), text=F.col("text")),
        min_length,
        keep_first,
    )
    return unwrap_columns(
        docs_with_spans,
        {"text": F.when(F.isnotnull("text"), _without_spans(pa.string()))},
    )


@dataclass(frozen=True)
class _SuffixMatchPass:
    """A single pass that partitions suffixes into buckets and finds matches within each bucket."""

    window: int
    anchor_length: int
    keep_first: bool
    bucket_segments: int

    def run(self, chunks: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the duplicate ranges and the chunks for the next pass (``None`` if no further pass is needed)."""
        anchors = map_rows(
            chunks,
            self._anchors,
            "anchor bigint, doc bigint, check bigint, start bigint, at int",
        )
        anchor_stats = stored(
            anchors.groupBy("anchor")
            .agg(
                F.count("*").alias("uses"),
                *(F.first(name).alias(name) for name in (*_CHUNK_KEY, "at")),
            )
            .where(f"uses = 1 OR uses > {self.bucket_segments}")
            .groupBy(
                *_CHUNK_KEY,
                "uses",
                F.expr("if(uses > 1, anchor, NULL)").alias("anchor"),
            )
            .agg(F.collect_list("at").alias("lone"))
        )
        skewed_anchors = stored(
            anchor_stats.where("uses > 1").selectExpr(
                "anchor", f"ceil(uses / {self.bucket_segments}) AS salts"
            )
        )
        distinct_chunks = chunks.groupBy(*_CHUNK_KEY).agg(
            F.first("bytes").alias("bytes"), F.count("*").alias("copies")
        )
        annotated_chunks = distinct_chunks.join(
            anchor_stats.where("uses = 1").select(*_CHUNK_KEY, "lone"),
            _CHUNK_KEY,
            "left",
        )
        segments = (
            map_rows(
                annotated_chunks, self._segments, f"{_RANGES_SCHEMA}, anchor bigint"
            )
            .join(skewed_anchors, "anchor", "left")
            .withColumn(
                "salt",
                F.coalesce(
                    F.pmod(F.xxhash64(*_CHUNK_KEY), F.col("salts")) + 1, F.lit(0)
                ),
            )
            .drop("salts")
        )
        match_results = stored(
            map_groups(segments, ["anchor", "salt"], self._match, _RANGES_SCHEMA)
        )
        pending_chunks = (
            None
            if skewed_anchors.isEmpty()
            else match_results.where("bytes IS NOT NULL")
        )
        return match_results.where("bytes IS NULL").drop("bytes"), pending_chunks

    def _anchors(self, chunks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = byte_view(chunks["bytes"])
        segments = find_segments(data, offsets, self.window, self.anchor_length)
        segments = segments.where(
            ~find_consecutive_duplicates(data, segments, self.window)
        )
        occurrences = (
            chunks.select(_CHUNK_KEY)
            .take(segments.row)
            .add_column(0, "anchor", pa.array(segments.anchor))
        )
        yield occurrences.append_column(
            "at", pa.array(segments.at - offsets[segments.row], pa.int32())
        )

    def _segments(self, chunks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield segments with a non-unique anchor, then the ranges already known to be duplicates."""
        data, offsets = byte_view(chunks["bytes"])
        segments = find_segments(data, offsets, self.window, self.anchor_length)
        repeats_previous = find_consecutive_duplicates(data, segments, self.window)
        unique_anchor_offsets = (
            np.repeat(offsets[:-1], chunks["lone"].value_lengths().fill_null(0))
            + chunks["lone"].flatten()
        )
        candidates = segments.where(
            ~repeats_previous & ~np.isin(segments.at, unique_anchor_offsets)
        )
        for begin, end in batch_ranges(
            lengths_to_offsets(candidates.count + self.window), _BATCH_BYTES
        ):
            row_indices, starts, window_counts, _, anchors = candidates.where(
                slice(begin, end)
            )
            range_batch = self._ranges(
                chunks,
                row_indices,
                starts - offsets[row_indices],
                window_counts,
                with_bytes=True,
            )
            yield range_batch.append_column("anchor", pa.array(anchors))

        is_duplicate = repeats_previous
        if not self.keep_first:
            is_duplicate = (
                repeats_previous
                | np.roll(repeats_previous, -1)
                | (chunks["copies"].to_numpy()[segments.row] > 1)
            )
        range_batch = self._runs(
            chunks,
            np.diff(offsets) - self.window + 1,
            np.repeat(is_duplicate, segments.count),
        )
        yield range_batch.append_column(
            "anchor",
            pa.array(range_batch["doc"].to_numpy() ^ range_batch["check"].to_numpy()),
        )

    def _match(
        self, buckets: pa.RecordBatch, _: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        yield buckets.filter(buckets["bytes"].is_null()).select(
            [*_CHUNK_KEY, "end", "bytes"]
        )
        buckets = buckets.drop_null()
        all_window_counts = (
            buckets["end"].to_numpy() - buckets["start"].to_numpy() - self.window + 1
        )
        bounds = run_offsets(buckets["anchor"].to_numpy(), buckets["salt"].to_numpy())
        for first, last in batch_ranges(
            lengths_to_offsets(all_window_counts)[bounds], _SUFFIX_BATCH_SIZE
        ):
            segments = buckets[bounds[first] : bounds[last]].sort_by(
                [(name, "ascending") for name in _CHUNK_KEY]
            )
            window_counts = (
                segments["end"].to_numpy()
                - segments["start"].to_numpy()
                - self.window
                + 1
            )
            is_copy, is_source = self._copies_and_sources(segments, window_counts)
            yield self._runs(
                segments,
                window_counts,
                is_copy if self.keep_first else is_copy | is_source,
            )
            is_salted = np.repeat(segments["salt"].to_numpy() > 0, window_counts)
            if is_salted.any():
                yield self._runs(
                    segments, window_counts, is_salted & ~is_copy, with_bytes=True
                )

    def _copies_and_sources(
        self, segments: pa.RecordBatch, window_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the suffixes that have an earlier match and of those that are the source of a match.

        ``segments`` must be in corpus order. A segment identical to an earlier one is a full duplicate, so only the
        first occurrence is included in the suffix sort.
        """
        content_ids = segments["bytes"].dictionary_encode().indices.to_numpy()
        _, first_indices, occurrence_counts = np.unique(
            content_ids, return_index=True, return_counts=True
        )
        is_copy = np.repeat(
            first_indices[content_ids] != np.arange(len(content_ids)), window_counts
        )
        is_source = np.repeat(occurrence_counts[content_ids] > 1, window_counts)

        anchors = segments["anchor"].to_numpy()[first_indices]
        _, bucket_ids, bucket_sizes = np.unique(
            anchors, return_inverse=True, return_counts=True
        )
        if len(candidates := np.sort(first_indices[bucket_sizes[bucket_ids] > 1])):
            data, offsets = byte_view(segments["bytes"])
            lengths, sources = longest_previous_factors(
                data,
                ranges(offsets[candidates], window_counts[candidates]),
                self.window,
            )
            suffixes = ranges(
                lengths_to_offsets(window_counts)[candidates], window_counts[candidates]
            )
            is_copy[suffixes[lengths == self.window]] = True
            is_source[suffixes[sources[lengths == self.window]]] = True
        return is_copy, is_source

    def _runs(
        self,
        rows: pa.RecordBatch,
        window_counts: np.ndarray,
        window_mask: np.ndarray,
        with_bytes: bool = False,
    ) -> pa.RecordBatch:
        """Return a range for each run of windows selected by ``window_mask``, given the per-row ``window_counts``."""
        offsets = lengths_to_offsets(window_counts)
        run_bounds = np.union1d(run_offsets(window_mask), offsets)
        run_mask = window_mask[run_bounds[:-1]]
        run_starts = run_bounds[:-1][run_mask]
        row_indices = offsets.searchsorted(run_starts, "right") - 1
        return self._ranges(
            rows,
            row_indices,
            run_starts - offsets[row_indices],
            np.diff(run_bounds)[run_mask],
            with_bytes,
        )

    def _ranges(
        self,
        rows: pa.RecordBatch,
        row_indices: np.ndarray,
        window_starts: np.ndarray,
        window_counts: np.ndarray,
        with_bytes: bool,
    ) -> pa.RecordBatch:
        """Return the byte ranges spanned by ``window_counts`` windows from ``window_starts`` in the selected rows."""
        starts = rows["start"].to_numpy()[row_indices] + window_starts
        lengths = window_counts + self.window - 1
        content = pa.nulls(len(row_indices), pa.binary())
        if with_bytes:
            data, offsets = byte_view(rows["bytes"])
            content = from_bytes(
                data[ranges(offsets[row_indices] + window_starts, lengths)],
                lengths_to_offsets(lengths),
                pa.binary(),
            )
        key_columns = {name: rows[name].take(row_indices) for name in _DOCUMENT_KEY}
        return pa.record_batch(
            {**key_columns, "start": starts, "end": starts + lengths, "bytes": content}
        )


def _merge_ranges(duplicate_ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into a sorted ``spans`` array per document."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicate_ranges.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(doc_window))
        .groupBy(*_DOCUMENT_KEY, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _without_spans(kind: pa.DataType) -> Column:
    return map_column(
        partial(_remove_spans_batch, kind=kind),
        F.struct(text_or_empty().alias("text"), "spans"),
        kind,
    )


def _remove_spans_batch(rows: pa.StructArray, kind: pa.DataType) -> pa.Array:
    data, offsets = byte_view(rows.field("text"))
    spans = rows.field("spans").flatten()
    span_counts = rows.field("spans").value_lengths().to_numpy()
    starts, ends = (
        np.repeat(offsets[:-1], span_counts) + spans.field(name).to_numpy()
        for name in ("start", "end")
    )
    if kind == pa.string():
        is_continuation_byte = np.append(data >> 6 == 2, False)
        for _ in range(3):
            starts = starts + is_continuation_byte[starts]
            ends = ends - is_continuation_byte[ends]
        ends = np.maximum(starts, ends)
    lengths = np.diff(
        np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    return from_bytes(
        retained_bytes,
        offsets - lengths_to_offsets(ends - starts)[lengths_to_offsets(span_counts)],
        kind,
    )
