"""Document toxicity scoring and toxic sentence detection."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealerlake.llm.arrays import (
    character_offsets,
    from_values,
    offsets_to_parent_indices,
)
from dealerlake.llm.corpus import add_fields, stored, text_or_empty
from dealerlake.llm.noisy_or import NoisyOrModel, fit_noisy_or, split_sentences
from dealerlake.llm.workers import map_column
from dealerlake.operators.joins import union_all

THRESHOLD = 0.5

_PREDICTION_SCHEMA = "struct<score: double, offending: array<struct<start: bigint, end: bigint, score: double>>>"


def is_held_out(num_folds: int = 5) -> Column:
    """Return whether ``doc_id`` is in the holdout fold, which is excluded from training and used for evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(False)
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = 3000,
    sample_bytes: int = 8 << 20,
    l1_penalty: float = 0.2,
) -> NoisyOrModel:
    """Train the sentence-level model on documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Training uses a deterministic sample of full texts, capped per class at ``sample_documents`` documents and
    ``sample_bytes`` bytes. Texts larger than a quarter of ``sample_bytes`` are excluded. Sample weights restore the
    original class proportions. ``l1_penalty`` is the L1 regularization strength.

    Null labels and ids, labels with no matching document and empty texts are ignored. Duplicates count once, and a
    document or text with conflicting labels is treated as toxic. With no toxic examples, the model always scores 0.
    """
    valid_labels = stored(
        labels.where(F.col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    class_counts = dict(valid_labels.groupBy("toxic").count().collect())
    sampled_labels = union_all(
        valid_labels.where(F.col("toxic") == toxic)
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_documents)
        for toxic in (False, True)
    )
    window = Window.partitionBy("toxic").orderBy(F.xxhash64("text"))
    sample = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .where(F.octet_length("text").between(1, sample_bytes // 4))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumns(
            {
                "bytes": F.sum(F.octet_length("text")).over(window),
                "texts": F.count("*").over(window),
            }
        )
        .where((F.col("bytes") <= sample_bytes) & (F.col("texts") <= sample_documents))
        .toArrow()
        .sort_by("text")
    )
    toxic = sample["toxic"].to_numpy()
    weights = np.where(
        toxic,
        *(
            class_counts.get(label, 0) / max(1, np.sum(toxic == label))
            for label in (True, False)
        )
    )
    return fit_noisy_or(
        sample["text"].combine_chunks(),
        toxic,
        weights / weights.min(initial=np.inf),
        l1_penalty,
    )


def score_toxicity(
    docs: DataFrame, model: NoisyOrModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that at least one sentence is toxic, and the ``offending`` sentence spans.

    ``offending`` lists the sentences that individually reach the threshold, each with its ``score`` and zero-based
    ``start`` and ``end`` code point offsets. Texts are not truncated; those with no words, including null and empty
    ones, score 0. Rows are processed independently, including duplicates, and empty input gives empty output. Existing
    columns are preserved, including nulls, unless they share a name with an output column. Does not shuffle.
    """
    return add_fields(docs, _prediction_column(model, text), ("score", "offending"))


def drop_toxic(docs: DataFrame, model: NoisyOrModel, text: str = "text") -> DataFrame:
    """Keep only the rows that ``score_toxicity`` would score below the threshold, without modifying them."""
    return docs.where(_prediction_column(model, text)["score"] < THRESHOLD)


def _prediction_column(model: NoisyOrModel, text: str) -> Column:
    return map_column(
        partial(_predict_batch, model), text_or_empty(text), _PREDICTION_SCHEMA
    )


def _predict_batch(model: NoisyOrModel, texts: pa.Array) -> pa.StructArray:
    sentences = split_sentences(texts)
    hazards = model.hazards(sentences)
    doc_indices = offsets_to_parent_indices(sentences.offsets)
    probs = -np.expm1(-hazards)
    flagged = np.flatnonzero(probs >= THRESHOLD)
    byte_offsets = sentences.cuts[
        np.stack([sentences.offsets[doc_indices[flagged]], flagged, flagged + 1])
    ]
    doc_starts, starts, ends = character_offsets(sentences.data, byte_offsets)
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts, probs[flagged]],
        ["start", "end", "score"],
    )
    scores = 1 - np.exp(-np.bincount(doc_indices, hazards, len(texts)))
    offending = from_values(spans, flagged.searchsorted(sentences.offsets))
    return pa.StructArray.from_arrays([scores, offending], ["score", "offending"])
