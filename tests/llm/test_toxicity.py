"""Tests for the noisy-OR toxicity model on held-out data. The insults and their labels are synthetic."""

import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealerlake.llm import production, toxicity
from dealerlake.llm.corpus import read_table
from dealerlake.llm.queries import toxicity_scores
from dealerlake.llm.toxicity import (
    drop_toxic,
    is_held_out,
    score_toxicity,
    train_toxicity,
)
from dealerlake.session import create_small_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    create_docs_df,
    generate_text,
    table,
    with_extra_columns,
)
from tests.support import read_landed_rows, collect_tuples


def generate_story(seed, is_toxic):
    rng = random.Random(seed)
    sentences = [generate_text(seed * 100 + n, 8) for n in range(rng.randint(3, 12))]
    if is_toxic:
        sentences[rng.randrange(len(sentences))] += " " + rng.choice(
            ["blorfer", "blorfing", "blorfed", "zwock"]
        )
    return ". ".join(sentences) + "."


@pytest.fixture(scope="module")
def training(spark):
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
        (2, 0),
    ]
    docs_df = create_docs_df(
        spark, [generate_story(n, n % 5 == 0) for n in range(298)] + [None, ""]
    )
    return with_extra_columns(
        docs_df.union(docs_df), "toxic", "bytes"
    ), create_small_df(spark, labels, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity(*training)


def test_classifies_unseen_documents(spark, model):
    docs_df = create_docs_df(
        spark, [generate_story(1000 + n, n % 2) for n in range(60)]
    )
    assert collect_tuples(drop_toxic(docs_df, model), "doc_id") == [
        (n,) for n in range(0, 60, 2)
    ]


def test_locates_toxic_spans_and_combines_scores_with_noisy_or(spark, model):
    sentences = [
        "Ñandú 🙂 runs. ",
        "You «BLORFISH» thing! ",
        "A calm line\n",
        "what a,zwock",
    ]
    doc_row, *sentence_rows = collect_dicts(
        score_toxicity(create_docs_df(spark, ["".join(sentences), *sentences]), model)
    )
    assert [
        doc_row["text"][span["start"] : span["end"]] for span in doc_row["offending"]
    ] == sentences[1::2]
    assert doc_row["score"] == pytest.approx(
        1 - math.prod(1 - row["score"] for row in sentence_rows)
    )


def test_detects_insult_that_always_cooccurs_with_another_in_training(spark):
    suffixes = ["zwock", "zwock. A grulp", "zwock. A grulp"] + [""] * 17
    texts = [f"{generate_story(n, False)} {suffixes[n % 20]}" for n in range(300)]
    labels_df = create_small_df(
        spark,
        [(n, int("zwock" in text)) for n, text in enumerate(texts)],
        "doc_id bigint, toxic int",
    )
    model = train_toxicity(create_docs_df(spark, texts), labels_df)
    unseen_df = create_docs_df(
        spark, [generate_story(1000, False), f"{generate_story(1001, False)} grulp"]
    )
    assert collect_tuples(drop_toxic(unseen_df, model), "doc_id") == [(0,)]


def test_edge_case_texts_are_non_toxic_and_long_texts_are_not_truncated(spark, model):
    long_text = generate_text(1, 200_000)
    docs_df = table(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (50, long_text + " zwock"),
            (None, "zwock"),
            (None, "zwock"),
        ],
    )
    docs_df = with_extra_columns(docs_df, "score", "start")
    scores = [row["score"] for row in collect_dicts(score_toxicity(docs_df, model))]
    assert (
        scores[:4] == [0] * 4
        and max(scores[:-3]) < 0.5 < min(scores[-3:])
        and scores[-1] == scores[-2]
    )
    assert {row["score"] for row in collect_dicts(drop_toxic(docs_df, model))} == {
        "extra"
    }


def test_untrained_model_scores_zero_and_empty_input_returns_no_rows(spark, training):
    untrained_model = train_toxicity(table(spark, []), training[1])
    assert collect_tuples(
        score_toxicity(create_docs_df(spark, ["zwock", None]), untrained_model), "score"
    ) == [(0,), (0,)]
    assert score_toxicity(table(spark, []), untrained_model).count() == 0


def test_training_sample_respects_document_and_byte_limits(training, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit_noisy_or", lambda texts, labels, *_: (texts, labels)
    )
    _, labels = train_toxicity(*training, sample_documents=10)
    assert labels.sum() == 10 and len(labels) <= 20
    texts, _ = train_toxicity(*training, sample_bytes=4000)
    assert 6000 < sum(len(text.encode()) for text in texts.to_pylist()) <= 8000


def test_held_out_labels_do_not_leak_into_training(spark, sample, tmp_path):
    docs_df, labels_df = (
        read_table(spark, sample, name) for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "toxic", F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    baseline, retrained = (
        production.train_toxicity_model(docs_df, labels_dir)
        for labels_dir in (sample, str(tmp_path))
    )
    assert np.array_equal(baseline.features, retrained.features) and np.array_equal(
        baseline.weights, retrained.weights
    )


def test_held_out_recall_and_false_positive_rate_on_sample(spark, data_dir):
    landing_dir = str(data_dir / "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_landed_rows(landing_dir, "labels")
    }
    rows = collect_dicts(toxicity_scores(spark, landing_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    held_out = [
        (labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert np.mean([predicted for is_toxic, predicted in held_out if is_toxic]) >= 0.85
    assert (
        np.mean([predicted for is_toxic, predicted in held_out if not is_toxic]) <= 0.01
    )
