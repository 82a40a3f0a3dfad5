"""Tests for the LSH Forest similarity join against brute-force pairwise Jaccard similarity."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from dealerlake.llm.lsh_forest import Forest
from dealerlake.llm.queries import near_duplicate_classes
from dealerlake.llm.similarity_join import SimilarityJoin
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    compute_component_labels,
    create_docs_df,
    generate_text,
    perturb_text,
    table,
    with_extra_columns,
)
from tests.support import collect_tuples

BORDERLINE_TEXT = " ".join(f"w{n}" for n in range(14))
TEXTS = [
    *(
        perturb_text(generate_text(cluster, 150), n, n % 4)
        for cluster in range(3)
        for n in range(40)
    ),
    *(f"{generate_text(50, 100)} {generate_text(100 + n, 2 * n)}" for n in range(30)),
    BORDERLINE_TEXT,
    BORDERLINE_TEXT.upper().replace(" ", " \n "),
    BORDERLINE_TEXT.removesuffix(" w12 w13"),
    "again and again " * 30,
    "again and again " * 3,
    *EDGE_CASE_TEXTS,
]


def brute_force_similar_pairs(texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").lower().split()
        shingles[doc_id] = {
            hash(tuple(words[i : i + 5])) for i in range(max(1, len(words) - 4))
        }
    overlaps = {
        (left, right): len(shingles[left] & shingles[right])
        for left, right in combinations(sorted(shingles), 2)
    }
    jaccard = {
        (left, right): n / (len(shingles[left]) + len(shingles[right]) - n)
        for (left, right), n in overlaps.items()
    }
    return {
        pair: similarity for pair, similarity in jaccard.items() if similarity >= 0.8
    }


def brute_force_clusters(texts):
    edges = list(brute_force_similar_pairs(texts))
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return sorted(
        (doc_id, label, degrees[doc_id])
        for doc_id, label in compute_component_labels(texts, edges).items()
    )


@pytest.mark.parametrize(
    "threshold, recall", [(0.5, 0.99), (0.8, 0.9999), (0.95, 0.999), (1, 0.9)]
)
def test_uses_longest_prefixes_that_meet_target_recall(threshold, recall):
    lengths = Forest(threshold, recall).prefix_lengths
    assert 1 - math.prod(1 - threshold**length for length in lengths) >= recall
    assert (
        min(lengths) == 8
        or 1 - math.prod(1 - threshold ** (length + 1) for length in lengths) < recall
    )


def test_rejects_unreachable_recall(spark):
    with pytest.raises(ValueError, match="cannot reach"):
        SimilarityJoin(
            create_docs_df(spark, ["a"]), Forest(threshold=0.1, trees=2)
        ).classes()


@pytest.mark.parametrize("shingles", [10, 200])
def test_collision_rate_at_threshold_meets_target_recall(shingles):
    forest = Forest(recall=0.99)
    signatures = []
    for num_words in (shingles + 4, shingles * 4 // 5 + 4):
        texts = pa.array(
            [
                " ".join(f"{pair_id}-{n}" for n in range(num_words))
                for pair_id in range(3000)
            ]
        )
        signatures.append(
            np.frombuffer(
                b"".join(forest.signatures(texts).to_pylist()), "<u2"
            ).reshape(3000, 24, 8)
        )
    common_prefix_lengths = np.cumprod(signatures[0] == signatures[1], axis=2).sum(
        axis=2
    )
    assert (common_prefix_lengths >= forest.prefix_lengths).any(axis=1).mean() >= 0.985


@pytest.mark.parametrize("block_texts", [256, 5])
def test_clusters_and_degrees_match_brute_force(spark, block_texts):
    join = SimilarityJoin(create_docs_df(spark, TEXTS), block_texts=block_texts)
    assert collect_tuples(join.classes()) == brute_force_clusters(
        dict(enumerate(TEXTS))
    )


def test_returns_each_similar_pair_of_distinct_texts_once(spark):
    texts = [text or "" for text in TEXTS]
    expected = brute_force_similar_pairs({texts.index(text): text for text in texts})
    pairs_df = SimilarityJoin(create_docs_df(spark, TEXTS), block_texts=16).pairs()
    actual = collect_tuples(
        pairs_df, "least(doc_id, other_id)", "greatest(doc_id, other_id)", "jaccard"
    )
    assert actual == sorted((*pair, jaccard) for pair, jaccard in expected.items())


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    long_text = generate_text(8, 150_000)
    short_text = generate_text(9, 100)
    rows = [
        (3, long_text),
        (2, perturb_text(long_text, 1, 99)),
        (4, long_text[: len(long_text) // 2]),
        (None, short_text),
        (6, short_text),
        (6, short_text),
    ]
    rows += [(6, "another text"), (None, "no id"), (7, None), (8, ""), (9, " ")]
    docs_df = with_extra_columns(
        table(spark, rows), "digest", "row", "order", "signature", "load"
    )
    deduplicated = collect_dicts(SimilarityJoin(docs_df).survivors(), "doc_id", "text")
    assert Counter((row["doc_id"], row["text"]) for row in deduplicated) == Counter(
        rows[i] for i in (1, 2, 4, 6, 7, 8)
    )
    assert (
        list(deduplicated[0]) == docs_df.columns
        and deduplicated[0]["digest"] == "extra"
    )


def test_empty_input_returns_no_rows(spark):
    assert SimilarityJoin(table(spark, [])).classes().count() == 0


def test_sample_clusters_match_brute_force(spark, sample, documents):
    assert collect_tuples(
        near_duplicate_classes(spark, sample)
    ) == brute_force_clusters(documents)
