"""Tests for spot signature extraction and matching against a brute-force Python reference."""

from itertools import combinations

import pytest
import regex
from pyspark.sql import functions as F

from dealerlake.llm.queries import spot_signature_groups
from dealerlake.llm.spot_matching import group_by_signatures
from dealerlake.llm.spot_signatures import (
    DEFAULT_RULE,
    SpotRule,
    add_signatures,
    as_fingerprint,
    pruned_jaccard_similarity,
)
from dealerlake.session import create_small_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    compute_component_labels,
    create_docs_df,
    generate_text,
    count_python_operators,
    perturb_text,
    table,
    with_extra_columns,
)
from tests.support import collect_tuples


def compute_spot_signatures(text, rule=DEFAULT_RULE):
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    stopwords = {*rule.anchors, *rule.skipped_words}
    signatures = set()

    def build_chain(next_words):
        return tuple(
            next_words[rule.distance - 1 :: rule.distance][: rule.chain_length]
        )

    for i, word in enumerate(words):
        if word in rule.anchors and (
            chain := build_chain([w for w in words[i : i + 100] if w not in stopwords])
        ):
            signatures.add((word, *chain))
    return (
        signatures
        or {
            (word, *build_chain(words[i + 1 : i + 100])) for i, word in enumerate(words)
        }
        or {text or ""}
    )


def jaccard(left, right):
    overlap = len(left & right)
    return overlap / (len(left) + len(right) - overlap)


def brute_force_clusters(texts, threshold):
    signatures = {
        doc_id: compute_spot_signatures(text) for doc_id, text in texts.items()
    }
    edges = [
        pair
        for pair in combinations(signatures, 2)
        if jaccard(signatures[pair[0]], signatures[pair[1]]) >= threshold
    ]
    return sorted(compute_component_labels(signatures, edges).items())


@pytest.mark.parametrize("rule", [DEFAULT_RULE, SpotRule(distance=1, chain_length=2)])
def test_signature_similarity_matches_reference_jaccard(spark, rule):
    base = generate_text(1, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        "the of the",
        base,
        base.upper(),
        base[:300],
        perturb_text(base, 2, 5),
        f"Home | Menu | {base}",
    ]
    pairs = list(combinations([text or "" for text in texts], 2))
    df = create_small_df(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "doc_id int, one string, other string",
    )
    df = add_signatures(add_signatures(df, rule, "one", "a"), rule, "other", "b")
    actual = collect_tuples(
        df.select(
            "doc_id",
            pruned_jaccard_similarity("a", "b"),
            pruned_jaccard_similarity("a", "b", 0.6),
        )
    )
    for (_, exact, pruned), pair in zip(actual, pairs, strict=True):
        smaller, larger = sorted(
            (compute_spot_signatures(text, rule) for text in pair), key=len
        )
        assert exact == jaccard(smaller, larger)
        assert pruned == (exact if len(smaller) / len(larger) >= 0.6 else 0)


def test_fingerprints_edge_case_rows_without_python_udfs(spark):
    long_text = generate_text(3, 100_000)
    docs_df = table(
        spark,
        [
            (1, None),
            (2, ""),
            (3, long_text),
            (3, long_text),
            (4, long_text + " the very last few words"),
            (None, "x"),
        ],
    )
    result_df = add_signatures(
        with_extra_columns(docs_df, "signatures", "words")
    ).withColumn("print", as_fingerprint("signatures"))
    rows = collect_dicts(result_df)
    fingerprints = [row["print"] for row in rows]
    assert (
        fingerprints[0] == fingerprints[1]
        and fingerprints[2] == fingerprints[3] != fingerprints[4]
        and len(fingerprints[5]) == 16
    )
    assert (
        len(fingerprints[2]) == 16 * len(compute_spot_signatures(long_text))
        and rows[0]["words"] == "extra"
        and not count_python_operators(result_df)
    )


def test_clusters_match_brute_force(spark):
    texts = [
        perturb_text(generate_text(cluster, 60 + 40 * cluster), n, n % 9)
        for cluster in range(3)
        for n in range(25)
    ]
    texts += (
        [texts[60][: len(texts[60]) * tenths // 10] for tenths in range(3, 10)]
        + [texts[0]] * 5
        + EDGE_CASE_TEXTS
    )
    docs_df = with_extra_columns(
        create_docs_df(spark, texts), "digest", "signatures", "node"
    )
    null_id_duplicate_df = docs_df.where("doc_id = 0").withColumn("doc_id", F.lit(None))
    actual = collect_tuples(
        group_by_signatures(docs_df.union(null_id_duplicate_df), 0.7)
    )
    assert actual == [(None, 0), *brute_force_clusters(dict(enumerate(texts)), 0.7)]


def test_sample_clusters_match_brute_force(spark, sample, documents):
    assert collect_tuples(spot_signature_groups(spark, sample)) == brute_force_clusters(
        documents, 0.8
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        add_signatures(table(spark, [])).count()
        == group_by_signatures(table(spark, [])).count()
        == 0
    )
