"""Self-join a corpus on the Jaccard similarity of word shingles, using an LSH forest.

Identical texts are deduplicated first. The forest's tries are then traversed twice: once with signatures only, to find
the texts that have candidates, and again with just those texts, to verify the candidates exactly. Oversized tries are
split into blocks, and each pair of blocks forms a tile for one task, so no pair is missed and no task has to hold an
entire oversized trie.

Null text is treated as empty, texts without words match each other, and long texts are compared without truncation.
Rows with null or duplicate ids are treated as regular documents, so a repeated row counts as a duplicate. Other columns
do not affect matching, regardless of their names or values. Empty input returns an empty DataFrame.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.llm.arrays import lengths_to_offsets, batch_ranges
from dealerlake.llm.corpus import content_digest, stored, text_or_empty, wrap_columns
from dealerlake.llm.lsh_forest import LABEL_BYTES, Forest, jaccard_matrix
from dealerlake.llm.workers import map_column, map_groups
from dealerlake.operators.graphs import connected_components
from dealerlake.operators.joins import join_dimension

DEFAULT_FOREST = Forest()

_TILE_KEY = ["trie", "low_block", "high_block"]
_TILE_ASSIGNMENT_KEY = [*_TILE_KEY, "block", "tree"]
_PAIR_BATCH_SIZE = 1 << 20


class SimilarityJoin:
    """Near-duplicate detection using an LSH forest over the ``doc_id`` and ``text`` columns of ``docs``.

    Each block holds about ``block_texts`` texts or ``block_bytes`` bytes of text. Neither setting affects the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        forest: Forest = DEFAULT_FOREST,
        block_texts: int = 256,
        block_bytes: int = 3 << 20,
    ) -> None:
        self._docs, self._forest = docs, forest
        self._signed = stored(
            docs.select(
                "doc_id",
                content_digest(text_or_empty()).alias("digest"),
                F.greatest(
                    F.octet_length(text_or_empty()) / block_bytes,
                    F.lit(1 / block_texts),
                ).alias("load"),
                map_column(forest.signatures, text_or_empty(), "binary").alias(
                    "signature"
                ),
            )
        )
        distinct_texts = self._signed.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("load", "signature")),
        )
        self._texts = stored(
            distinct_texts.withColumn("text_id", F.monotonically_increasing_id())
        )

    def pairs(self) -> DataFrame:
        """Return each matching pair of distinct texts once, as ``doc_id``, ``other_id`` and ``jaccard``.

        Each text is identified by its minimum document id.
        """
        id_type = self._texts.schema["doc_id"].dataType.simpleString()
        return self._verify(
            _list_pairs, f"doc_id {id_type}, other_id {id_type}, jaccard double"
        )

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id``, ``class_id`` (minimum id in its cluster) and ``n_links`` (direct match count).

        Matches are counted within each tile instead of emitted as pairs, which avoids quadratic output for large
        clusters.
        """
        return join_dimension(
            self._signed, self._classified_texts(), ["digest"]
        ).select("doc_id", "class_id", "n_links")

    def survivors(self) -> DataFrame:
        """Deduplicate to the row with the minimum id (nulls last) in each cluster, preserving all columns."""
        canonical_digests = (
            self._classified_texts().where("digest = leader").select("digest")
        )
        rows = wrap_columns(
            self._docs,
            digest=content_digest(text_or_empty()),
            order=F.struct(F.isnull("doc_id"), "doc_id"),
        )
        distinct_docs = rows.groupBy("digest").agg(
            F.min_by("row", "order").alias("row")
        )
        return distinct_docs.join(canonical_digests, "digest", "left_semi").select(
            "row.*"
        )

    def _classified_texts(self) -> DataFrame:
        match_stats = stored(
            self._verify(
                _summarize_links, "text_id bigint, root bigint, partners bigint"
            )
        )
        components = connected_components(
            match_stats.selectExpr(
                "string(text_id) AS source", "string(root) AS target"
            )
        )
        match_counts = match_stats.groupBy("text_id").agg(
            F.sum("partners").alias("partners")
        )
        texts = self._texts.join(match_counts, "text_id", "left").selectExpr(
            "digest",
            "doc_id",
            "string(text_id) AS node",
            "copies - 1 + coalesce(partners, 0) AS n_links",
        )
        texts = join_dimension(texts, components, ["node"]).withColumn(
            "component", F.coalesce("component", "node")
        )
        texts = stored(texts)
        canonical_texts = texts.groupBy("component").agg(
            F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias("first")
        )
        canonical_texts = canonical_texts.selectExpr(
            "component", "first.doc_id AS class_id", "first.digest AS leader"
        )
        return stored(
            join_dimension(texts, canonical_texts, ["component"]).select(
                "digest", "class_id", "n_links", "leader"
            )
        )

    def _seats(self) -> DataFrame:
        """Return each text's tile assignments in the tries that contain more than one text."""
        tree_bytes = self._forest.depth * LABEL_BYTES
        prefix_hashes = (
            F.xxhash64(
                F.lit(tree),
                F.substring("signature", tree * tree_bytes + 1, length * LABEL_BYTES),
            )
            for tree, length in enumerate(self._forest.prefix_lengths)
        )
        leaves = self._texts.select(
            "text_id",
            "load",
            F.posexplode(F.array(*prefix_hashes)).alias("tree", "trie"),
        )
        trie_stats = leaves.groupBy("trie").agg(
            F.count("*").alias("texts"), F.expr("ceil(sum(least(load, 1))) AS blocks")
        )
        return (
            leaves.join(stored(trie_stats.where("texts > 1")), "trie")
            .selectExpr(
                "*",
                "pmod(xxhash64(text_id), blocks) AS block",
                "explode(sequence(0L, blocks - 1)) AS other",
            )
            .selectExpr(
                "*",
                "least(block, other) AS low_block",
                "greatest(block, other) AS high_block",
            )
            .select("text_id", *_TILE_ASSIGNMENT_KEY)
        )

    def _walk(self, texts: DataFrame, visitor: Callable, schema: str) -> DataFrame:
        """Shuffle ``texts`` to their assigned tiles and apply ``visitor``, with each tile's rows sorted by trie path."""
        tree_bytes = self._forest.depth * LABEL_BYTES
        trie_path = F.expr(
            f"substring(signature, tree * {tree_bytes} + 1, {tree_bytes})"
        )
        tile_rows = texts.select("*", F.inline("seats")).drop("seats")
        return map_groups(
            tile_rows,
            _TILE_KEY,
            partial(_visit_tiles, visitor, self._forest),
            schema,
            [trie_path],
        )

    def _with_seats(self, assignments: DataFrame) -> DataFrame:
        assignments_by_text = assignments.groupBy("text_id").agg(
            F.collect_list(F.struct(*_TILE_ASSIGNMENT_KEY)).alias("seats")
        )
        return self._texts.join(assignments_by_text, "text_id")

    def _verify(self, visitor: Callable, schema: str) -> DataFrame:
        assignments = self._seats()
        signatures = self._with_seats(assignments).select(
            "text_id", "signature", "seats"
        )
        candidates = stored(
            self._with_seats(
                self._walk(
                    signatures, _assignments_with_candidates, assignments.schema.toDDL()
                )
            )
        )
        contents = self._docs.select(
            content_digest(text_or_empty()).alias("digest"),
            text_or_empty().alias("text"),
        )
        return self._walk(
            candidates.join(contents.dropDuplicates(["digest"]), "digest"),
            visitor,
            schema,
        )


def _visit_tiles(
    visitor: Callable, forest: Forest, rows: pa.RecordBatch, tile_offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Apply ``visitor`` to candidate pairs, batching tiles to bound the number of pairs per call."""
    for first, last in batch_ranges(
        lengths_to_offsets(np.diff(tile_offsets) ** 2), _PAIR_BATCH_SIZE
    ):
        batch, offsets = (
            rows[tile_offsets[first] : tile_offsets[last]],
            tile_offsets[first : last + 1] - tile_offsets[first],
        )
        low_block, high_block, block, tree = (
            batch[name].to_numpy() for name in _TILE_ASSIGNMENT_KEY[1:]
        )
        pairs = np.concatenate(
            list(forest.candidates(batch["signature"], tree, offsets)), axis=1
        )
        # Same-block pairs appear in several tiles. Keep them only in the diagonal tile to avoid double counting.
        yield visitor(
            forest,
            batch,
            offsets,
            pairs[:, np.not_equal(*block[pairs]) | (low_block == high_block)[pairs[0]]],
        )


def _assignments_with_candidates(
    forest: Forest, rows: pa.RecordBatch, tile_offsets: np.ndarray, pairs: np.ndarray
) -> pa.RecordBatch:
    return rows.select(["text_id", *_TILE_ASSIGNMENT_KEY]).filter(
        np.bincount(pairs.ravel(), minlength=len(rows)) > 0
    )


def _filter_similar_pairs(
    forest: Forest, rows: pa.RecordBatch, tile_offsets: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that meet the threshold and their Jaccard similarities."""
    shingles, offsets = forest.shingles(rows["text"])
    pairs = pairs[:, np.argsort(pairs[0], kind="stable")]
    pair_offsets = pairs[0].searchsorted(tile_offsets)
    jaccard = np.zeros(pairs.shape[1])
    for row_start, row_end, pair_start, pair_end in zip(
        tile_offsets, tile_offsets[1:], pair_offsets, pair_offsets[1:]
    ):
        matrix = jaccard_matrix(
            shingles[offsets[row_start] : offsets[row_end]],
            offsets[row_start : row_end + 1] - offsets[row_start],
        )
        jaccard[pair_start:pair_end] = matrix[
            tuple(pairs[:, pair_start:pair_end] - row_start)
        ]
    return pairs[:, jaccard >= forest.threshold], jaccard[jaccard >= forest.threshold]


def _list_pairs(
    forest: Forest, rows: pa.RecordBatch, tile_offsets: np.ndarray, pairs: np.ndarray
) -> pa.RecordBatch:
    (left, right), jaccard = _filter_similar_pairs(forest, rows, tile_offsets, pairs)
    ids = rows["doc_id"]
    return pa.record_batch(
        {"doc_id": ids.take(left), "other_id": ids.take(right), "jaccard": jaccard}
    )


def _summarize_links(
    forest: Forest, rows: pa.RecordBatch, tile_offsets: np.ndarray, pairs: np.ndarray
) -> pa.RecordBatch:
    """Return each matched row's count of matching documents and its connected component root within the tile."""
    edges, _ = _filter_similar_pairs(forest, rows, tile_offsets, pairs)
    sources = edges.ravel()
    targets = edges[::-1].ravel()
    match_counts = np.bincount(
        sources, rows["copies"].to_numpy()[targets], len(rows)
    ).astype(np.int64)
    roots = np.arange(len(rows))
    while (roots[sources] != roots[targets]).any():
        np.minimum.at(roots, roots[sources], roots[targets])
        roots = roots[roots]
    ids = rows["text_id"]
    return pa.record_batch(
        {"text_id": ids, "root": ids.take(roots), "partners": match_counts}
    ).filter(match_counts > 0)
