"""Build an approximate k-nearest-neighbour graph by inner product using NN-descent.

Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity Measures" (2011). A
neighbour of a neighbour is likely to be a neighbour. Each iteration runs a local join over every node's forward and
reverse neighbours, and nodes keep their best candidates. Vectors are joined to neighbourhoods rather than to pairs, so
an iteration shuffles about ``2 * degree`` vectors per node for ``2 * degree ** 2`` comparisons.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealerlake.llm.arrays import (
    as_lists,
    as_matrix,
    from_values,
    list_view,
    lengths_to_offsets,
)
from dealerlake.llm.corpus import stored
from dealerlake.llm.workers import map_groups
from dealerlake.operators.joins import union_all
from dealerlake.operators.metering import RowMetrics

# Many local joins find the same good candidates for a node, so each join emits only the top few per node.
_CANDIDATES_PER_JOIN = 12

_CANDIDATES_SCHEMA = "node bigint, ids array<bigint>, scores array<double>"


def build_graph(
    nodes: DataFrame, count: int, degree: int = 32, tolerance: float = 0.02
) -> DataFrame:
    """Return ``node`` and ``neighbours`` for each of the ``count`` rows of ``nodes`` (``node``, ``vector``).

    ``neighbours`` holds the ``degree`` nearest neighbours found, plus up to ``degree`` nearest reverse neighbours. The
    graph is initialized from random buckets and converges when an iteration updates at most a ``tolerance`` fraction of
    the edges. Convergence is guaranteed because an edge is only ever replaced by a better one.
    """
    num_buckets = -(-count // (2 * degree))
    initial_buckets = F.array(
        *(
            F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(num_buckets)) * 2 + seed
            for seed in range(2)
        )
    )
    members = nodes.select(
        "*", F.explode(initial_buckets).alias("host"), F.lit(-np.inf).alias("worst")
    )
    members = members.withColumns({"asks": F.lit(True), "new": F.lit(True)})
    graph, num_updates = _descend(nodes, members, degree, degree)

    worst_score = F.coalesce(F.get("scores", degree - 1), F.lit(-np.inf)).alias("worst")
    iteration = 0
    while num_updates > tolerance * count * degree:
        members = _sample_neighbourhoods(graph, degree, iteration).join(
            graph.select("node", "vector", worst_score), "node"
        )
        graph, num_updates = _descend(
            graph.drop("new"), members, degree, _CANDIDATES_PER_JOIN
        )
        iteration += 1

    reverse_neighbours = _top_k_per_key(
        _explode_edges(graph), "other", [F.desc("score"), F.asc("node")], degree
    )
    reverse_neighbours = reverse_neighbours.groupBy(F.col("other").alias("node")).agg(
        F.collect_list("node").alias("inward")
    )
    all_neighbours = F.array_union("ids", F.coalesce("inward", "ids")).alias(
        "neighbours"
    )
    return stored(
        graph.join(reverse_neighbours, "node", "left").select("node", all_neighbours)
    )


def argsort_unique_by_score(ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the index of each ID's first occurrence, sorted by descending score and then by ID."""
    _, first_indices = np.unique(ids, return_index=True)
    return first_indices[np.argsort(-scores[first_indices], kind="stable")]


def _explode_edges(graph: DataFrame) -> DataFrame:
    return graph.select("node", F.inline(F.arrays_zip("ids", "scores", "new"))).toDF(
        "node", "other", "score", "new"
    )


def _top_k_per_key(
    rows: DataFrame, key: str, order: list[Column], count: int
) -> DataFrame:
    """Return the top ``count`` rows per key. Spark also limits before the shuffle, reducing skew from hot keys."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return (
        rows.withColumn("place", row_number)
        .where(F.col("place") <= count)
        .drop("place")
    )


def _sample_neighbourhoods(graph: DataFrame, degree: int, iteration: int) -> DataFrame:
    """Build each ``host`` node's neighbourhood: itself, its neighbours and a fresh sample of its reverse neighbours.

    Only the host and its reverse neighbours request candidates (``asks``), so a node receives at most ``degree + 1``
    candidate lists regardless of its in-degree.
    """
    reverse_edges = (
        _explode_edges(graph)
        .drop("score")
        .withColumn("draw", F.hash("node", "other", F.lit(iteration)))
    )
    reverse_edges = _top_k_per_key(
        reverse_edges, "other", [F.asc("draw"), F.asc("node")], degree
    )
    return union_all(
        [
            graph.selectExpr("node AS host", "node", "true AS asks", "false AS new"),
            _explode_edges(graph).selectExpr(
                "node AS host", "other AS node", "false AS asks", "new"
            ),
            reverse_edges.selectExpr("other AS host", "node", "true AS asks", "new"),
        ]
    )


def _local_join(
    max_candidates: int, members: pa.RecordBatch, group_offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``max_candidates`` candidates for each query node in each neighbourhood.

    Candidates must outscore the node's worst neighbour. Pairs with no ``new`` member are treated as already compared.
    """
    vectors = as_matrix(members["vector"])
    nodes, worst_scores, is_query, is_new = (
        members[name].to_numpy(zero_copy_only=False)
        for name in ("node", "worst", "asks", "new")
    )
    counts, ids, scores = [], [], []
    for start, end in pairwise(group_offsets):
        query_rows = start + np.flatnonzero(is_query[start:end])
        new_first = start + np.argsort(~is_new[start:end])
        candidate_rows = new_first[np.unique(nodes[new_first], return_index=True)[1]]
        similarities = vectors[query_rows] @ vectors[candidate_rows].T
        similarities[
            (nodes[query_rows, None] == nodes[candidate_rows])
            | ~(is_new[query_rows, None] | is_new[candidate_rows])
        ] = -np.inf
        top_indices = np.argsort(-similarities, axis=1)[:, :max_candidates]
        similarities = np.take_along_axis(similarities, top_indices, axis=1)
        is_better = similarities > worst_scores[query_rows, None]
        counts.append(is_better.sum(axis=1))
        ids.append(nodes[candidate_rows][top_indices[is_better]])
        scores.append(similarities[is_better])
    offsets = lengths_to_offsets(np.concatenate(counts))
    candidates = {
        "ids": from_values(np.concatenate(ids), offsets),
        "scores": from_values(np.concatenate(scores), offsets),
    }
    yield pa.record_batch({"node": nodes[is_query], **candidates})


def _descend(
    graph: DataFrame, members: DataFrame, degree: int, max_candidates: int
) -> tuple[DataFrame, int]:
    """Run one iteration. Return each node's top ``ids``, ``scores`` and ``new`` flags, and the number of new edges."""
    candidates = map_groups(
        members, ["host"], partial(_local_join, max_candidates), _CANDIDATES_SCHEMA
    ).where("size(ids) > 0")
    neighbour_lists = graph.unionByName(candidates, allowMissingColumns=True)
    schema = f"{_CANDIDATES_SCHEMA}, new array<boolean>, {graph.select('vector').schema.toDDL()}"
    merged = map_groups(
        neighbour_lists,
        ["node"],
        partial(_merge_candidates, degree),
        schema,
        order=[F.isnull("vector")],
    )
    metrics = RowMetrics(
        merged, renewed="coalesce(sum(size(array_remove(new, false))), 0)"
    )
    return stored(metrics.rows), metrics["renewed"]


def _merge_candidates(
    degree: int, batch: pa.RecordBatch, groups: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Merge each node's current neighbours with its candidates and keep the top ``degree``.

    Each group must start with the node's own row (vector and current neighbours), followed by its candidate rows.
    """
    (ids, offsets), (scores, _) = list_view(batch["ids"]), list_view(batch["scores"])
    is_candidate = np.repeat(
        batch["vector"].is_null().to_numpy(zero_copy_only=False), np.diff(offsets)
    )
    top_indices = [
        start + argsort_unique_by_score(ids[start:end], scores[start:end])[:degree]
        for start, end in pairwise(offsets[groups])
    ]
    top_neighbours = {
        name: as_lists(values, top_indices)
        for name, values in (("ids", ids), ("scores", scores), ("new", is_candidate))
    }
    node_rows = batch.take(groups[:-1])
    yield pa.record_batch(
        {"node": node_rows["node"], **top_neighbours, "vector": node_rows["vector"]}
    )
