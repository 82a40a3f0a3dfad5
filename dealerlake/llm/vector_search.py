"""Approximate nearest neighbour search by inner product, using beam search over an NN-descent graph.

All queries traverse the graph together, one hop per Spark job. Each hop joins a query's best unexplored nodes to their
neighbours, routes the query to the blocks holding those neighbours' vectors, and merges the scores into its candidate
pool. If the traversal misses the target recall, the search falls back to an exact scan. The graph and the vectors stay
distributed throughout.
"""

import logging
from collections.abc import Iterable, Iterator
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
    offsets_to_parent_indices,
    run_offsets,
)
from dealerlake.llm.corpus import stored
from dealerlake.llm.nn_descent import argsort_unique_by_score, build_graph
from dealerlake.llm.workers import split_batches, map_groups, map_rows
from dealerlake.operators.metering import RowMetrics

log = logging.getLogger(__name__)

_ENTRY_NODES = 16
_MIN_BLOCKS = 16
_BLOCK_VALUES = 1 << 22
_LANE_QUERIES = 1 << 20
_TILE_ROWS = 1 << 11
_TILE_VALUES = 1 << 17

_SCORES_SCHEMA = "query_id bigint, ids array<bigint>, scores array<double>"


def select_valid_vectors(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Return ``id`` and ``vector`` for valid rows, deduplicated by id by keeping the minimum vector.

    A row is invalid if its id is null, or its vector is null, empty, all zeros, or has a null or non-finite component.
    """
    is_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < np.inf, F.lit(False))
    )
    return (
        rows.select(
            F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector")
        )
        .where(
            F.isnotnull("id") & is_finite & F.exists("vector", lambda value: value != 0)
        )
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


class VectorIndex:
    """A graph index for ``k``-nearest-neighbour search over ``select_valid_vectors(rows)``.

    Duplicate vectors share one node, which stores their ``k + 1`` smallest ids. Ties go to the smaller id, so no other
    id could be returned. Only vectors of the most common dimension are indexed. Other columns are ignored.
    """

    def __init__(self, rows: DataFrame, k: int, degree: int = 32) -> None:
        self._k = k
        id_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
        candidates = (
            select_valid_vectors(rows)
            .withColumn("place", id_rank)
            .where(F.col("place") <= k + 1)
        )
        nodes = stored(
            candidates.groupBy("vector").agg(
                F.min("id").alias("node"), F.collect_list("id").alias("members")
            )
        )
        dimension_counts = nodes.groupBy(F.size("vector").alias("length")).count()
        self._length, self._count = dimension_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (0, 0)
        self._nodes = nodes.where(F.size("vector") == self._length)
        self._blocks = max(_MIN_BLOCKS, -(-self._count * self._length // _BLOCK_VALUES))
        self.graph = build_graph(
            self._nodes.drop("members"), max(1, self._count), degree
        )

    def search(
        self,
        queries: DataFrame,
        beam: int = 64,
        hops: range = range(5, 33),
        target_recall: float = 0.95,
        sample_queries: int = 256,
    ) -> DataFrame:
        """Return ``query_id``, one-based ``rank``, ``vec_id`` and ``score`` for each valid query's nearest neighbours.

        A query's own id is excluded. Scores are exact, in double precision, and ties go to the smaller id. Each hop
        expands a query's top ``beam`` unexplored nodes. Recall is measured against brute force on ``sample_queries``
        queries, and the search stops at the first hop count in ``hops`` that reaches ``target_recall``. Until then, the
        beam width and pool size double whenever most queries have an empty frontier. If recall is still too low after
        the last hop, the search falls back to an exact scan of every query against every row. The result is empty if
        there are no queries or no indexed rows.
        """
        if not any(hop in hops for hop in range(1, hops.stop)):
            raise ValueError(
                f"A search needs a rising range with at least one hop, not {hops}"
            )
        queries = select_valid_vectors(queries).where(F.size("vector") == self._length)
        queries = stored(
            queries.selectExpr(
                "id AS query_id", "cast(vector AS array<double>) AS vector"
            )
        )
        num_salts = max(1, -(-queries.count() // _LANE_QUERIES))
        ground_truth = stored(
            self._exact_bars(
                queries.orderBy(F.xxhash64("query_id")).limit(sample_queries)
            )
        )

        pools = self._starts(queries)
        pool_size = 8 * max(beam, self._k)
        for hop in range(1, hops.stop):
            metrics = RowMetrics(
                self._hop(queries, pools, pool_size, beam, num_salts),
                stuck="count_if(size(frontier) = 0)",
            )
            pools = stored(metrics.rows)
            if (
                hop in hops
                and (recall := self._recall(pools, ground_truth)) >= target_recall
            ):
                log.info(
                    "Recall against brute force is %.3f after %d hops, with a beam of %d",
                    recall,
                    hop,
                    beam,
                )
                return self._ranked(queries, pools)
            if 2 * metrics["stuck"] > metrics.count:
                beam, pool_size = 2 * beam, 2 * pool_size
                # Reset the explored set to recover neighbours that were pruned from the smaller pool.
                pools = pools.withColumns(
                    dict.fromkeys(["explored", "frontier"], F.slice("ids", 1, beam))
                )
        log.info(
            "Recall is %.3f after %d hops, short of %s, so all rows are scanned",
            recall,
            hop,
            target_recall,
        )
        return self._ranked(queries, stored(self._scan(queries, pools)))

    def _starts(self, queries: DataFrame) -> DataFrame:
        """Initialize empty pools, seeding each frontier with fixed entry nodes and the query's own node, if indexed."""
        entry_nodes = [
            row.node
            for row in self._nodes.select("node")
            .orderBy(F.xxhash64("node"))
            .take(_ENTRY_NODES)
        ]
        node_lookup = self._nodes.selectExpr(
            "cast(vector AS array<double>) AS vector", "node"
        )
        return queries.join(node_lookup, "vector", "left").select(
            "query_id",
            F.array().cast("array<bigint>").alias("ids"),
            F.array().cast("array<double>").alias("scores"),
            F.array().cast("array<bigint>").alias("explored"),
            F.array_compact(F.array("node", *map(F.lit, entry_nodes))).alias(
                "frontier"
            ),
        )

    def _hop(
        self,
        queries: DataFrame,
        pools: DataFrame,
        pool_size: int,
        beam: int,
        num_salts: int,
    ) -> DataFrame:
        candidates = (
            pools.select("query_id", F.explode("frontier").alias("node"))
            .join(self.graph, "node")
            .groupBy("query_id")
            .agg(
                F.flatten(
                    F.collect_list(F.array_append("neighbours", F.col("node")))
                ).alias("reached")
            )
        )
        unscored = candidates.join(pools, "query_id").join(queries, "query_id")
        unscored = unscored.select(
            "query_id",
            F.pmod(F.xxhash64("query_id"), F.lit(num_salts)).alias("lane"),
            "vector",
            _pool_score_threshold(pool_size),
            F.array_except("reached", "ids").alias("ids"),
        )
        split_requests = partial(_split_by_block, self._blocks)
        requests = map_rows(
            unscored, split_requests, f"{unscored.schema.toDDL()}, block bigint"
        )
        # Hot nodes can cause skew, so queries are salted (the "lane" column) and blocks are replicated for each salt.
        replicated_nodes = self._nodes.select(
            "node",
            "vector",
            _hash_to_block(F.col("node"), self._blocks).alias("block"),
            F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))).alias("lane"),
        )
        scores = (
            requests.unionByName(replicated_nodes, allowMissingColumns=True)
            .repartition("block", "lane")
            .sortWithinPartitions("block", "lane", F.asc_nulls_last("node"))
            .mapInArrow(partial(_score_request_batches, pool_size), _SCORES_SCHEMA)
        )
        return _merge_pools(pools, scores, pool_size, beam)

    def _scan(self, queries: DataFrame, pools: DataFrame) -> DataFrame:
        """Compute exact nearest-neighbour pools with a shuffle-free cross join of query tiles and node tiles.

        Tasks emit only scores high enough to enter a query's current top candidates.
        """
        num_candidates = 2 * self._k
        requests = queries.join(pools, "query_id").select(
            "query_id", "vector", _pool_score_threshold(num_candidates)
        )
        query_tiles = self._tiles(requests, "query_id", queries.count()).toDF("queries")
        node_tiles = self._tiles(
            self._nodes.select("node", "vector"), "node", self._count
        ).toDF("nodes")
        pairs = node_tiles.crossJoin(query_tiles.hint("shuffle_replicate_nl"))
        return _merge_pools(
            pools,
            map_rows(pairs, partial(_score_tiles, num_candidates), _SCORES_SCHEMA),
            num_candidates,
            beam=0,
        )

    def _tiles(self, rows: DataFrame, key: str, count: int) -> DataFrame:
        """Hash-partition the ``count`` rows by ``key`` into tiles small enough for a task to multiply two of them."""
        num_tiles = max(
            1, -(-count // _TILE_ROWS), -(-count * self._length // _TILE_VALUES)
        )
        grouped = rows.groupBy(F.pmod(F.xxhash64(key), F.lit(num_tiles)))
        return stored(
            grouped.agg(F.collect_list(F.struct(*rows.columns)).alias("tile")).select(
                "tile"
            )
        )

    def _exact_bars(self, sample: DataFrame) -> DataFrame:
        """Compute each sampled query's true score cutoff (``bar``) and neighbour count (``wanted``) by brute force."""
        score_batch = partial(_compute_top_scores, sample.toArrow(), self._k + 1)
        scores = map_rows(
            self._nodes.select("vector"), score_batch, "query_id bigint, score double"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"))
        )
        nearest = scores.withColumn("place", rank).where(F.col("place") <= self._k + 1)
        return nearest.groupBy("query_id").agg(
            F.min("score").alias("bar"), F.count("*").cast("int").alias("wanted")
        )

    def _recall(self, pools: DataFrame, ground_truth: DataFrame) -> float:
        """Return the mean recall over the sampled queries, discounting one hit because it may be a self-match."""
        hits_expr = "size(filter(slice(scores, 1, wanted), score -> score >= bar - 1e-12 * abs(bar)))"
        recall_expr = (
            f"if(wanted = 1, {hits_expr}, greatest({hits_expr} - 1, 0) / (wanted - 1))"
        )
        return (
            pools.join(F.broadcast(ground_truth), "query_id")
            .selectExpr(f"coalesce(avg({recall_expr}), 1)")
            .first()[0]
        )

    def _ranked(self, queries: DataFrame, pools: DataFrame) -> DataFrame:
        candidates = pools.join(
            queries.withColumnRenamed("vector", "query"), "query_id"
        ).select(
            "query_id", "query", F.explode(F.slice("ids", 1, 2 * self._k)).alias("node")
        )
        dot_product = "aggregate(zip_with(query, vector, (a, b) -> a * double(b)), 0D, (total, term) -> total + term)"
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return (
            candidates.join(self._nodes, "node")
            .selectExpr(
                "query_id", f"{dot_product} AS score", "explode(members) AS vec_id"
            )
            .where("vec_id <> query_id")
            .select("query_id", rank.alias("rank"), "vec_id", "score")
            .where(F.col("rank") <= self._k)
        )


def _hash_to_block[Nodes: (Column, np.ndarray)](nodes: Nodes, num_blocks: int) -> Nodes:
    """Hash node ids to blocks with one Lehmer generator step, which spreads regular ids the same in Spark and NumPy."""
    prime = 2**31 - 1
    return (nodes % prime + prime) * 950_706_376 % prime % num_blocks


def _pool_score_threshold(pool_size: int) -> Column:
    """Return the minimum score needed to enter a pool's top ``pool_size`` candidates."""
    return F.coalesce(F.get("scores", pool_size - 1), F.lit(-np.inf)).alias("worst")


def _merge_pools(
    pools: DataFrame, scores: DataFrame, pool_size: int, beam: int
) -> DataFrame:
    candidates = pools.drop("frontier").unionByName(scores, allowMissingColumns=True)
    schema = f"{_SCORES_SCHEMA}, explored array<bigint>, frontier array<bigint>"
    return map_groups(
        candidates, ["query_id"], partial(_advance_beam_search, pool_size, beam), schema
    )


def _split_by_block(
    num_blocks: int, queries: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    ids, offsets = list_view(queries["ids"])
    request_keys = offsets_to_parent_indices(offsets) * num_blocks + _hash_to_block(
        ids, num_blocks
    )
    order = np.argsort(request_keys)
    offsets = run_offsets(request_keys[order])
    query_indices, block_ids = np.divmod(request_keys[order][offsets[:-1]], num_blocks)
    requests = (
        queries.drop_columns(["ids"])
        .take(query_indices)
        .append_column("ids", from_values(ids[order], offsets))
    )
    yield requests.append_column("block", pa.array(block_ids))


def _score_request_batches(
    limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer one block's vectors, which must arrive first and sorted by node, then stream and score its requests."""
    buffer = []
    for batch in split_batches(batches):
        is_request = batch["node"].is_null().to_numpy(zero_copy_only=False)
        for start, end in pairwise(
            run_offsets(batch["block"].to_numpy(), batch["lane"].to_numpy(), is_request)
        ):
            rows = batch[start:end]
            if not is_request[start]:
                same_block = buffer and all(
                    buffer[0][key][0] == rows[key][0] for key in ("block", "lane")
                )
                buffer = [*buffer, rows] if same_block else [rows]
                continue
            if buffer:
                block, buffer = pa.concat_batches(buffer), []
                nodes = block["node"].to_numpy()
                vectors = as_matrix(block["vector"])
            yield _score_candidates(rows, nodes, vectors, limit)


def _score_candidates(
    requests: pa.RecordBatch, nodes: np.ndarray, vectors: np.ndarray, limit: int
) -> pa.RecordBatch:
    ids, offsets = list_view(requests["ids"])
    node_indices = nodes.searchsorted(ids)
    scores = np.empty(len(ids))
    top_indices = []
    queries = as_matrix(requests["vector"])
    for query, threshold, (start, end) in zip(
        queries, requests["worst"].to_numpy(), pairwise(offsets)
    ):
        # Unlike a matrix product, einsum sums each row in the same order regardless of position, which preserves ties.
        scores[start:end] = np.einsum(
            "nd,d->n", vectors[node_indices[start:end]], query
        )
        hits = start + np.flatnonzero(scores[start:end] >= threshold)
        top_indices.append(
            hits
            if len(hits) <= limit
            else hits[argsort_unique_by_score(ids[hits], scores[hits])[:limit]]
        )
    results = {
        "ids": as_lists(ids, top_indices),
        "scores": as_lists(scores, top_indices),
    }
    return pa.record_batch({"query_id": requests["query_id"], **results})


def _score_tiles(limit: int, pairs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Prefilter candidates by matrix product, allowing for rounding error, then rescore with ``_score_candidates``."""
    for query_tile, node_tile in zip(pairs["queries"], pairs["nodes"]):
        requests = pa.RecordBatch.from_struct_array(query_tile.values)
        block = pa.RecordBatch.from_struct_array(node_tile.values).sort_by("node")
        queries = as_matrix(requests["vector"])
        nodes = block["node"].to_numpy()
        vectors = as_matrix(block["vector"])
        tolerance = (
            4
            * vectors.shape[1]
            * np.finfo(float).eps
            * (np.abs(queries) @ np.abs(vectors).max(axis=0))
        )
        rows, columns = np.nonzero(
            queries @ vectors.T >= (requests["worst"].to_numpy() - tolerance)[:, None]
        )
        if len(rows):
            offsets = run_offsets(rows)
            requests = requests.take(rows[offsets[:-1]]).append_column(
                "ids", from_values(nodes[columns], offsets)
            )
            yield _score_candidates(requests, nodes, vectors, limit)


def _advance_beam_search(
    pool_size: int, beam: int, batch: pa.RecordBatch, groups: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Merge each query's new scores into its pool and select the top unexplored nodes as its next frontier."""
    (ids, offsets), (scores, _) = list_view(batch["ids"]), list_view(batch["scores"])
    explored, explored_offsets = list_view(batch["explored"])
    pools, visited, frontiers = [], [], []
    for (start, end), (explored_start, explored_end) in zip(
        pairwise(offsets[groups]), pairwise(explored_offsets[groups])
    ):
        pool = (
            start
            + argsort_unique_by_score(ids[start:end], scores[start:end])[:pool_size]
        )
        is_explored = np.isin(ids[pool], explored[explored_start:explored_end])
        pools.append(pool)
        frontiers.append(pool[~is_explored][:beam])
        visited.append(np.concatenate([pool[is_explored], frontiers[-1]]))
    yield pa.record_batch(
        {
            "query_id": batch["query_id"].take(groups[:-1]),
            "ids": as_lists(ids, pools),
            "scores": as_lists(scores, pools),
            "explored": as_lists(ids, visited),
            "frontier": as_lists(ids, frontiers),
        }
    )


def _compute_top_scores(
    sample: pa.Table, count: int, nodes: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    if len(sample):
        scores = (
            as_matrix(sample["vector"].combine_chunks()) @ as_matrix(nodes["vector"]).T
        )
        top_scores = np.sort(scores, axis=1)[:, -count:]
        query_ids = np.repeat(sample["query_id"].to_numpy(), top_scores.shape[1])
        yield pa.record_batch({"query_id": query_ids, "score": top_scores.ravel()})
