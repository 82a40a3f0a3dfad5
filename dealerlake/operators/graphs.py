"""Graph algorithms implemented as iterative joins and partial aggregations.

Node IDs are strings and are compared lexicographically. Each iteration is materialized to shared scratch
storage, and its convergence metrics are collected during that write.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.operators.joins import join_dimension, union_all
from dealerlake.operators.metering import RowMetrics
from dealerlake.session import materialize

_MAX_HOPS = 2**31 - 1


def find_nearest_roots(links: DataFrame) -> DataFrame:
    """Find the nearest root of each node in the directed graph ``links`` (``source``, ``target``).

    A root is a node with no incoming edges. Returns ``node``, ``origin`` (the root) and ``hops``; the last
    two are null if no root reaches the node. Ties go to the smallest root ID. Self-loops are ignored.

    Uses pointer jumping. Each edge starts a path from ``node`` back to an ancestor ``via``, ``distance``
    edges away, and inherits that ancestor's best known root. If all of the ancestor's active paths point to
    the same node, the path skips to that node, doubling its reach; if the ancestor has none, the path
    terminates. Long chains therefore converge in a logarithmic number of iterations. Each iteration reads
    only the previous one's output: the active paths and one row for each node they can still reach.
    """
    paths = links.where("source <> target").selectExpr(
        "target AS node", "source AS via", "1L AS distance", "NULL AS best"
    )
    all_nodes = paths.unionByName(
        paths.selectExpr("via AS node"), allowMissingColumns=True
    )
    initial_root = F.expr("if(onward IS NULL, struct(0 AS hops, node AS origin), NULL)")
    ancestors = materialize(
        _summarize_routes(all_nodes).withColumn("known", initial_root)
    )
    iterations = []
    while True:
        known_roots = ancestors.where("known IS NOT NULL").selectExpr(
            "node", "known AS best"
        )
        next_paths = _advance_routes(paths, ancestors).unionByName(
            known_roots, allowMissingColumns=True
        )
        metrics = RowMetrics(
            next_paths, open="count(via)", improved="count_if(improved)"
        )
        iterations.append(latest := materialize(metrics.rows.drop("improved")))
        if not (metrics["open"] and metrics["improved"]):
            return _summarize_routes(union_all(iterations)).select(
                "node", "known.origin", "known.hops"
            )
        paths = latest.where("via IS NOT NULL")
        ancestors = _summarize_routes(
            join_dimension(
                latest,
                paths.selectExpr("via AS node").distinct(),
                ["node"],
                "left_semi",
            )
        )


def _summarize_routes(paths: DataFrame) -> DataFrame:
    """Aggregate paths by node to get its best known root and the ancestor its active paths point to."""
    return paths.groupBy("node").agg(
        F.expr("min(best) AS known"),
        F.expr("min(via) AS onward"),
        F.expr("min(via) <=> max(via) AS passable"),
        F.expr("min(distance) FILTER (WHERE via IS NOT NULL) AS onward_distance"),
    )


def _advance_routes(paths: DataFrame, ancestors: DataFrame) -> DataFrame:
    candidate_expr = "if(known IS NULL, NULL, struct(int(known.hops + distance) AS hops, known.origin AS origin))"
    next_paths = join_dimension(
        paths, ancestors.withColumnRenamed("node", "via"), ["via"], "inner"
    ).selectExpr(
        "node",
        "if(passable, onward, via) AS via",
        "if(passable, distance + onward_distance, distance) AS distance",
        f"least(best, {candidate_expr}) AS best",
        f"NOT least(best, {candidate_expr}) <=> best AS improved",
    )
    # Terminate paths caught in a cycle: those that return to their own node or reach the hop limit.
    return next_paths.withColumn(
        "via", F.expr(f"if(via <> node AND distance < {_MAX_HOPS}, via, NULL)")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Find the connected components of the undirected graph ``links`` (``source``, ``target``).

    Returns ``node`` and ``component``, the smallest node ID in the component. That smallest node has no row
    of its own. Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never increase the edge count and turn each component into a star in
    a polylogarithmic number of iterations.
    """
    edge_exprs = ["greatest(source, target) AS high", "least(source, target) AS low"]
    edges = materialize(links.where("source <> target").selectExpr(*edge_exprs))
    unchanged_iterations = 0
    for star_step in cycle((_small_star, _large_star)):
        metrics = RowMetrics(star_step(edges), moved="count_if(moved)")
        edges = materialize(metrics.rows.drop("moved"))
        unchanged_iterations = 0 if metrics["moved"] else unchanged_iterations + 1
        if unchanged_iterations == 2:
            break
    return edges.selectExpr("high AS node", "low AS component")


def _get_min_neighbours(edges: DataFrame, node: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return (
        join_dimension(edges, _get_min_neighbours(edges, "low"), ["low"])
        .groupBy("high", F.coalesce("least", "low").alias("low"))
        .agg(F.expr("bool_or(least IS NOT NULL)").alias("moved"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return join_dimension(
        edges, _get_min_neighbours(edges, "high"), ["high"], "inner"
    ).selectExpr(
        "if(low = least, high, low) AS high", "least AS low", "low <> least AS moved"
    )
