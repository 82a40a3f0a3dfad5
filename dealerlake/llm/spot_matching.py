"""Grouping a corpus by spot signatures, through an inverted index per length partition, in built-in operations only.

Signatures are ordered from rare to common. Two sets can be alike only if they share a signature that comes early in
both, so only those are indexed. Every pruning step is exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealerlake.llm.corpus import content_digest, stored, text_or_empty
from dealerlake.llm.spot_signatures import (
    DEFAULT_RULE,
    SpotRule,
    as_fingerprint,
    length_partition,
    pruned_jaccard_similarity,
)
from dealerlake.operators.graphs import connected_components
from dealerlake.operators.joins import join_dimension

_POSTING_LIST_KEY = ["signature", "partition"]
_EPSILON = 1e-9


def group_by_signatures(
    docs: DataFrame, threshold: float = 0.8, rule: SpotRule = DEFAULT_RULE
) -> DataFrame:
    """``doc_id`` and ``group_id`` for each row: the least id that a chain of sets ``threshold`` alike leads to.

    Equal sets are compared once. Each index list's entries are first compared with one leading entry, which settles a
    list of near copies in linear work. Only entries left outside the leader's group are compared with the others.

    Null texts are empty, and empty texts form one group. Repeated rows and null ids each get a row; a group without
    any id has a null one. Other columns are ignored, and no rows give no rows.
    """
    signed = docs.select("doc_id", rule.signatures(text_or_empty()).alias("signatures"))
    signed = stored(
        signed.withColumn("digest", content_digest(as_fingerprint("signatures")))
    )
    sets = signed.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("signatures").alias("signatures")
    )
    sets = stored(
        sets.withColumn("node", F.monotonically_increasing_id().cast("string"))
    )

    index = stored(_inverted_index(sets, threshold))
    leaders = stored(
        index.groupBy(*_POSTING_LIST_KEY).agg(F.min("entry").alias("other"))
    )
    links = stored(
        _verify_candidates(index.join(leaders, _POSTING_LIST_KEY), sets, threshold)
    )

    groups = connected_components(links)
    index = stored(_with_group(index, "entry", groups))
    leaders = _with_group(leaders, "other", groups)
    apart = F.col("entry.group") != F.col("other.group")
    strays = (
        index.join(leaders, _POSTING_LIST_KEY)
        .where(apart)
        .select(*_POSTING_LIST_KEY, F.col("entry").alias("other"))
    )
    # Two visitors from the partition below have met there already.
    meetings = (
        index.join(stored(strays), _POSTING_LIST_KEY)
        .where(apart)
        .where("NOT (entry.visiting AND other.visiting)")
    )
    further_links = _verify_candidates(meetings, sets, threshold)

    members = join_dimension(
        sets, connected_components(links.unionByName(further_links)), ["node"]
    )
    members = stored(
        members.select(
            "digest", "doc_id", F.coalesce("component", "node").alias("group")
        )
    )
    named = join_dimension(
        members,
        members.groupBy("group").agg(F.min("doc_id").alias("group_id")),
        ["group"],
    )
    return join_dimension(
        signed, named.select("digest", "group_id"), ["digest"]
    ).select("doc_id", "group_id")


def _inverted_index(sets: DataFrame, threshold: float) -> DataFrame:
    """An ``entry`` for each early signature of a set that another set has too, in its own partition and the next."""
    postings = sets.select(
        "node",
        F.size("signatures").alias("size"),
        F.explode("signatures").alias("signature"),
    )
    shared = stored(postings.groupBy("signature").count().where("count > 1"))
    from_the_end = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "signature")
    )
    own = length_partition(F.col("size"), threshold)
    return (
        postings.join(shared, "signature")
        .withColumn("remaining", from_the_end)
        .where(F.col("remaining") >= F.col("size") * threshold - _EPSILON)
        .withColumn("visiting", F.explode(F.lit([False, True])))
        .select(
            "signature",
            (own + F.col("visiting").cast("int")).alias("partition"),
            F.struct(
                F.expr("size - remaining AS place"),
                "size",
                "remaining",
                "node",
                "visiting",
            ).alias("entry"),
        )
    )


def _verify_candidates(
    meetings: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """The links among the meetings of an ``entry`` with an ``other``, where enough signatures remain for one."""

    def both(field: str) -> tuple[Column, Column]:
        return F.col(f"entry.{field}"), F.col(f"other.{field}")

    overlap_needed = sum(both("size")) * threshold / (1 + threshold)
    pairs = (
        meetings.where(F.least(*both("remaining")) >= overlap_needed - _EPSILON)
        .where("entry.node <> other.node")
        .select(
            F.least(*both("node")).alias("source"),
            F.greatest(*both("node")).alias("target"),
        )
        .distinct()
    )
    for end in ("source", "target"):
        pairs = join_dimension(
            pairs,
            sets.selectExpr(f"node AS {end}", f"signatures AS {end}_set"),
            [end],
            "inner",
        )
    return pairs.where(
        pruned_jaccard_similarity("source_set", "target_set", threshold) >= threshold
    ).select("source", "target")


def _with_group(lists: DataFrame, entry: str, groups: DataFrame) -> DataFrame:
    found = join_dimension(
        lists.withColumn("node", F.col(entry)["node"]), groups, ["node"]
    )
    return found.select(
        *_POSTING_LIST_KEY,
        F.col(entry).withField("group", F.coalesce("component", "node")).alias(entry),
    )
