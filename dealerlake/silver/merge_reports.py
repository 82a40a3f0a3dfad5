"""Merge operations that report the outcome for each key."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.functions.expressions import alias_expressions
from dealerlake.operators.versions import upsert
from dealerlake.silver.entities import Entity
from dealerlake.silver.store import SilverStore
from dealerlake.sources.catalog import Source
from dealerlake.sources.tables import Table


def merge_with_actions(
    silver: SilverStore,
    entity: Entity,
    raw_increment_df: DataFrame,
    tracked_columns: Sequence[str] = (),
) -> DataFrame:
    """Merge an increment into an existing table and return one row per key in the increment.

    ``old`` and ``new`` hold the stored row's ``seq`` and ``tracked_columns`` before and after the merge, or are
    null if there is no such row. ``action`` is ``INSERTED``, ``DELETED``, ``UPDATED`` or ``IGNORED``.
    """
    state_expr = f"struct({', '.join(['seq', *tracked_columns])})"
    before_df = silver.read_with_seq(entity).selectExpr(
        *entity.key, f"{state_expr} AS old"
    )
    silver.merge(entity, raw_increment_df)
    after_df = silver.read_with_seq(entity).selectExpr(
        *entity.key, f"{state_expr} AS new"
    )
    action_expr = """CASE
        WHEN old.seq <=> new.seq THEN 'IGNORED'
        WHEN old IS NULL THEN 'INSERTED'
        WHEN new IS NULL THEN 'DELETED'
        ELSE 'UPDATED'
    END"""
    return (
        _select_keys(entity.source, entity.key, raw_increment_df)
        .distinct()
        .join(before_df, list(entity.key), "left")
        .join(after_df, list(entity.key), "left")
        .selectExpr(*entity.key, f"{action_expr} AS action", "old", "new")
    )


def apply_delta_feed(
    source: Source, snapshot_df: DataFrame, deltas_df: DataFrame, replica: Table
) -> DataFrame:
    """Maintain a typed replica of a source: load its snapshot, then apply its inserts, updates and deletes.

    Returns the non-deleted rows. ``in_snapshot`` flags keys present in the snapshot, and ``deltas``
    counts the distinct change records for each key, including stale ones.
    """
    for raw_df in (snapshot_df, deltas_df):
        replica.merge(source.newest(raw_df), partial(upsert, key=source.key))
    history_df = (
        _select_keys(source, source.key, snapshot_df, "NULL AS delta")
        .unionByName(_select_keys(source, source.key, deltas_df, "seq AS delta"))
        .groupBy(*source.key)
        .agg(
            F.expr("bool_or(delta IS NULL) AS in_snapshot"),
            F.expr("count(DISTINCT delta) AS deltas"),
        )
    )
    return (
        replica.read()
        .where(f"NOT ({source.is_deletion})")
        .join(history_df, list(source.key))
    )


def _select_keys(
    source: Source, key_aliases: Sequence[str], raw_df: DataFrame, *extra_exprs: str
) -> DataFrame:
    return source.keyed(raw_df).selectExpr(
        *alias_expressions(dict(zip(key_aliases, source.key_values, strict=True))),
        *extra_exprs,
    )
