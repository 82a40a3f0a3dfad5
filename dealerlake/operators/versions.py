"""Deduplication by key and upserts of versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dealerlake.operators.spreading import RangePartitioner


def get_first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    spread: RangePartitioner | None = None,
) -> DataFrame:
    """Return the first row for each key. ``key`` and ``order_by`` accept column names or SQL expressions.

    Spark plans a rank-one filter as a group limit before the shuffle, so each task emits one row per key
    regardless of skew. Unlike ``max_by`` over a struct, this still allows column pruning.

    If ``spread`` is given, the result is clustered by document range. In that case only oversized ranges,
    which contain any hot keys, are deduplicated beforehand.
    """
    if spread:
        if oversized_predicate := spread.is_crowded:
            df = df.where(f"NOT ({oversized_predicate})").unionByName(
                get_first_per_key(df.where(oversized_predicate), key, order_by)
            )
        return get_first_per_key(spread.deal(df, key), [*key, "_slice"], order_by).drop(
            "_slice"
        )
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(order_by)})"
    return df.selectExpr("*", f"{rank_expr} AS _rank").where("_rank = 1").drop("_rank")


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], spread: RangePartitioner | None = None
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``seq``."""
    return get_first_per_key(df, key, ["seq DESC"], spread)


def upsert(
    stored: DataFrame,
    increment: DataFrame,
    key: Sequence[str],
    then_by: Sequence[str] = (),
    spread: RangePartitioner | None = None,
) -> DataFrame:
    """Merge ``increment`` into ``stored``, keeping the row with the highest ``seq`` for each key.

    Ties prefer the increment, then follow ``then_by``. The merge is therefore idempotent and ignores
    late-arriving older versions. Deletes must arrive and be retained as tombstone rows; otherwise a
    late-arriving version would restore a deleted record.
    """
    combined_df = increment.selectExpr("*", "0 AS _stored").unionByName(
        stored.selectExpr("*", "1 AS _stored")
    )
    return get_first_per_key(
        combined_df, key, ["seq DESC", "_stored", *then_by], spread
    ).drop("_stored")


def replace_objects(
    stored: DataFrame, changed_keys: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Replace all stored rows of the changed objects. Objects with no rows in ``replacements`` are deleted.

    ``changed_keys`` must contain only the columns that identify an object.
    """
    return replacements.unionByName(
        stored.join(changed_keys, changed_keys.columns, "left_anti")
    )
