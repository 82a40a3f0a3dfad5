"""Union and join helpers, including many-to-one joins that handle skewed customer or material keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.operators.cleaning import convert_columns, get_string_columns


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a dimension with one row per ``key``, which must include a string column.

    No join hint is used because dimensions grow with the data: Spark broadcasts the dimension while it is
    small enough, and otherwise shuffles and splits skewed partitions. Skew handling does not apply to a
    join that shares a shuffle with an adjacent operation, so partitioning is reset before and after it.
    """
    return _reset_partitioning(
        facts.join(_reset_partitioning(dimension, key), list(key), how), key
    )


def shuffle_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Sort-merge join (inner or left) two tables that both grow with transaction volume.

    Broadcasting is avoided because Spark estimates from file size, so millions of well-compressed IDs look small.
    Rows are sorted by a hash of the join key first, which is much faster than comparing keys with a common prefix.
    """
    key_aliases = {name: f"_other_{name}" for name in key}
    conditions = [
        F.xxhash64(*key_aliases) == F.xxhash64(*key_aliases.values()),
        *(F.col(a) == F.col(b) for a, b in key_aliases.items()),
    ]
    return left.join(
        right.withColumnsRenamed(key_aliases).hint("merge"), conditions, how
    ).drop(*key_aliases.values())


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``allow_missing``, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing), dfs)


def union_as_partitions(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union single-partition DataFrames, keeping each one in its own partition.

    Spark collapses a union of only single-partition inputs into one partition. Adding an empty DataFrame
    with different partitioning prevents this.
    """
    first_df = dfs[0]
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in first_df.schema
    )
    return union_all([*dfs, first_df.sparkSession.range(0).select(*null_columns)])


def _reset_partitioning(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply a no-op expression to the string key columns so that Spark plans a new shuffle on them."""
    return convert_columns(
        df,
        {
            name: "concat({}, '')".format
            for name in get_string_columns(df)
            if name in key
        },
    )
