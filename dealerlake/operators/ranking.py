"""Row numbering, ranking and lag/lead for groups of any size.

A plain window sorts each group in a single task. These operators first split groups into bounded chunks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealerlake.operators.joins import join_dimension
from dealerlake.operators.metering import RowMetrics
from dealerlake.session import materialize

SortOrder = Sequence[Column | str]

NEIGHBOUR_BLOCK_ROWS = 10_000


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    output_col: str = "position",
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1. Group columns must not be null.

    Rows are range-partitioned and numbered within each partition, then offset by their group's row count
    in preceding partitions. The partitioned data is materialized because range boundaries are sampled
    and would change if recomputed.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    metrics = RowMetrics(partitioned_df, last_slice="max(_slice)")
    materialized_df = materialize(metrics.rows)
    local_row_number = F.row_number().over(
        Window.partitionBy("_slice", *group_cols).orderBy(*order_by)
    )
    numbered_df = materialized_df.withColumn(
        output_col, local_row_number.cast("bigint")
    )
    if not metrics["last_slice"]:
        return numbered_df.drop("_slice")

    # Only a partition's first group can have rows in earlier partitions, so each has at most one offset.
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        materialized_df.groupBy("_slice", *group_cols)
        .count()
        .select(
            "_slice",
            *group_cols,
            F.sum("count").over(preceding_window).alias("_offset"),
        )
        .where("_offset IS NOT NULL")
    )
    return numbered_df.join(
        F.broadcast(offsets), ["_slice", *group_cols], "left"
    ).select(
        *df.columns, F.expr(f"{output_col} + coalesce(_offset, 0)").alias(output_col)
    )


def rank_descending(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    unique_col: str,
    output_col: str,
) -> DataFrame:
    """Rank rows by descending ``score_col`` within each group; ties share the minimum rank.

    ``unique_col`` distributes tied rows across partitions to avoid skew.
    """
    numbered_df = add_row_numbers(
        df, group_cols, [F.desc(score_col), unique_col], "_position"
    )
    ranks = numbered_df.groupBy(*group_cols, score_col).agg(
        F.min("_position").alias(output_col)
    )
    return join_dimension(numbered_df, ranks, [*group_cols, score_col]).select(
        *df.columns, output_col
    )


def with_lag_lead(
    numbered_df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    previous: Mapping[str, str],
    following: Mapping[str, str],
    block_size: int = NEIGHBOUR_BLOCK_ROWS,
) -> DataFrame:
    """Add lag and lead columns, using row numbers from ``add_row_numbers``.

    ``previous`` (lag) and ``following`` (lead) map output column names to source columns. Each group is
    split into blocks by row number, and boundary rows are temporarily replicated into the adjacent block.
    """
    block_exprs = ", ".join(
        f"({position_col} + {offset}) DIV {block_size}" for offset in (-1, 0, 1)
    )
    window = Window.partitionBy(*group_cols, "_block").orderBy(position_col)
    lag_lead_cols = {
        name: F.lag(column).over(window) for name, column in previous.items()
    }
    lag_lead_cols |= {
        name: F.lead(column).over(window) for name, column in following.items()
    }
    return (
        numbered_df.selectExpr(
            "*", f"explode(array_distinct(array({block_exprs}))) AS _block"
        )
        .withColumns(lag_lead_cols)
        .where(f"_block = {position_col} DIV {block_size}")
        .drop("_block")
    )


def get_top_n(
    df: DataFrame, order_by: SortOrder, n: int, output_col: str = "position"
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task emits only its local top ``n``."""
    row_number = (
        F.row_number().over(Window.orderBy(*order_by)).cast("bigint").alias(output_col)
    )
    return df.orderBy(*order_by).limit(n).select(row_number, "*")
