"""Co-locate record versions and cluster rows by document range for writing, in a single shuffle."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class RangePartitioner:
    """Partition rows by document range, scaling the number of partitions with the row count.

    Attributes:
        range_of: SQL expression for a row's range ID. Must be determined by the row's key.
        sizes: Row count of each non-empty range.
    """

    range_of: str
    sizes: Mapping[int, int]

    @property
    def is_crowded(self) -> str | None:
        """SQL predicate matching rows in ranges too large for one task, or None if there are no such ranges."""
        oversized_ranges = ", ".join(
            str(range_id)
            for range_id, size in self.sizes.items()
            if size > ROWS_PER_TASK
        )
        return f"{self.range_of} IN ({oversized_ranges})" if oversized_ranges else None

    def deal(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Repartition ``rows`` by document range, adding the partition ID as ``_slice``.

        Partition boundaries fall at equal intervals of the cumulative row count. Each range is assigned to the
        partition it starts in, except oversized ranges, which are hashed by key across all partitions they span.
        """
        min_range_id = min(self.sizes, default=0)
        sizes = [
            self.sizes.get(range_id, 0)
            for range_id in range(min_range_id, max(self.sizes, default=0) + 1)
        ]
        *start_offsets, total_rows = accumulate(sizes, initial=0)
        partition_size = min(
            ROWS_PER_TASK,
            total_rows // rows.sparkSession.sparkContext.defaultParallelism + 1,
        )
        index_expr = f"{self.range_of} - {min_range_id}"
        offset_expr = _build_lookup_expr(start_offsets, index_expr)
        if self.is_crowded:
            offset_expr += f" + if({self.is_crowded}, pmod(xxhash64({', '.join(key)}), {_build_lookup_expr(sizes, index_expr)}), 0)"
        assigned_df = rows.selectExpr(
            "*", f"int(({offset_expr}) DIV {partition_size}) AS _slice"
        )
        return assigned_df.repartitionById(
            ceil(total_rows / partition_size) or 1, "_slice"
        )


def _build_lookup_expr(values: Sequence[int], index_expr: str) -> str:
    """Build a SQL expression that indexes into ``values``.

    Encoding them as a single string literal keeps planning cheap, even with thousands of values.
    """
    return f"get(cast(split('{','.join(map(str, values))}', ',') AS ARRAY<BIGINT>), {index_expr})"
