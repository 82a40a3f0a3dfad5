"""Versioned Parquet tables that stay readable while they are rewritten.

Spark cannot safely overwrite a folder that it is reading, and an interrupted overwrite loses the table.
Each write therefore goes to a new folder and is validated before it is committed (write-audit-publish).
"""

import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dealerlake.functions.expressions import alias_expressions
from dealerlake.operators.metering import RowMetrics
from dealerlake.operators.spreading import RangePartitioner
from dealerlake.sources.checks import NO_CHECKS, Checks, WriteResult
from dealerlake.sources.folders import list_subfolders
from dealerlake.sources.journal import CommitLog


@dataclass(frozen=True)
class PartitionLayout:
    """Range partitioning by document number, independent of table size.

    The ERP numbers documents sequentially and mostly updates recent ones, so numbers that differ only in their
    last ``range_digits`` characters share a partition. Partition IDs are taken modulo ``ranges``.
    """

    range_digits: int = 4
    ranges: int = 4096

    def document_range(self, document: str) -> str:
        """Return the SQL expression that maps a document number to its partition ID."""
        prefix = f"left({document}, length({document}) - {self.range_digits})"
        return f"int(pmod(coalesce(try_cast(concat('0', {prefix}) AS BIGINT), xxhash64({prefix})), {self.ranges}))"


class Table:
    """A versioned table stored at ``path``. Supports one writer process at a time.

    ``document`` is the SQL expression for a row's document number. If omitted, the table is unpartitioned.
    ``compression`` is the Parquet codec for new files and defaults to the session setting.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        document: str | None = None,
        layout: PartitionLayout = PartitionLayout(),
        compression: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._range = document and layout.document_range(document)
        self._compression = compression
        self._pointer = CommitLog(spark, f"{self.path}/versions")
        self._publishing = Lock()

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._pointer.latest()[0] > 0

    def folders(self) -> list[str]:
        """List the data folders of the current table version."""
        return [f"{self.path}/{folder}" for folder in self._current()["folders"]]

    def superseded(self) -> list[str]:
        """List data folders from old versions and failed writes. Call between runs, or active writes are listed too.

        If some of a write's partitions are still current, only its unreferenced partitions are listed.
        """
        active_folders = set(self.folders())
        active_parents = {folder.rpartition("/")[0] for folder in active_folders}
        return [
            folder
            for write_path in list_subfolders(self.spark, f"{self.path}/data")
            for folder in (
                list_subfolders(self.spark, write_path)
                if write_path in active_parents
                else [write_path]
            )
            if folder not in active_folders
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. The returned DataFrame is unaffected by later writes."""
        manifest = self._current()
        return self._load(manifest["schema"], manifest["folders"])

    def replace(
        self, rows: DataFrame, checks: Checks = NO_CHECKS, clustered: bool = False
    ) -> WriteResult:
        """Overwrite the table with ``rows``, provided all checks pass.

        Set ``clustered`` to skip the shuffle for rows already clustered by document range, e.g. from another table.
        """
        return self._publish(
            rows, checks, keep=lambda folder: False, clustered=clustered
        )

    def append(self, rows: DataFrame) -> WriteResult:
        """Append rows to the table. Safe to call from multiple threads."""
        return self._publish(rows, NO_CHECKS, keep=lambda folder: True)

    def spread(self, documents: DataFrame, replacing: bool = False) -> RangePartitioner:
        """Build a partitioner from row counts per partition, given the document number of each incoming row.

        Existing rows in the affected partitions are also counted, unless the write is ``replacing`` the table.
        """
        partition_sizes = self._sizes(documents)
        if not replacing and self.exists():
            partition_sizes += self._sizes(self._read_ranges(partition_sizes))
        return RangePartitioner(self._range, partition_sizes)

    def merge(
        self,
        increment: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        documents: DataFrame | RangePartitioner | None = None,
    ) -> WriteResult:
        """Write the result of ``combine(existing_df, increment)``. A missing table is treated as empty.

        Pass ``documents`` to identify the affected documents when that is cheaper than computing the increment twice.
        """
        if not self.exists():
            return self.replace(
                combine(increment.limit(0), increment),
                clustered=isinstance(documents, RangePartitioner),
            )
        return self.rewrite(
            increment if documents is None else documents,
            lambda existing_df: combine(existing_df, increment),
        )

    def rewrite(
        self,
        documents: DataFrame | RangePartitioner,
        transform: Callable[[DataFrame], DataFrame],
        checks: Checks = NO_CHECKS,
        row_by_row: bool = False,
    ) -> WriteResult:
        """Rewrite the partitions containing ``documents`` by applying ``transform``; other partitions are not read.

        ``transform`` may add rows only for those documents. If ``documents`` is a ``RangePartitioner``, ``transform``
        must partition its output with it, and the write skips the shuffle. A ``row_by_row`` transform also skips the
        shuffle. A table stored with a different partition layout is rewritten in full.
        """
        prepartitioned = isinstance(documents, RangePartitioner)
        if not self._has_ranges():
            return self.replace(
                transform(self.read()), checks, clustered=prepartitioned
            )
        ranges = (
            documents.sizes
            if prepartitioned
            else documents.selectExpr(f"collect_set({self._range})").first()[0]
        )
        df = transform(self._read_ranges(ranges))
        suffixes = _get_partition_suffixes(ranges)
        return self._publish(
            df,
            checks,
            lambda folder: not folder.endswith(suffixes),
            clustered=prepartitioned or row_by_row,
        )

    def _has_ranges(self) -> bool:
        return bool(self._range) and self._current().get("range") == self._range

    def _read_ranges(self, ranges: Iterable[int]) -> DataFrame:
        """Read the given partitions, or the full table if it is unpartitioned or stored with a different layout."""
        if not self._has_ranges():
            return self.read()
        manifest = self._current()
        suffixes = _get_partition_suffixes(ranges)
        return self._load(
            manifest["schema"],
            [folder for folder in manifest["folders"] if folder.endswith(suffixes)],
        )

    def _sizes(self, documents: DataFrame) -> Counter[int]:
        return Counter(
            dict(
                documents.selectExpr(f"{self._range} AS _range")
                .groupBy("_range")
                .count()
                .collect()
            )
        )

    def _current(self) -> dict:
        _, records = self._pointer.latest()
        if not records:
            raise FileNotFoundError(f"No table has been published in {self.path}")
        return records[0]

    def _load(self, schema: dict, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(schema)).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )

    def _publish(
        self,
        rows: DataFrame,
        checks: Checks,
        keep: Callable[[str], bool],
        clustered: bool = False,
    ) -> WriteResult:
        check_columns = {
            f"_check_{index}": condition
            for index, condition in enumerate(checks.faults.values())
        }
        metric_exprs = {column: f"count_if({column})" for column in check_columns}
        output_df = rows.selectExpr("*", *alias_expressions(check_columns))
        target = f"data/{uuid.uuid4().hex}"
        if self._range:
            output_df = output_df.selectExpr("*", f"{self._range} AS _range")
            output_df = (
                output_df if clustered else output_df.hint("rebalance", "_range")
            )
            metric_exprs["ranges"] = "collect_set(_range)"
        metrics = RowMetrics(output_df, **metric_exprs)
        metrics.rows.drop(*check_columns).write.parquet(
            f"{self.path}/{target}",
            partitionBy=self._range and "_range",
            compression=self._compression,
        )

        folders = (
            [f"{target}/_range={range_id}" for range_id in metrics["ranges"]]
            if self._range
            else [target]
        )
        schema = rows.schema.jsonValue()
        write_result = WriteResult(self._load(schema, folders), metrics.count)
        checks.enforce(
            self.path, write_result.rows, [metrics[column] for column in check_columns]
        )
        with self._publishing:
            version, records = self._pointer.latest()
            retained_folders = [
                folder
                for record in records
                for folder in record["folders"]
                if keep(folder)
            ]
            self._pointer.publish(
                version + 1,
                [
                    {
                        "schema": schema,
                        "range": self._range,
                        "folders": retained_folders + folders,
                    }
                ],
            )
        return write_result


def _get_partition_suffixes(ranges: Iterable[int]) -> tuple[str, ...]:
    return tuple(f"/_range={range_id}" for range_id in ranges)
