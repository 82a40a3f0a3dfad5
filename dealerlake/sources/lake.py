"""The data lake root, which contains all storage layers."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from dealerlake.session import create_scratch_path
from dealerlake.sources.file_notes import FileMetadataIndex
from dealerlake.sources.folders import list_subfolders
from dealerlake.sources.tables import PartitionLayout, Table
from dealerlake.sources.watermarks import WatermarkStore


@dataclass(frozen=True)
class Lake:
    """A data lake that stores tables at ``<root>/<layer>/<name>``."""

    spark: SparkSession
    root: str
    layout: PartitionLayout = PartitionLayout()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty lake in the session's shared scratch space."""
        return cls(spark, create_scratch_path(spark, "lake"))

    @property
    def watermarks(self) -> WatermarkStore:
        """The lake's watermark table."""
        return WatermarkStore(self.spark, self.path("bronze", "watermark"))

    def file_notes(self, layer: str, name: str) -> FileMetadataIndex:
        """Return the landing file metadata index for a table."""
        return FileMetadataIndex(self.spark, self.path(layer, f"{name}/landed_files"))

    def path(self, layer: str, name: str) -> str:
        """Return the path of a table, export or streaming checkpoint."""
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def table(self, layer: str, name: str, document: str | None = None) -> Table:
        """Return a Parquet table, range-partitioned by the ``document`` number if one is given.

        Files use Zstandard compression, except for silver master data: Spark chooses broadcast joins by on-disk
        size, so stronger compression would send much larger tables through the driver.
        """
        is_master_data = layer == "silver" and document is None
        return Table(
            self.spark,
            self.path(layer, name),
            document,
            self.layout,
            None if is_master_data else "zstd",
        )

    def superseded(self) -> list[str]:
        """List the data folders that no current table version references, without deleting them."""
        return [
            folder
            for table in self._tables_in(self.root.rstrip("/"))
            for folder in table.superseded()
        ]

    def _tables_in(self, folder: str) -> Iterator[Table]:
        for path in list_subfolders(self.spark, folder):
            table = Table(self.spark, path)
            yield from [table] if table.exists() else self._tables_in(path)
