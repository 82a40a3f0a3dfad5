"""Per-file metadata that lets later runs avoid rescanning landing files."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from dealerlake.sources.journal import CommitLog


class FileMetadataIndex:
    """One metadata entry per file. Unindexed files are always read, so losing the index costs time but no data."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._journal = CommitLog(spark, folder)

    def read(self) -> dict[str, Any]:
        """Return the metadata keyed by file ID."""
        return {record["file"]: record["note"] for record in self._journal.latest()[1]}

    def replace(self, entries: Mapping[str, Any]) -> None:
        """Overwrite the index with the given entries."""
        version, _ = self._journal.latest()
        self._journal.publish(
            version + 1,
            [{"file": file, "note": metadata} for file, metadata in entries.items()],
        )
