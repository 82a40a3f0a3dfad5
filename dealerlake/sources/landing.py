"""The landing zone, where ERP extracts arrive."""

from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, time
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from dealerlake.functions.expressions import literal, is_in
from dealerlake.functions.parsing import text
from dealerlake.sources.catalog import Source
from dealerlake.sources.folders import list_entries


def build_cutoff_predicate(cutoff: date | None) -> str:
    """Build a SQL predicate matching rows extracted before 00:00 UTC on ``cutoff``, or all rows if it is None."""
    return (
        f"extracted_at < {literal(datetime.combine(cutoff, time(), UTC))}"
        if cutoff
        else "true"
    )


class RawTables(ABC):
    """Base class for reading raw source data from the landing zone, config CSV files or bronze."""

    @abstractmethod
    def read(self, source: Source) -> DataFrame:
        """Read the source's rows exactly as stored."""

    def holds_one_version(self, source: Source) -> bool:
        """Return whether all keys are populated and unique, which lets callers skip the deduplication shuffle."""
        return False

    def is_complete(self, source: Source) -> bool:
        """Return whether the data covers all of the source's records rather than only recent ones."""
        return True

    def files(self, source: Source) -> list[str]:
        """Return an ID for each file that later reads may skip. The ID changes whenever the file's rows could."""
        return []

    def read_files(self, source: Source, skipping: Collection[str]) -> DataFrame:
        """Read all files except those in ``skipping``, adding the file ID as a ``_file`` column."""
        return self.read(source).selectExpr("*", "'' AS _file")

    def typed(self, source: Source) -> DataFrame:
        """Read all of the source's rows and parse every business column."""
        return source.typed(self.read(source))

    def current(self, source: Source) -> DataFrame:
        """Return the source's latest parsed record for each key, excluding deleted records."""
        return source.current(self.read(source))


@dataclass(frozen=True)
class Landing(RawTables):
    """Landing zone reader. Each table is a Parquet file or folder named ``<table>.parquet``.

    If ``cutoff`` is set, rows extracted at or after 00:00 UTC on that date are excluded, which reproduces the
    input of an earlier run.
    """

    spark: SparkSession
    folder: str
    cutoff: date | None = None

    def before(self, cutoff: date | None) -> Self:
        """Return a view of the landing zone as of the start of the ``cutoff`` date."""
        return replace(self, cutoff=cutoff)

    def path(self, source: Source) -> str:
        """Return the source's path in the landing zone."""
        return f"{self.folder.rstrip('/')}/{source.landed_as}.parquet"

    def read(self, source: Source) -> DataFrame:
        """Read the source's raw rows using its declared schema."""
        if source.config_name:
            codes_df = self.spark.read.schema(
                f"config_name STRING, {source.schema}"
            ).parquet(self.path(source))
            return codes_df.where(
                f"{text('config_name')} = {literal(source.config_name)}"
            ).drop("config_name")
        return self._visible(
            source, self.spark.read.schema(source.schema).parquet(self.path(source))
        )

    def files(self, source: Source) -> list[str]:
        """Return an ID for each file, built from its name, size, modification time and the cutoff."""
        entries = (
            entry
            for entry in list_entries(self.spark, self.path(source))
            if entry.isFile()
        )
        return [
            f"{entry.getPath().getName()}|{entry.getLen()}|{entry.getModificationTime()}|{self.cutoff}"
            for entry in entries
        ]

    def read_files(self, source: Source, skipping: Collection[str]) -> DataFrame:
        """Read files not in ``skipping``. Spark prunes by file metadata, so skipped files are never opened."""
        file_id_expr = f"""concat_ws('|', _metadata.file_name, _metadata.file_size,
            unix_millis(_metadata.file_modification_time), '{self.cutoff}')"""
        return (
            self.read(source)
            .selectExpr("*", f"{file_id_expr} AS _file")
            .where(f"NOT {is_in('_file', skipping)}")
        )

    def stream(self, source: Source, max_files_per_trigger: int) -> DataFrame:
        """Stream the source's raw rows as files arrive in its folder."""
        reader = self.spark.readStream.schema(source.schema).option(
            "maxFilesPerTrigger", max_files_per_trigger
        )
        return self._visible(source, reader.parquet(self.path(source)))

    def _visible(self, source: Source, df: DataFrame) -> DataFrame:
        if self.cutoff is None or "extracted_at" not in source.envelope:
            return df
        return df.where(build_cutoff_predicate(self.cutoff))
