"""CSV reading and writing. Schemas are always explicit, since inference would turn ``0042`` into ``42``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dealerlake.session import create_small_df
from dealerlake.sources.catalog import OPTIONAL_CONFIG_SOURCES, Source
from dealerlake.sources.checks import WriteResult
from dealerlake.sources.folders import list_entries, overwrite_folder
from dealerlake.sources.landing import RawTables

# RFC 4180 with a header row, preserving whitespace and line breaks inside values.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


@dataclass(frozen=True)
class ConfigFolder(RawTables):
    """Hand-kept config tables: ``brand_rules.csv``, ``vehicle_state.csv`` and ``plant.csv``.

    ``posting_status.csv``, ``company.csv`` and ``lost_sale_reason.csv`` may be left out. Columns are taken by
    position, so the header line may name them freely. An empty value reads as null.
    """

    spark: SparkSession
    folder: str

    def path(self, source: Source) -> str:
        """Return the path of the source's CSV file."""
        return f"{self.folder.rstrip('/')}/{source.name}.csv"

    def read(self, source: Source) -> DataFrame:
        """Read the source's raw rows. A row with the wrong number of fields fails the read."""
        if source in OPTIONAL_CONFIG_SOURCES and not list_entries(
            self.spark, self.path(source)
        ):
            return create_small_df(self.spark, [], source.schema)
        return (
            self.spark.read.schema(source.schema)
            .options(**CSV_OPTIONS)
            .csv(self.path(source))
        )


def export_csv(df: DataFrame, path: str, num_files: int | None = None) -> WriteResult:
    """Overwrite the CSV files in the folder ``path`` and verify the row count by reading them back.

    ``num_files`` sets the number of output files; by default each task writes its own.
    """
    return overwrite_folder(
        df.repartition(num_files) if num_files else df, path, "csv", CSV_OPTIONS
    )
