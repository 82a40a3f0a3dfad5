"""CSV exports of silver summaries and full feeds."""

from pyspark.sql import DataFrame

from dealerlake.functions.expressions import quote_identifier
from dealerlake.operators.cleaning import null_to_empty
from dealerlake.operators.metering import RowMetrics
from dealerlake.sources.checks import report_load
from dealerlake.sources.csv_files import export_csv

SAMPLE_ROWS = 100


def count_by_first_column(df: DataFrame) -> DataFrame:
    """Count rows grouped by the first column, or return a sample if there are no other columns."""
    if len(df.columns) < 2:
        return df.limit(SAMPLE_ROWS)
    return df.groupBy(quote_identifier(df.columns[0])).count()


def export_counts(df: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Write the result of ``count_by_first_column`` to CSV and read it back.

    By default each task writes its own file. ``files=1`` suits spreadsheets, but writes all counts in a single task.
    """
    source_metrics = RowMetrics(df)
    write_result = export_csv(count_by_first_column(source_metrics.rows), path, files)
    report_load(path, source_metrics.count, write_result.count)
    return write_result.rows


def export_feed(feed_df: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Write a feed to CSV and read it back, restoring the empty strings that the CSV reader parses as null."""
    write_result = export_csv(feed_df, path, files)
    report_load(path, write_result.count, write_result.count)
    return null_to_empty(write_result.rows)
