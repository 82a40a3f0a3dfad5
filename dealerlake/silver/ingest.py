"""Generic ingestion: apply basic cleaning to any source table, write it as Parquet and verify the row count."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from dealerlake.functions.expressions import quote_identifier
from dealerlake.operators.cleaning import (
    drop_empty_rows,
    get_string_columns,
    trim_strings,
)
from dealerlake.operators.metering import RowMetrics
from dealerlake.sources.checks import report_load, verify_row_count
from dealerlake.sources.tables import Table


class IngestReport(NamedTuple):
    """Row counts at each ingestion stage, and the number of values changed by trimming."""

    rows_read: int
    rows_cleaned: int
    rows_written: int
    values_trimmed: int


def ingest(df: DataFrame, target: Table) -> IngestReport:
    """Trim strings, drop all-null rows and overwrite ``target``, in one pass over the source.

    Fails if the row count read back from the table differs from the count after cleaning.
    """
    trim_count_exprs = [
        f"count_if({quote_identifier(name)} <> trim({quote_identifier(name)}))"
        for name in get_string_columns(df)
    ]
    source_metrics = RowMetrics(df, trimmed=" + ".join(trim_count_exprs) or "0")
    write_result = target.replace(trim_strings(drop_empty_rows(source_metrics.rows)))
    report = report_load(
        target.path, source_metrics.count, verify_row_count(write_result)
    )
    return IngestReport(
        report.rows_read,
        write_result.count,
        report.rows_written,
        source_metrics["trimmed"],
    )
