"""Data quality checks that run before a table is committed, and load reporting."""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from dealerlake.functions.expressions import quote_identifier

logger = logging.getLogger(__name__)

_DUPLICATE_KEY = "a repeated key"


class ValidationError(RuntimeError):
    """Raised when a table fails a data quality check."""


@dataclass(frozen=True)
class Checks:
    """Data quality checks that must pass before a table is committed.

    Attributes:
        faults: Maps each violation's description to the SQL predicate that matches invalid rows. Violations
            are counted during the write.
        unique: Columns that form a unique key. They are read back and validated after the write.
    """

    faults: Mapping[str, str] = field(default_factory=dict)
    unique: Sequence[str] = ()

    def enforce(
        self, table: str, written_df: DataFrame, violation_counts: Sequence[int]
    ) -> None:
        """Raise ``ValidationError`` if any violation count is nonzero or ``written_df`` has duplicate keys."""
        counts = dict(zip(self.faults, violation_counts, strict=True))
        if self.unique:
            duplicates_df = written_df.groupBy(*self.unique).count().where("count > 1")
            (counts[_DUPLICATE_KEY],) = duplicates_df.selectExpr("sum(count)").first()
        if summary := ", ".join(
            f"{count} rows with {violation}"
            for violation, count in counts.items()
            if count
        ):
            raise ValidationError(f"{table} was left as it is: {summary}")


NO_CHECKS = Checks()


def build_key_checks(
    key: Sequence[str],
    may_be_blank: Collection[str] = (),
    shuffled_by_key: bool = False,
) -> Checks:
    """Build checks that the key is populated and unique.

    If the data is already ``shuffled_by_key``, a window detects duplicates during the write. Otherwise it is
    cheaper to read back and shuffle only the key columns.
    """
    missing_predicates = [
        f"{name} IS NULL" if name in may_be_blank else f"coalesce({name}, '') = ''"
        for name in key
    ]
    violations = {"an unfilled key": " OR ".join(missing_predicates)}
    if not shuffled_by_key:
        return Checks(violations, unique=key)
    return Checks(
        violations
        | {_DUPLICATE_KEY: f"count(*) OVER (PARTITION BY {', '.join(key)}) > 1"}
    )


def build_non_null_string_checks(df: DataFrame) -> Checks:
    """Build a not-null check for all columns, raising immediately if any column is not a string."""
    non_string_columns = [
        name for name, data_type in df.dtypes if data_type != "string"
    ]
    if non_string_columns:
        raise ValidationError(
            f"Fields that are not strings: {', '.join(non_string_columns)}"
        )
    return Checks(
        {
            "a null field": " OR ".join(
                f"{quote_identifier(name)} IS NULL" for name in df.columns
            )
        }
    )


@dataclass(frozen=True)
class WriteResult:
    """The output of a write: the full table for an overwrite, or the rewritten partitions for a merge."""

    rows: DataFrame
    count: int


def verify_row_count(write_result: WriteResult) -> int:
    """Read back the output and return its row count, raising if it differs from the count written."""
    actual_count = write_result.rows.count()
    if actual_count != write_result.count:
        raise ValidationError(
            f"{write_result.count} rows were written but {actual_count} came back"
        )
    return actual_count


@dataclass(frozen=True)
class LoadReport:
    """Row counts for one table load. A merge rewrites whole partitions, so its count includes unchanged rows."""

    table: str
    rows_read: int
    rows_written: int


def report_load(table: str, rows_read: int, rows_written: int) -> LoadReport:
    """Log a load's row counts and return them."""
    logger.info("%s: %d rows read, %d written", table, rows_read, rows_written)
    return LoadReport(table, rows_read, rows_written)
