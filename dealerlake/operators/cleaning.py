"""Schema-driven cleaning and filtering for arbitrary DataFrames. None of these operations shuffle."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dealerlake.functions.expressions import (
    literal,
    alias_expressions,
    quote_identifier,
)
from dealerlake.functions.formatting import non_null_text


def convert_columns(
    df: DataFrame, conversions: Mapping[str, Callable[[str], str]]
) -> DataFrame:
    """Apply a function from ``dealerlake.functions`` to each named column in a single projection.

    For example ``convert_columns(df, {"vbeln": identifier, "fkdat": day, "netwr": amount})``.
    """
    projection = {name: quote_identifier(name) for name in df.columns}
    projection.update(
        {name: convert(quote_identifier(name)) for name, convert in conversions.items()}
    )
    return df.selectExpr(*alias_expressions(projection))


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of all string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from every string column. Nulls and tabs are preserved."""
    return convert_columns(df, dict.fromkeys(get_string_columns(df), "trim({})".format))


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows that are null in every column. Empty strings do not count as null."""
    return df.dropna(how="all", subset=[quote_identifier(name) for name in df.columns])


def null_to_empty(df: DataFrame) -> DataFrame:
    """Cast every column to string and replace nulls with empty strings."""
    return convert_columns(df, dict.fromkeys(df.columns, non_null_text))


def conform_to_schema(
    df: DataFrame, column_mapping: Mapping[str, str], target_columns: Sequence[str]
) -> DataFrame:
    """Conform an extract to the all-string schema given by ``target_columns``.

    ``column_mapping`` maps source field names to target columns. Unmapped fields are dropped, and target columns
    with no source field are filled with empty strings. Booleans are converted to the ERP's ``X`` flags.
    """
    string_exprs = {
        field: (
            f"repeat('X', int({quote_identifier(field)}))"
            if data_type == "boolean"
            else f"string({quote_identifier(field)})"
        )
        for field, data_type in df.dtypes
    }
    mapped_exprs = {
        column: string_exprs[field]
        for field, column in column_mapping.items()
        if field in string_exprs
    }
    return df.selectExpr(
        *alias_expressions(
            {column: mapped_exprs.get(column, "''") for column in target_columns}
        )
    )


def add_audit_columns(df: DataFrame, source: str, loaded_at: datetime) -> DataFrame:
    """Add the load timestamp (``_loaded_at``) and data source (``_source``) to each row."""
    return df.selectExpr(
        "*",
        *alias_expressions(
            {"_loaded_at": literal(loaded_at), "_source": literal(source)}
        ),
    )


def filter_records(
    df: DataFrame,
    equal: Mapping[str, object] | None = None,
    among: Mapping[str, Iterable | None] | None = None,
    since: Mapping[str, date] | None = None,
) -> DataFrame:
    """Filter records by exact values, key lists and inclusive start dates. A key list of None applies no filter."""
    conditions = [F.col(name) == F.lit(value) for name, value in (equal or {}).items()]
    conditions += [
        F.col(name).isin(list(keys))
        for name, keys in (among or {}).items()
        if keys is not None
    ]
    conditions += [
        F.col(name) >= F.lit(start_date) for name, start_date in (since or {}).items()
    ]
    for condition in conditions:
        df = df.where(condition)
    return df


def filter_active(df: DataFrame, flag_col: str) -> DataFrame:
    """Drop rows whose deletion or cancellation flag is set."""
    return df.where(f"{quote_identifier(flag_col)} IS NOT TRUE")
