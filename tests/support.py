"""Test helpers for building small landing directories and comparing query results."""

import tomllib
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from dealerlake.sources import catalog
from dealerlake.sources.tables import PartitionLayout
from dealerlake.sql_definitions import SqlDefinitions

SQL = SqlDefinitions()
RESULT_COLUMNS = tomllib.loads(
    Path(__file__).with_name("result_columns.toml").read_text(encoding="utf-8")
)

# Splits even small test tables into multiple partitions.
NARROW_RANGE_LAYOUT = PartitionLayout(range_digits=0, ranges=16)

_ENVELOPE_TYPES = {"seq": pa.int64(), "extracted_at": pa.timestamp("us", "UTC")}
_COLUMNS = {
    source.landed_as: [*source.envelope, *source.readers]
    for source in catalog.ERP_TABLES
}
_COLUMNS["brand_rules"] = list(catalog.BRAND_RULES.readers)
_COLUMNS["config_codes"] = ["config_name", *catalog.PLANTS.readers]
LANDED_SCHEMAS = {
    table: pa.schema(
        [(name, _ENVELOPE_TYPES.get(name, pa.string())) for name in columns]
    )
    for table, columns in _COLUMNS.items()
}

_sequence_counter = count(1_000_000)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def land(landing_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Append one Parquet file to each given table and create any other missing tables as empty.

    Omitted columns are null, except that each row defaults to an insert with a new ``seq`` and a fixed ``extracted_at``.
    """
    for table, schema in LANDED_SCHEMAS.items():
        table_dir = landing_dir / f"{table}.parquet"
        if table in tables or not table_dir.exists():
            envelope = {"extracted_at": utc(2023, 1, 1), "change_mode": "I"}
            rows = [
                {"seq": next(_sequence_counter), **envelope, **row}
                for row in tables.get(table, [])
            ]
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                pa.Table.from_pylist(rows, schema),
                table_dir / f"{next(_sequence_counter)}.parquet",
            )
    return str(landing_dir)


def run_sql(landing_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against a landing directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in LANDED_SCHEMAS:
            path = Path(landing_dir, f"{table}.parquet")
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls first), with timestamps converted to naive UTC."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    values = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        for column in table.columns
    ]
    return sorted(
        zip(*values), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_matches_sql(df: DataFrame, landing_dir: str, statement: str) -> None:
    """Assert that the DataFrame matches the DuckDB result in columns, rows and duplicate counts, ignoring row order."""
    columns, expected_rows = run_sql(landing_dir, statement)
    assert df.columns == columns
    actual = Counter(collect_tuples(df))
    expected = Counter(expected_rows)
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == (
        [],
        [],
    ), "unexpected and missing rows"


def check_result_schema(query_name: str, df: DataFrame) -> DataFrame:
    """Assert that ``df`` has the column names and types expected for ``query_name``, then return it."""
    assert (
        df.schema.simpleString()
        == DataType.fromDDL(RESULT_COLUMNS[query_name]).simpleString()
    )
    return df


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def records(landing_dir: str, statement: str) -> list[dict]:
    """Run a DuckDB statement and return its rows as dicts."""
    columns, rows = run_sql(landing_dir, statement)
    return [dict(zip(columns, row)) for row in rows]


def read_landed_rows(landing_dir: str, table: str) -> list[dict]:
    """Read all rows of a landed table as dicts."""
    return pq.read_table(Path(landing_dir, f"{table}.parquet")).to_pylist()


def run_selected_checks(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> dict[str, Future]:
    """Run ``check`` concurrently with the parameters of each selected test in the module that uses this fixture.

    Small queries spend most of their time in planning, so this is much faster than running them sequentially.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    with ThreadPoolExecutor(6) as pool:
        return {
            test.nodeid: pool.submit(check, **test.callspec.params)
            for test in tests
            if request.fixturename in test.fixturenames
        }
