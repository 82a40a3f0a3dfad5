"""Reference implementations of the queries in DuckDB SQL. Tests compare each query's output against them.

Every ``sql/<name>.sql`` file is a single SELECT over the landing tables. It may reference other definitions by
name, including these, which are generated for each source:

- ``typed_<source>``: all rows, with every column parsed.
- ``keyed_<source>``: the parsed rows whose key is populated.
- ``current_<source>``: the latest record for each key, excluding deleted records.
- ``runs_<source>``: the keyed rows visible to each of the three sample runs, with that run's watermarks.
- ``loaded_<source>``: the version of each record in bronze after each of those runs.
"""

import re
from pathlib import Path

from dealerlake.functions import parsing
from dealerlake.sources import catalog
from dealerlake.sources.catalog import Source

_TEXT_SQL = "trim(coalesce(@, ''), ' ')"
_NUMBER_SQL = rf"""CASE
    WHEN {_TEXT_SQL} = '' THEN 0
    WHEN regexp_full_match({_TEXT_SQL}, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST({_TEXT_SQL} AS #)
    WHEN regexp_full_match({_TEXT_SQL}, '[0-9]+(\.[0-9]+)?-') THEN -TRY_CAST(rtrim({_TEXT_SQL}, '-') AS #)
END"""
_DATE_SQL = f"""CASE
    WHEN regexp_full_match({_TEXT_SQL}, '[0-9]{{8}}|[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {_TEXT_SQL} NOT LIKE '0000%'
    THEN nullif(try_strptime(replace({_TEXT_SQL}, '-', ''), '%Y%m%d')::DATE, DATE '9999-12-31')
END"""

# SQL template for each column parser; @ is a placeholder for the column name.
READ_COLUMN_SQL = {
    parsing.text: _TEXT_SQL,
    parsing.parse_identifier: f"ltrim({_TEXT_SQL}, '0')",
    parsing.parse_flag: f"{_TEXT_SQL} = 'X'",
    parsing.day: _DATE_SQL,
    parsing.amount: _NUMBER_SQL.replace("#", "DECIMAL(15,2)"),
    parsing.quantity: _NUMBER_SQL.replace("#", "DECIMAL(13,3)"),
}

WATERMARK_RUNS_SQL = """
WITH seen AS (
    SELECT DISTINCT * FROM keyed_{name} JOIN sample_runs ON epoch_us(extracted_at) < cutoff OR cutoff IS NULL
), marks AS (
    SELECT run_no, max({dated}) AS mark_after, lag(max({dated})) OVER (ORDER BY run_no) AS mark_before
    FROM seen GROUP BY run_no
)
SELECT *, mark_before IS NULL OR coalesce({dated} >= mark_before, false) AS taken,
    bool_or(taken) OVER (PARTITION BY seq ORDER BY run_no) AS ever_taken
FROM seen JOIN marks USING (run_no)
"""

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


class SqlDefinitions:
    """Registry of SQL definitions loaded from this package and any additional folders."""

    def __init__(self, *folders: Path) -> None:
        sql_files = (
            path
            for folder in (Path(__file__).parent, *folders)
            for path in folder.rglob("*.sql")
        )
        self._selects = {
            path.stem: path.read_text(encoding="utf-8") for path in sql_files
        }
        for source in (*catalog.ERP_TABLES, *catalog.CONFIG_SOURCES):
            self._selects |= _build_source_definitions(source)

    def __contains__(self, name: str) -> bool:
        return name in self._selects

    def statement(self, name: str) -> str:
        """Build a self-contained SQL statement for ``name``, with its dependencies included as CTEs."""
        ctes: dict[str, str] = {}

        def add_cte(cte_name: str) -> None:
            if cte_name in self and cte_name not in ctes:
                for dependency in _TABLE_REFERENCE_PATTERN.findall(
                    self._selects[cte_name]
                ):
                    add_cte(dependency)
                ctes[cte_name] = (
                    f"{cte_name} AS (\n{self._selects[cte_name].strip()}\n)"
                )

        add_cte(name)
        return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def _build_source_definitions(source: Source) -> dict[str, str]:
    name, key = source.name, ", ".join(source.key)
    exprs = [
        f"{READ_COLUMN_SQL[parser].replace('@', column)} AS {column}"
        for column, parser in source.readers.items()
    ]
    typed_sql = (
        f"SELECT {', '.join([*source.envelope, *exprs])} FROM {source.landed_as}"
    )
    if source.config_name:
        typed_sql += f" WHERE trim(config_name, ' ') = '{source.config_name}'"
    definitions = {f"typed_{name}": typed_sql}
    if source.key:
        has_key = " AND ".join(
            f"{column} <> ''"
            for column in source.key
            if column not in source.may_be_blank
        )
        is_latest = f"row_number() OVER (PARTITION BY {key} ORDER BY seq DESC) = 1"
        definitions[f"keyed_{name}"] = f"SELECT * FROM typed_{name} WHERE {has_key}"
        definitions[f"current_{name}"] = (
            f"SELECT * FROM keyed_{name} QUALIFY {is_latest} AND NOT {source.is_deletion}"
        )
    if source.watermark_column:
        is_latest = (
            f"row_number() OVER (PARTITION BY run_no, {key} ORDER BY seq DESC) = 1"
        )
        definitions[f"runs_{name}"] = WATERMARK_RUNS_SQL.format(
            name=name, dated=source.watermark_column
        )
        definitions[f"loaded_{name}"] = (
            f"SELECT * FROM runs_{name} WHERE ever_taken QUALIFY {is_latest}"
        )
    return definitions
