"""Helpers for building Spark SQL expression strings."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime

_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: str | date | datetime) -> str:
    """Render a value as a SQL literal. ``$`` is escaped because Spark would substitute ``${name}``."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_LTZ '{value.astimezone(UTC).isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return f"'{value.translate(_STRING_ESCAPES)}'"


def quote_identifier(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_in(column: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``values`` is empty."""
    literals = ", ".join(map(literal, values))
    return f"{column} IN ({literals})" if literals else "false"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Build a projection from a mapping of output names to expressions."""
    return [
        f"{expression} AS {quote_identifier(name)}"
        for name, expression in expressions.items()
    ]


def decimal_sum(value: str, scale: int = 2) -> str:
    """Sum a decimal expression exactly, treating nulls as zero."""
    return f"cast(coalesce(sum({value}), 0) AS DECIMAL(28,{scale}))"
