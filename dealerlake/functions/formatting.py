"""Format typed values as strings for the partner feeds."""

from datetime import datetime


def non_null_text(column: str) -> str:
    """Cast a value to string, replacing null with the empty string."""
    return f"coalesce(cast({column} AS STRING), '')"


def format_date(column: str) -> str:
    """Format a date as ``dd-MM-yyyy``, slicing its ISO string to avoid time zone conversion."""
    iso = f"cast({column} AS STRING)"
    return f"concat(substr({iso}, 9, 2), substr({iso}, 5, 4), substr({iso}, 1, 4))"


def format_date_with_time(column: str) -> str:
    """Format a date as ``dd-MM-yyyy 00:00:00``, even when DST skips midnight in the session time zone."""
    return f"concat({format_date(column)}, ' 00:00:00')"


def format_load_time(loaded_at: datetime) -> str:
    """Format the run's load time as ``dd-MM-yyyy HH:mm:ss``."""
    return loaded_at.strftime("%d-%m-%Y %H:%M:%S")


def format_two_decimals(column: str) -> str:
    """Format a decimal to two places, rounding half away from zero, with a leading minus and no digit grouping."""
    return f"cast(cast({column} AS DECIMAL(20,2)) AS STRING)"


def format_trimmed_decimal(column: str) -> str:
    """Format a decimal unrounded, stripping trailing zeros and any trailing point. Its scale must be positive."""
    return f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM cast({column} AS STRING)))"


def unit_value(total: str, quantity: str) -> str:
    """Compute the per-unit value using decimal division, returning null for a zero quantity."""
    return f"try_divide({total}, {quantity})"


def zero_pad(column: str, width: int) -> str:
    """Left-pad an ID with zeros to ``width`` without truncating longer IDs."""
    return f"lpad({column}, greatest(length({column}), {width}), '0')"


def composite_id(*parts: str) -> str:
    """Concatenate the parts with underscores, treating nulls as empty strings to preserve their position."""
    return f"concat_ws('_', {', '.join(map(non_null_text, parts))})"
