"""Parse the ERP's string-encoded values. Unparseable values become null instead of raising an error."""

from dealerlake.functions.expressions import literal

# Sentinel values the ERP uses for a missing date.
DATE_SENTINELS = ("00000000", "99991231", "9999-12-31")

_DATE_PATTERN = r"\A(?!0000|9999-?12-?31)[0-9]{4}(-?)[0-9]{2}\1[0-9]{2}\z"
_TIME_PATTERN = r"\A([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"
_NUMBER_PATTERN = r"[0-9]+(\.[0-9]+)?"


def text(column: str) -> str:
    """Trim surrounding spaces and replace null with the empty string."""
    return f"coalesce(trim({column}), '')"


def parse_identifier(column: str) -> str:
    """Trim an ID and strip its leading zeros. IDs may be alphanumeric, so they remain strings."""
    return f"trim(LEADING '0' FROM {text(column)})"


def parse_flag(column: str) -> str:
    """Parse an ERP flag as a non-null boolean, where ``X`` is true."""
    return f"({text(column)} = 'X')"


def day(column: str) -> str:
    """Parse a ``yyyyMMdd`` or ``yyyy-MM-dd`` date, returning null for sentinels and invalid values."""
    value = f"trim({column})"
    hyphenated = f"concat_ws('-', substr({value}, 1, 4), substr({value}, 5, 2), substr({value}, 7, 2))"
    iso = f"if(length({value}) = 8, {hyphenated}, {value})"
    return f"CASE WHEN {value} RLIKE {literal(_DATE_PATTERN)} THEN try_cast({iso} AS DATE) END"


def amount(column: str) -> str:
    """Parse a currency amount; see ``number``."""
    return number(column, "DECIMAL(15,2)")


def quantity(column: str) -> str:
    """Parse a quantity; see ``number``."""
    return number(column, "DECIMAL(13,3)")


def number(column: str, decimal_type: str) -> str:
    """Parse a plain decimal with an optional leading or trailing minus. Blank is zero; extra places round half up."""
    value = text(column)
    leading_minus_pattern = literal(rf"\A-?{_NUMBER_PATTERN}\z")
    trailing_minus_pattern = literal(rf"\A{_NUMBER_PATTERN}-\z")
    return f"""try_cast(CASE
        WHEN {value} RLIKE {leading_minus_pattern} THEN {value}
        WHEN {value} RLIKE {trailing_minus_pattern} THEN concat('-', replace({value}, '-'))
        WHEN {value} = '' THEN '0'
    END AS {decimal_type})"""


def parse_timestamp(date_column: str, time_column: str) -> str:
    """Combine a date and an ``HHmmss`` string into a UTC timestamp, using midnight if the time is invalid."""
    hours, minutes, seconds = (
        f"try_cast(substr({time_column}, {start}, 2) AS INT)" for start in (1, 3, 5)
    )
    elapsed = f"if({time_column} RLIKE {literal(_TIME_PATTERN)}, {hours} * 3600 + {minutes} * 60 + {seconds}, 0)"
    return f"timestamp_seconds(unix_date({date_column}) * 86400L + {elapsed})"


def extract_digits(column: str) -> str:
    """Extract the ASCII digits from a tax ID or phone number."""
    return f"regexp_replace({column}, '[^0-9]+', '')"


def full_name(first_line: str, second_line: str) -> str:
    """Concatenate two trimmed name lines, separated by a space if both are non-blank."""
    return f"trim(concat({first_line}, ' ', {second_line}))"


def default_if_blank(column: str, default: str) -> str:
    """Replace an empty string with ``default``."""
    return f"if({column} = '', {literal(default)}, {column})"
