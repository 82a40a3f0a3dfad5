"""Tests for scalar parsing and formatting expressions. Malformed inputs are synthetic."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from dealerlake.functions import formatting, parsing, sort_keys, statuses
from dealerlake.functions.expressions import literal
from dealerlake.session import create_small_df
from tests.support import collect_tuples, utc


def evaluate(spark, expression, inputs, schema="v STRING"):
    """Map each input, a scalar or a tuple of column values, to the expression's result."""
    inputs = list(inputs)
    rows = [
        (index, *(value if isinstance(value, tuple) else (value,)))
        for index, value in enumerate(inputs)
    ]
    results = collect_tuples(
        create_small_df(spark, rows, f"n INT, {schema}"), "n", expression
    )
    return {inputs[index]: result for index, result in results}


def check(spark, expression, cases, schema="v STRING"):
    assert evaluate(spark, expression, cases, schema) == cases


@pytest.fixture(params=["true", "false"], autouse=True)
def ansi_mode(request, configure):
    """Toggle ANSI mode: results must not depend on session config. Santiago's DST transition skips midnight."""
    configure(
        {
            "spark.sql.ansi.enabled": request.param,
            "spark.sql.session.timeZone": "America/Santiago",
        }
    )


def test_text_trims_only_spaces(spark):
    check(
        spark,
        parsing.text("v"),
        {" a b  ": "a b", "\ta\n": "\ta\n", " a": " a", None: ""},
    )


def test_parse_identifier_strips_leading_zeros(spark):
    check(
        spark,
        parsing.parse_identifier("v"),
        {" 000010 ": "10", "0000": "", "0FX20": "FX20", None: ""},
    )


def test_parse_flag_is_true_only_for_uppercase_x(spark):
    check(
        spark, parsing.parse_flag("v"), {" X": True, "x": False, "": False, None: False}
    )


def test_day_parses_both_date_formats(spark):
    cases = {
        "20240229": date(2024, 2, 29),
        " 2023-12-31": date(2023, 12, 31),
        "00010101": date(1, 1, 1),
    }
    check(spark, parsing.day("v"), cases | {"99991230": date(9999, 12, 30)})


def test_day_is_null_for_sentinels_and_invalid_dates(spark):
    invalid = [
        "20230229",
        "20241301",
        "00000101",
        "2024-1-5",
        "2024-0105",
        "17.05.2024",
        "20240105\n",
        "2024",
        "",
    ]
    check(
        spark,
        parsing.day("v"),
        dict.fromkeys([*parsing.DATE_SENTINELS, *invalid, None]),
    )


def test_amount_parses_leading_or_trailing_minus_and_rounds_half_up(spark):
    cases = {
        "12.5-": "-12.5",
        "-12.5": "-12.5",
        " 007 ": "7",
        "0.005": "0.01",
        "0.005-": "-0.01",
        "": "0",
        None: "0",
    }
    cases["0." + "9" * 60] = "1"
    check(
        spark,
        parsing.amount("v"),
        {text: Decimal(value) for text, value in cases.items()},
    )


def test_amount_is_null_when_malformed_or_too_large(spark):
    invalid = [
        "1,234.50",
        "-1-",
        "1e3",
        ".5",
        "5.",
        "+5",
        "-",
        "1 2",
        "5\n",
        "١",
        "9999999999999.995",
        "9" * 50,
    ]
    check(spark, parsing.amount("v"), dict.fromkeys(invalid))


def test_parse_timestamp_uses_utc_and_falls_back_to_midnight(spark):
    midnight = datetime(2024, 9, 8)
    cases = {
        "235959": datetime(2024, 9, 8, 23, 59, 59),
        "240000": midnight,
        "1200": midnight,
        "12:0:0": midnight,
    }
    check(spark, parsing.parse_timestamp("DATE '2024-09-08'", "v"), cases)


def test_dates_format_as_midnight_in_any_time_zone(spark):
    cases = {
        date(2024, 9, 8): "08-09-2024 00:00:00",
        date(1, 2, 3): "03-02-0001 00:00:00",
        None: "",
    }
    check(
        spark,
        formatting.non_null_text(formatting.format_date_with_time("v")),
        cases,
        "v DATE",
    )


def test_numbers_format_in_plain_decimal_notation(spark):
    value = parsing.quantity("v")
    check(
        spark,
        formatting.format_two_decimals(value),
        {"125000000": "125000000.00", "0.985-": "-0.99", "0.004-": "0.00"},
    )
    check(
        spark,
        formatting.format_trimmed_decimal(value),
        {"50": "50", "0.985": "0.985", "0": "0", "1.50-": "-1.5"},
    )


def test_unit_value_avoids_double_rounding(spark):
    rng = random.Random(0)
    pairs = [
        (Decimal("2.01"), Decimal(2)),
        (Decimal("9999999999999.99"), Decimal("0.001")),
    ]
    for digits in [*range(1, 14)] * 40:
        unscaled_quantity = rng.randrange(1, 10**digits)
        near_tie_cents = (
            2 * rng.randrange(1000) + 1
        ) * unscaled_quantity // 2000 + rng.randrange(2)
        pairs.append(
            (Decimal(near_tie_cents).scaleb(-2), Decimal(unscaled_quantity).scaleb(-3))
        )
    with localcontext(prec=60):
        cases = {
            pair: str((pair[0] / pair[1]).quantize(Decimal("0.01"), ROUND_HALF_UP))
            for pair in pairs
        }
    cases[Decimal(1), Decimal(0)] = None
    check(
        spark,
        formatting.format_two_decimals(formatting.unit_value("a", "q")),
        cases,
        "a DECIMAL(15,2), q DECIMAL(13,3)",
    )


def test_composite_id_keeps_empty_segment_for_null(spark):
    check(
        spark,
        formatting.composite_id("'7'", "v", "'1'"),
        {"2024": "7_2024_1", None: "7__1"},
    )


def test_invoice_status_follows_rule_precedence(spark):
    cases = {
        (True, "", "C"): "0",
        (False, "007", "C"): "0",
        (False, "", "C"): "2",
        (False, "", ""): "2",
    }
    cases |= {(False, "", code): "1" for code in ("A", "B", "c")}
    status = statuses.invoice_status("cancelled", "reverses", "posting", ("C", ""))
    check(spark, status, cases, "cancelled BOOLEAN, reverses STRING, posting STRING")


def test_packed_ids_preserve_sort_order_and_round_trip(spark):
    ids = ["", "9", "A", "20", "100", "ñ🚜 5", "9" * 9, "1" * 10, "1" * 100]
    pairs = [(first, second) for first in ids for second in ids]
    packed = evaluate(spark, sort_keys.pack_ids("a", "b"), pairs, "a STRING, b STRING")
    assert sorted(pairs, key=packed.get) == pairs
    unpack_expr = f"array({sort_keys.first_id('v')}, {sort_keys.second_id('v')})"
    check(
        spark, unpack_expr, {sort_key: list(pair) for pair, sort_key in packed.items()}
    )


def test_literals_round_trip_special_characters_and_timestamps(spark):
    strings = [
        "O'Hara",
        "back\\slash\\",
        "${spark.app.name}",
        "two\nlines",
        "100\\%",
        "🚜",
    ]
    literals = [*map(literal, strings), literal(utc(2025, 6, 30, 6))]
    assert collect_tuples(spark.range(1), *literals) == [
        (*strings, datetime(2025, 6, 30, 6))
    ]
