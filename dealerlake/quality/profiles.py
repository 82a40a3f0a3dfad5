"""Data profiles that confirm which codes, signs and formats the business rules must handle."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.functions import parsing, statuses
from dealerlake.functions.expressions import literal, is_in
from dealerlake.operators.cleaning import filter_records
from dealerlake.operators.joins import join_dimension, union_all
from dealerlake.operators.ranking import add_row_numbers
from dealerlake.silver.shapes import get_document_headers
from dealerlake.sources import catalog
from dealerlake.sources.catalog import Source
from dealerlake.sources.landing import RawTables

# Machinery divisions start with M. Those starting with MN or MU follow another naming scheme.
_IS_MACHINERY = "division LIKE 'M%'"
_HAS_ALTERNATE_NAMING = "division LIKE 'MN%' OR division LIKE 'MU%'"


def count_by_code(df: DataFrame, code_col: str, count_col: str) -> DataFrame:
    """Count rows per code as ``count_col`` and add a ``position`` ordered by descending count."""
    counts = df.groupBy(code_col).agg(F.count("*").alias(count_col))
    return add_row_numbers(counts, [], [F.desc(count_col), code_col])


def list_machinery_manufacturers(materials: DataFrame) -> DataFrame:
    """Return the distinct manufacturers of materials in machinery divisions, numbered in lexicographic order."""
    manufacturers = (
        materials.where(f"{_IS_MACHINERY} AND manufacturer <> ''")
        .select("manufacturer")
        .distinct()
    )
    return add_row_numbers(manufacturers, [], ["manufacturer"])


def profile_division_patterns(materials: DataFrame) -> DataFrame:
    """Count materials per machinery division and flag divisions that use the alternate naming scheme."""
    divisions = materials.where(_IS_MACHINERY).groupBy("division").count()
    category_expr = (
        f"if({_HAS_ALTERNATE_NAMING}, 'Check pattern', 'Machinery') AS category"
    )
    return add_row_numbers(
        divisions.selectExpr("division", category_expr, "count AS materials"),
        [],
        ["division"],
    )


def find_plants_in_use(plants: DataFrame, billing: DataFrame) -> DataFrame:
    """Return the configured plants that appear on at least one billing item."""
    configured_plants = plants.where("code <> ''").selectExpr(
        "code AS plant", "description AS plant_name", "code_value AS company_code"
    )
    return configured_plants.join(
        billing.select("plant").distinct(), "plant", "left_semi"
    ).distinct()


def profile_credit_signs(raw_billing: DataFrame, sales_org: str) -> DataFrame:
    """Return a sales organisation's credit memo items with the net value's sign and a trailing-minus flag."""
    items = catalog.BILLING.current(
        raw_billing.selectExpr(
            "*", f"{parsing.text('netwr_i')} LIKE '%-' AS trailing_minus"
        )
    )
    credit_memos = filter_records(
        get_document_headers(items, "vbeln", "posnr"),
        {"vbtyp": statuses.CREDIT_MEMO_CATEGORY, "vkorg": sales_org},
    )
    return join_dimension(
        items, credit_memos.select("vbeln"), ["vbeln"], "left_semi"
    ).selectExpr(
        "vbeln AS billing_id",
        "posnr AS billing_item",
        "netwr_i AS net_value",
        "fkimg AS billed_qty",
        "mwsbp AS tax_amount",
        "if(netwr_i < 0, 'NEGATIVE', 'POSITIVE') AS sign_check",
        "trailing_minus",
    )


def audit_formats(raw: RawTables, sources: Iterable[Source]) -> DataFrame:
    """Count the values in each date and numeric column by format, across all rows and versions."""
    formats = union_all(
        _classify_value_formats(raw.read(source), source) for source in sources
    )
    return formats.groupBy("table_name", "column_name", "form").agg(
        F.count("*").alias("value_count")
    )


def _classify_value_formats(df: DataFrame, source: Source) -> DataFrame:
    classifiers = {
        parsing.day: _build_date_format_expr,
        parsing.amount: _build_number_format_expr,
        parsing.quantity: _build_number_format_expr,
    }
    stack_args = [
        f"{literal(name)}, {classifiers[parser](parsing.text(name), parser(name))}"
        for name, parser in source.readers.items()
        if parser in classifiers
    ]
    return df.selectExpr(
        f"{literal(source.landed_as)} AS table_name",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, form)",
    )


def _build_date_format_expr(text: str, value: str) -> str:
    return f"""CASE
        WHEN {text} = '' THEN 'BLANK'
        WHEN {is_in(text, parsing.DATE_SENTINELS)} THEN 'SENTINEL'
        WHEN {value} IS NULL THEN 'UNREADABLE'
        WHEN {text} LIKE '%-%' THEN 'ISO'
        ELSE 'COMPACT'
    END"""


def _build_number_format_expr(text: str, value: str) -> str:
    return f"""CASE
        WHEN {text} = '' THEN 'BLANK'
        WHEN {value} IS NULL THEN 'UNREADABLE'
        WHEN {text} LIKE '%-' THEN 'TRAILING_MINUS'
        WHEN {text} LIKE '-%' THEN 'LEADING_MINUS'
        ELSE 'UNSIGNED'
    END"""
