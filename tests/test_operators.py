"""Test generic DataFrame operators against hand-written cases and equivalent window functions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dealerlake.operators import cleaning, ranking, versions
from dealerlake.operators.brands import RULE_FIELDS, classify_brands
from dealerlake.operators.metering import RowMetrics
from dealerlake.session import MAX_CONFIG_ROWS, run_concurrently, create_small_df
from dealerlake.sources import catalog
from tests.support import collect_tuples


@pytest.fixture
def scores(spark, configure):
    """Return 3,000 rows across several partitions, with half in one skewed group and many tied scores."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return spark.range(3000).selectExpr(
        "string(id) AS name",
        "if(id % 2 = 0, 'hot', string(id % 41)) AS team",
        "pmod(hash(id), 7) AS score",
    )


def test_cleaning_trims_strings_drops_all_null_rows_and_preserves_schema(spark):
    rows = [(" a ", 1), ("\tb", None), ("", None), (None, None), (None, 2)]
    df = create_small_df(spark, rows, "`odd.name` STRING, n INT")
    cleaned_df = cleaning.trim_strings(cleaning.drop_empty_rows(df))
    assert cleaned_df.dtypes == df.dtypes
    assert collect_tuples(cleaned_df) == [
        (None, 2),
        ("", None),
        ("\tb", None),
        ("a", 1),
    ]


def test_conform_to_schema_renames_drops_and_adds_columns(spark):
    rows = [(date(2024, 1, 5), Decimal("-0.5"), "x"), (None, None, None)]
    extract_df = create_small_df(
        spark, rows, "Day DATE, Qty DECIMAL(13,3), Other STRING"
    )
    conformed_df = cleaning.conform_to_schema(
        extract_df, {"Day": "d", "Qty": "q", "Batch": "b"}, ["q", "d", "b"]
    )
    assert collect_tuples(conformed_df) == [
        (None, None, ""),
        ("-0.500", "2024-01-05", ""),
    ]


def test_conform_to_schema_converts_booleans_to_flags(spark):
    extract_df = create_small_df(
        spark, [(True,), (False,), (None,)], "Cancelled BOOLEAN"
    )
    assert collect_tuples(
        cleaning.conform_to_schema(extract_df, {"Cancelled": "fksto"}, ["fksto"])
    ) == [(None,), ("",), ("X",)]


def test_filter_records_combines_conditions(spark):
    day = date(2024, 1, 1)
    rows = [
        ("1", "A", day),
        ("2", "A", day),
        ("1", "B", day),
        ("1", "A", date(2023, 12, 31)),
        ("1", "A", None),
    ]
    df = create_small_df(spark, rows, "id STRING, company STRING, day DATE")
    assert (
        collect_tuples(
            cleaning.filter_records(df, {"company": "A"}, {"id": ["1"]}, {"day": day})
        )
        == rows[:1]
    )
    assert cleaning.filter_records(df, among={"id": None}).count() == 5
    assert cleaning.filter_records(df, among={"id": []}).count() == 0


def test_upsert_keeps_latest_version_and_prefers_incoming_row_on_tie(spark):
    schema = "id STRING, seq INT, origin STRING"
    target_df = create_small_df(spark, [(key, 5, "stored") for key in "abcd"], schema)
    updates = [
        ("a", 4, "late"),
        ("b", 5, "again"),
        ("c", 6, "old"),
        ("c", 7, "new"),
        ("e", 1, "new"),
        ("e", 1, "new"),
    ]
    merged_df = versions.upsert(
        target_df, create_small_df(spark, updates, schema), ["id"]
    )
    assert collect_tuples(merged_df, "id", "origin") == list(
        zip("abcde", ["stored", "again", "new", "stored", "new"])
    )


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_add_row_numbers_matches_window_function(scores, groups):
    numbered_df = ranking.add_row_numbers(scores, groups, [F.desc("score"), "name"])
    window_expr = f"row_number() OVER ({'PARTITION BY team' if groups else ''} ORDER BY score DESC, name)"
    assert collect_tuples(numbered_df) == collect_tuples(scores, "*", window_expr)


def test_rank_descending_matches_window_function(scores):
    ranked_df = ranking.rank_descending(scores, ["team"], "score", "name", "rank")
    assert collect_tuples(ranked_df) == collect_tuples(
        scores, "*", "rank() OVER (PARTITION BY team ORDER BY score DESC)"
    )


@pytest.mark.parametrize("block_rows", [1, 2, 50])
def test_lag_and_lead_cross_block_boundaries(scores, block_rows):
    numbered_df = ranking.add_row_numbers(scores, ["team"], ["name"])
    result_df = ranking.with_lag_lead(
        numbered_df,
        ["team"],
        "position",
        {"last": "name"},
        {"next": "score"},
        block_rows,
    )
    window = "OVER (PARTITION BY team ORDER BY name)"
    assert collect_tuples(result_df) == collect_tuples(
        numbered_df, "*", f"lag(name) {window}", f"lead(score) {window}"
    )


def test_classify_brands_rejects_rule_table_over_row_limit(spark):
    rules = [("B", "PART", "mfrnr", "IN", "1", "PARTS", "")] * (MAX_CONFIG_ROWS + 1)
    with pytest.raises(ValueError, match="more than"):
        classify_brands(
            spark.range(0), create_small_df(spark, rules, catalog.BRAND_RULES.schema)
        )


@pytest.mark.parametrize("brands", [1, 200])
@pytest.mark.parametrize("count", [200, MAX_CONFIG_ROWS])
def test_classify_brands_handles_large_rule_tables(spark, brands, count):
    conditions = [
        (f"B{number % brands}", "PART", "mfrnr", "IN", str(number), "PARTS", "")
        for number in range(count)
    ]
    materials_df = spark.range(count + 1).selectExpr(
        *(f"string(id) AS {field}" for field in RULE_FIELDS)
    )
    classified_df = classify_brands(
        materials_df, create_small_df(spark, conditions, catalog.BRAND_RULES.schema)
    )
    expected = [(value, brand) for brand, _, _, _, value, *_ in conditions] + [
        (str(count), "OTHER")
    ]
    assert collect_tuples(classified_df, "mfrnr", "brand") == sorted(expected)


def test_row_metrics_are_computed_when_optimizer_prunes_branch(spark):
    metrics = RowMetrics(spark.range(5), largest="max(id)")
    metrics.rows.where("false").write.format("noop").mode("append").save()
    assert (metrics.count, metrics["largest"]) == (5, 4)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda size: 1 / size, [1, 0])
