"""Tests that loads and deliveries minimise scans and shuffles. All test data is synthetic."""

import re
from dataclasses import replace

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrameWriter

from dealerlake import Landing
from dealerlake.gold import feeds
from dealerlake.gold.queries import publish_and_read_feeds
from dealerlake.operators import spreading
from dealerlake.settings import SAMPLE_SETTINGS
from dealerlake.silver.entities import BILLING
from dealerlake.streaming.billing import SalesCensus
from tests import partners
from tests.support import SQL, assert_matches_sql, land, collect_tuples

cloudpickle.register_pickle_by_value(partners)


@pytest.fixture
def writes(monkeypatch, configure):
    """Capture the physical plan of every Parquet write, keyed by output path."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **options):
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        return original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


def count_shuffles(plans, path_filter=""):
    return sum(
        len(re.findall(r"\bExchange ", plan))
        for path, plan in plans.items()
        if path_filter in path
    )


def write_invoice_feed(lake, num_rows, text_expr="'a'"):
    df = lake.spark.range(num_rows).selectExpr(
        "string(id) AS id", f"{text_expr} AS text"
    )
    return lake.table("gold", "invoice").replace(df).rows


def items(documents, item_numbers=(10,), **columns):
    return [
        {"vbeln": str(document), "posnr": str(item), **columns}
        for document in documents
        for item in item_numbers
    ]


def test_feeds_of_same_entity_share_one_scan_and_deduplication(spark, dirty, writes):
    feed_dfs = publish_and_read_feeds(spark, dirty, [feeds.INVOICE, feeds.INVOICE_ITEM])
    assert "".join(writes.values()).count("billing_raw.parquet") == 1
    assert count_shuffles(writes, "/silver/billing/") == 1
    for feed, df in feed_dfs.items():
        assert_matches_sql(df, dirty, SQL.statement(feed.table_name))


def test_large_sales_census_batch_is_split_across_tasks(
    spark, inbox, lake, monkeypatch
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 20)
    SalesCensus(
        Landing(spark, land(inbox, billing_raw=items(range(1, 201)))),
        lake,
        SAMPLE_SETTINGS,
    ).catch_up()
    rows_per_file_df = (
        lake.table("streams", "sales_census")
        .read()
        .groupBy("_metadata.file_path")
        .count()
    )
    row_counts = [
        row_count for (row_count,) in collect_tuples(rows_per_file_df, "count")
    ]
    assert sum(row_counts) == 200
    assert max(row_counts) < 100
