"""Tests for the physical plan properties required to handle large and skewed input."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from dealerlake import Landing
from dealerlake.gold import feeds
from dealerlake.operators.joins import join_dimension
from dealerlake.operators.versions import get_first_per_key
from dealerlake.settings import PREVIOUS_CUTOFF, SAMPLE_SETTINGS
from dealerlake.silver.entities import BILLING, SALES_ORDER, Silver
from dealerlake.silver.store import SilverStore
from dealerlake.sources import catalog
from tests.support import get_executed_plan

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_versions_are_partially_deduplicated_before_single_shuffle(spark, sample):
    plan = get_executed_plan(Silver.of_sample(spark, sample).read(BILLING))
    _, before_shuffle = plan.split("Exchange hashpartitioning")
    assert re.search(r"WindowGroupLimit .*Partial", before_shuffle)


def test_scan_prunes_columns_and_pushes_down_cutoff_filter(spark, sample, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(
        Landing(spark, sample, PREVIOUS_CUTOFF).current(catalog.BILLING).select("werks")
    )
    columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan).group(1)
    )
    assert columns == ["seq", "extracted_at", "change_mode", "vbeln", "posnr", "werks"]
    assert "LessThan(extracted_at" in plan


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_join_dimension_splits_skewed_partition(spark, configure, how):
    configure(
        NO_BROADCAST
        | {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    fact_df = spark.range(90_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id % 997)) AS k", "hash(id)"
    )
    dimension_df = get_first_per_key(
        spark.range(2000).selectExpr("string(id % 1000) AS k", "id"), ["k"], ["id"]
    )
    joined_df = join_dimension(fact_df, dimension_df, ["k"], how)
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("k").agg(F.expr("max(struct(*))"))
    )


@pytest.mark.parametrize("feed", feeds.ALL_FEEDS, ids=lambda feed: feed.name)
def test_feeds_require_no_broadcast_cross_join_python_udf_or_single_partition(
    spark, dirty, configure, feed
):
    configure(NO_BROADCAST)
    plan = get_executed_plan(feed.build(Silver.of_sample(spark, dirty)))
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)


def test_sales_census_scans_billing_once_with_bounded_shuffle_count(
    spark, sample, configure
):
    configure(NO_BROADCAST | {"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(feeds.SALES_CENSUS.build(Silver.of_sample(spark, sample)))
    assert plan.count("billing_raw.parquet") == 1
    assert len(re.findall(r"- Exchange hashpartitioning", plan)) <= 17


def test_sales_order_merge_scans_document_flow_once(
    spark, sample, lake, configure, monkeypatch
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    SilverStore(Landing(spark, sample, PREVIOUS_CUTOFF), lake, SAMPLE_SETTINGS).rebuild(
        SALES_ORDER
    )
    silver = SilverStore(Landing(spark, sample), lake, SAMPLE_SETTINGS)
    plans = []

    def capture_plans(target_class, method_name, get_df):
        original = getattr(target_class, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().sparkPlan().toString())
            return original(self, *args, **kwargs)

        monkeypatch.setattr(target_class, method_name, wrapper)

    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    capture_plans(type(spark.range(0)), "collect", lambda df: df)
    silver.merge(SALES_ORDER, silver.raw.read(catalog.SALES_ORDER))
    assert "".join(plans).count("doc_flow.parquet") == 1
