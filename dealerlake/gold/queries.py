"""Predefined feed queries. Each loads a landing folder into a gold table in a scratch lake, in one query plan."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from dealerlake.gold import feeds
from dealerlake.gold.exports import export_counts, export_feed
from dealerlake.gold.feeds import Feed
from dealerlake.gold.fields import LOAD_TIME_FIELD
from dealerlake.session import run_concurrently
from dealerlake.settings import PREVIOUS_CUTOFF, SAMPLE_SETTINGS, RunSettings
from dealerlake.silver.entities import BILLING, Silver
from dealerlake.silver.store import SilverStore
from dealerlake.sources.lake import Lake
from dealerlake.sources.landing import Landing


def gold_customer(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return all customers with their tax id and contact details."""
    return publish_and_read_feed(spark, landing_dir, feeds.CUSTOMER)


def gold_property(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return one property per customer."""
    return publish_and_read_feed(spark, landing_dir, feeds.PROPERTY)


def gold_item(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the configured brand's materials, one row per material and plant."""
    return publish_and_read_feed(spark, landing_dir, feeds.ITEM)


def gold_seller(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return all sellers with their tax id and contact details."""
    return publish_and_read_feed(spark, landing_dir, feeds.SELLER)


def gold_order(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return all orders with their overall status."""
    return publish_and_read_feed(spark, landing_dir, feeds.ORDER)


def gold_order_item(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return all order items with their status and unit value."""
    return publish_and_read_feed(spark, landing_dir, feeds.ORDER_ITEM)


def gold_invoice(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return all billing documents with their type and status."""
    return publish_and_read_feed(spark, landing_dir, feeds.INVOICE)


def gold_invoice_item(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return all billing items with their unit value, material category and any invoice they reverse."""
    return publish_and_read_feed(spark, landing_dir, feeds.INVOICE_ITEM)


def gold_invoice_item_example_style(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return invoice items formatted to match the partner's sample payload."""
    return publish_and_read_feed(
        spark,
        landing_dir,
        feeds.INVOICE_ITEM,
        replace(SAMPLE_SETTINGS, feed_style="example"),
    )


def gold_receivable(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return all receivable lines with their due date and payment status."""
    return publish_and_read_feed(spark, landing_dir, feeds.RECEIVABLE)


def gold_sales_census(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the configured brand's sales with customer details, plus VIN, model and state for machines."""
    return publish_and_read_feed(spark, landing_dir, feeds.SALES_CENSUS)


def feed_csv_export(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Export the sales census to CSV and read it back."""
    census_df = feeds.SALES_CENSUS.build(Silver.of_sample(spark, landing_dir))
    return export_feed(census_df, Lake.scratch(spark).path("gold", "sales_census_csv"))


def export_counts_csv(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Export item counts per billing document from the stored silver table to one CSV file and read it back."""
    silver = SilverStore(
        Landing(spark, landing_dir), Lake.scratch(spark), SAMPLE_SETTINGS
    )
    silver.rebuild(BILLING)
    return export_counts(
        silver.read(BILLING), silver.lake.path("gold", "billing_counts_csv"), files=1
    )


def publish_and_read_feed(
    spark: SparkSession,
    landing_dir: str,
    feed: Feed,
    settings: RunSettings = SAMPLE_SETTINGS,
) -> DataFrame:
    """Publish a feed from a landing folder to a scratch lake and read it back."""
    lake = Lake.scratch(spark)
    feed.publish(Silver(Landing(spark, landing_dir), settings), lake)
    return feed.table(lake).read()


def publish_and_read_feeds(
    spark: SparkSession, landing_dir: str, selected_feeds: Sequence[Feed]
) -> dict[Feed, DataFrame]:
    """Publish several feeds to a scratch lake and read them back. Shared source entities are materialized once."""
    lake = Lake.scratch(spark)
    silver = SilverStore(Landing(spark, landing_dir), lake, SAMPLE_SETTINGS)
    feeds_per_entity = Counter(feed.entity for feed in selected_feeds)
    run_concurrently(
        spark,
        silver.rebuild,
        [entity for entity, count in feeds_per_entity.items() if count > 1],
    )
    run_concurrently(spark, lambda feed: feed.publish(silver, lake), selected_feeds)
    return {feed: feed.table(lake).read() for feed in selected_feeds}
