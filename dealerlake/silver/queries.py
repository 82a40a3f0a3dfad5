"""Predefined silver jobs. Each reads a landing directory, writes to a scratch lake and returns the result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dealerlake.operators.joins import join_dimension
from dealerlake.session import run_concurrently, create_small_df
from dealerlake.settings import PREVIOUS_CUTOFF, SAMPLE_SETTINGS
from dealerlake.silver import entities
from dealerlake.silver.entities import Entity
from dealerlake.silver.ingest import ingest
from dealerlake.silver.merge_reports import apply_delta_feed, merge_with_actions
from dealerlake.silver.store import SilverStore
from dealerlake.sources import catalog
from dealerlake.sources.catalog import Source
from dealerlake.sources.lake import Lake
from dealerlake.sources.landing import Landing, build_cutoff_predicate


def silver_customer(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return cleaned customers, including those marked for deletion."""
    return _rebuild_entity(spark, landing_dir, entities.CUSTOMER)


def silver_seller(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return cleaned sellers, with ids that match those on orders and invoices."""
    return _rebuild_entity(spark, landing_dir, entities.SELLER)


def silver_material(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return materials per plant, classified by the brand rules."""
    return _rebuild_entity(spark, landing_dir, entities.MATERIAL)


def silver_equipment(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return equipment with VIN, batch, model and vehicle state (new or used)."""
    return _rebuild_entity(spark, landing_dir, entities.EQUIPMENT)


def silver_sales_order(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return typed order items with their status."""
    return _merge_entity(spark, landing_dir, entities.SALES_ORDER)


def silver_billing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return typed billing items with invoice type and status."""
    return _merge_entity(spark, landing_dir, entities.BILLING)


def silver_receivable(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return typed receivable lines with their status, excluding the ledger columns used only by reports."""
    return _merge_entity(spark, landing_dir, entities.RECEIVABLE).drop(
        "debit_credit", "payment_terms", "billing_id"
    )


def apply_order_deltas(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the first order extract as a snapshot, apply later extracts as deltas and return the order items."""
    source = catalog.SALES_ORDER
    orders_df = source.keyed(Landing(spark, landing_dir).read(source))
    (first_extract_micros,) = orders_df.selectExpr(
        "coalesce(min(unix_micros(extracted_at)), 0)"
    ).first()
    is_snapshot = f"extracted_at = timestamp_micros({first_extract_micros})"
    table = Lake.scratch(spark).table("silver", "order_replica", source.document)
    return apply_delta_feed(
        source,
        orders_df.where(is_snapshot),
        orders_df.where(f"NOT {is_snapshot}"),
        table,
    ).selectExpr(
        "vbeln AS order_id",
        "posnr AS order_item",
        "seq",
        "kwmeng AS quantity",
        "netwr AS net_value",
        "abgru AS rejection_reason",
        "in_snapshot",
        "deltas",
    )


def merge_receivable_increment(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Merge the receivables that landed since the previous cutoff and report the action taken for each line."""
    silver = _create_scratch_silver(spark, landing_dir, PREVIOUS_CUTOFF)
    silver.rebuild(entities.RECEIVABLE)
    increment_df = (
        Landing(spark, landing_dir)
        .read(catalog.RECEIVABLE)
        .where(f"NOT {build_cutoff_predicate(PREVIOUS_CUTOFF)}")
    )
    return merge_with_actions(
        silver, entities.RECEIVABLE, increment_df, ["is_cleared"]
    ).selectExpr(
        *entities.RECEIVABLE.key,
        "action",
        "old.seq AS old_seq",
        "new.seq AS new_seq",
        "old.is_cleared AS was_cleared",
        "new.is_cleared AS is_cleared",
    )


def ingest_source_clean(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Run generic ingestion on the document partners table and return the cleaned rows."""
    source = catalog.DOC_PARTNERS
    table = Lake.scratch(spark).table("silver", source.landed_as)
    ingest(spark.read.parquet(Landing(spark, landing_dir).path(source)), table)
    return table.read()


def ingest_stage_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Run generic ingestion on every ERP table and return the row counts at each stage."""
    landing = Landing(spark, landing_dir)
    lake = Lake.scratch(spark)

    def ingest_table(source: Source) -> tuple:
        return source.landed_as, *ingest(
            landing.read(source), lake.table("silver", source.landed_as)
        )

    return create_small_df(
        spark,
        run_concurrently(spark, ingest_table, catalog.ERP_TABLES),
        "table_name STRING, rows_read BIGINT, rows_cleaned BIGINT, rows_written BIGINT, values_trimmed BIGINT",
    )


def _create_scratch_silver(
    spark: SparkSession, landing_dir: str, cutoff: date | None = None
) -> SilverStore:
    return SilverStore(
        Landing(spark, landing_dir, cutoff), Lake.scratch(spark), SAMPLE_SETTINGS
    )


def _rebuild_entity(spark: SparkSession, landing_dir: str, entity: Entity) -> DataFrame:
    silver = _create_scratch_silver(spark, landing_dir)
    silver.rebuild(entity)
    return silver.read(entity)


def _merge_entity(spark: SparkSession, landing_dir: str, entity: Entity) -> DataFrame:
    silver = _create_scratch_silver(spark, landing_dir)
    silver.merge(entity, silver.raw.read(entity.source))
    return silver.read(entity)
