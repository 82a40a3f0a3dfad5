"""Predefined profiling, listing and audit queries over a landing folder."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dealerlake.bronze import queries as bronze
from dealerlake.gold.feeds import ALL_FEEDS
from dealerlake.quality import integrity, listings, profiles, reconciliation
from dealerlake.settings import SAMPLE_SETTINGS
from dealerlake.silver.entities import (
    BILLING,
    CUSTOMER,
    EQUIPMENT,
    MATERIAL,
    RECEIVABLE,
    SALES_ORDER,
    Silver,
)
from dealerlake.silver.shapes import deduplicate_materials
from dealerlake.sources import catalog
from dealerlake.sources.landing import Landing

# Filters that scope the profiles and listings to a subset of the sample dealer's data.
SALES_ORG = "1000"
COMPANY = "1000"
PROFILE_START = date(2023, 1, 1)
LISTING_START = date(2024, 1, 1)
PREVIEW_DOCUMENT_LIMIT = 10


def billing_status_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Count billing documents per posting status to confirm which codes the status rule must handle."""
    headers = listings.list_billing_documents(
        Silver.of_sample(spark, folder).read(BILLING), SALES_ORG, PROFILE_START
    )
    return profiles.count_by_code(headers, "billing_status", "documents")


def manufacturer_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Count materials per manufacturer number, as the basis for spare part rules."""
    materials_with_manufacturer = _read_distinct_materials(spark, folder).where(
        "manufacturer <> ''"
    )
    return profiles.count_by_code(
        materials_with_manufacturer, "manufacturer", "materials"
    )


def division_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Count materials per division, including blanks, as the basis for machine rules and vehicle states."""
    return profiles.count_by_code(
        _read_distinct_materials(spark, folder), "division", "materials"
    )


def machinery_manufacturers(spark: SparkSession, folder: str) -> DataFrame:
    """List the manufacturer numbers that appear in machinery divisions."""
    return profiles.list_machinery_manufacturers(
        _read_distinct_materials(spark, folder)
    )


def division_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """List the machinery divisions in use and flag those that use the alternate naming scheme."""
    return profiles.profile_division_patterns(_read_distinct_materials(spark, folder))


def plants_in_use(spark: SparkSession, folder: str) -> DataFrame:
    """List the configured plants that have billing items."""
    silver = Silver.of_sample(spark, folder)
    return profiles.find_plants_in_use(
        silver.raw.typed(catalog.PLANTS), silver.read(BILLING)
    )


def credit_sign_check(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the sign and trailing-minus notation of raw credit memo amounts."""
    return profiles.profile_credit_signs(
        Landing(spark, folder).read(catalog.BILLING), SALES_ORG
    )


def landing_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count date and numeric values in the landed transactions by format, including unparseable values."""
    return profiles.audit_formats(Landing(spark, folder), catalog.TRANSACTION_SOURCES)


def receivable_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List one company's recent open and cleared receivable lines, numbered by descending posting date."""
    return listings.list_receivables(
        Silver.of_sample(spark, folder).read(RECEIVABLE), COMPANY, LISTING_START
    )


def order_flow_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List the invoices linked to each order in the document flow, numbered by date."""
    silver = Silver.of_sample(spark, folder)
    return listings.list_order_invoices(
        silver.raw.typed(catalog.DOC_FLOW), silver.read_own(SALES_ORDER)
    )


def newest_billing_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return one sales organisation's ten most recently billed documents."""
    headers = listings.list_billing_documents(
        Silver.of_sample(spark, folder).read(BILLING), SALES_ORG, LISTING_START
    )
    return listings.get_latest_documents(headers, PREVIEW_DOCUMENT_LIMIT)


def scenario_record_picks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each test scenario's matching record count and a sample ID to use as a fixture."""
    return listings.select_scenario_samples(Silver.of_sample(spark, folder))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find references to customers, materials, sellers and orders that do not exist."""
    return integrity.find_orphan_references(Landing(spark, folder), SAMPLE_SETTINGS)


def key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find batches with multiple machines, receivable IDs with multiple lines and documents with multiple sellers."""
    landing = Landing(spark, folder)
    return integrity.find_key_conflicts(
        landing.current(catalog.EQUIPMENT),
        landing.current(catalog.RECEIVABLE),
        landing.typed(catalog.DOC_PARTNERS),
    )


def equipment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of billed machines with a matching equipment record."""
    silver = Silver.of_sample(spark, folder)
    return integrity.compute_equipment_coverage(
        silver.read(BILLING), silver.read(MATERIAL), silver.read_own(EQUIPMENT)
    )


def machines_without_vin(spark: SparkSession, folder: str) -> DataFrame:
    """Find billed machines with no VIN in the census, each with the issue to fix in the ERP."""
    silver = Silver.of_sample(spark, folder)
    return integrity.find_machines_without_vin(
        silver.read(BILLING), silver.read(MATERIAL), silver.read_own(EQUIPMENT)
    )


def config_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find plants and machine divisions used in billing but missing from the manually maintained code lists."""
    silver = Silver.of_sample(spark, folder)
    plants = silver.raw.typed(catalog.PLANTS)
    vehicle_states = silver.raw.typed(catalog.VEHICLE_STATES)
    return integrity.find_missing_config_codes(
        silver.read(BILLING), silver.read(MATERIAL), plants, vehicle_states
    )


def census_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize all billing items by outcome: included in the sales census or excluded by a named rule."""
    silver = Silver.of_sample(spark, folder)
    return integrity.summarize_census_exclusions(
        silver.read(BILLING),
        silver.read(CUSTOMER),
        silver.read(MATERIAL),
        silver.settings.brand,
    )


def header_item_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find billing documents whose header amount differs from the sum of their items."""
    return reconciliation.reconcile_headers_with_items(
        Silver.of_sample(spark, folder).read(BILLING)
    )


def billing_receivable_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find discrepancies between billing documents and the receivables ledger."""
    silver = Silver.of_sample(spark, folder)
    return reconciliation.reconcile_billing_with_ledger(
        silver.read(BILLING), silver.read(RECEIVABLE)
    )


def silver_rebuild_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the result of three watermark-based billing loads with a full rebuild from all landed data."""
    bronze_df = bronze.bronze_billing(spark, folder)
    return reconciliation.reconcile_billing_load(
        bronze_df, Silver.of_sample(spark, folder)
    )


def _read_distinct_materials(spark: SparkSession, folder: str) -> DataFrame:
    """Read deduplicated materials without classifying them, since the brand rules are derived from these profiles."""
    return deduplicate_materials(
        Silver.of_sample(spark, folder).read_own(MATERIAL), ["division", "manufacturer"]
    )
