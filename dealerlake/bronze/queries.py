"""Predefined bronze loads. Each reads a landing folder, writes to a scratch lake and returns the stored rows."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from dealerlake.bronze.loads import Bronze
from dealerlake.bronze.watermark_history import track_watermarks
from dealerlake.functions.expressions import literal
from dealerlake.operators.joins import union_all
from dealerlake.session import run_concurrently
from dealerlake.settings import SAMPLE_CUTOFFS, SAMPLE_SETTINGS, RunSettings
from dealerlake.sources import catalog
from dealerlake.sources.catalog import Source
from dealerlake.sources.csv_files import ConfigFolder
from dealerlake.sources.lake import Lake
from dealerlake.sources.landing import Landing


def bronze_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily full load of customers."""
    return _run_full_load(spark, folder, catalog.CUSTOMER)


def bronze_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily full load of sellers."""
    return _run_full_load(spark, folder, catalog.SELLER)


def bronze_material(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily full load of materials, filtered to the dealer's language."""
    return _run_full_load(spark, folder, catalog.MATERIAL)


def bronze_equipment(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily full load of equipment."""
    return _run_full_load(spark, folder, catalog.EQUIPMENT)


def bronze_sales_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return order items after three incremental loads watermarked on creation date."""
    return _replay_incremental_loads(spark, folder, catalog.SALES_ORDER)


def bronze_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Return billing items after three incremental loads watermarked on creation date."""
    return _replay_incremental_loads(spark, folder, catalog.BILLING)


def bronze_receivable(spark: SparkSession, folder: str) -> DataFrame:
    """Return receivable lines after three incremental loads watermarked on posting date."""
    return _replay_incremental_loads(spark, folder, catalog.RECEIVABLE)


def bronze_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change log after three incremental loads watermarked on change date."""
    return _replay_incremental_loads(spark, folder, catalog.CHANGE_LOG)


def bronze_receivable_with_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return receivable lines after three loads that include late-arriving rows, so no clearing is missed."""
    return _replay_incremental_loads(
        spark, folder, catalog.RECEIVABLE, replace(SAMPLE_SETTINGS, take_late_rows=True)
    )


def watermark_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each incremental source's watermark over three runs, with counts of selected and missed rows."""
    runs = [Landing(spark, folder, cutoff) for cutoff in SAMPLE_CUTOFFS]
    return track_watermarks(runs, Lake.scratch(spark), catalog.INCREMENTAL_SOURCES)


def config_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the three config CSV files in ``folder`` into bronze and return the union of their rows."""
    bronze = Bronze(ConfigFolder(spark, folder), Lake.scratch(spark), SAMPLE_SETTINGS)
    run_concurrently(spark, bronze.load_snapshot, catalog.CONFIG_SOURCES)
    config_dfs = [
        bronze.read(source)
        .selectExpr(f"{literal(source.name)} AS config_table", *source.readers)
        .withColumnsRenamed({"rule_value": "code", "item_category": "code_value"})
        for source in catalog.CONFIG_SOURCES
    ]
    return union_all(config_dfs, allow_missing=True)


def _run_full_load(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    bronze = Bronze(Landing(spark, folder), Lake.scratch(spark), SAMPLE_SETTINGS)
    bronze.load_snapshot(source)
    return bronze.read(source)


def _replay_incremental_loads(
    spark: SparkSession,
    folder: str,
    source: Source,
    settings: RunSettings = SAMPLE_SETTINGS,
) -> DataFrame:
    lake = Lake.scratch(spark)
    runs = [
        Bronze(Landing(spark, folder, cutoff), lake, settings)
        for cutoff in SAMPLE_CUTOFFS
    ]
    for bronze in runs:
        bronze.load_increment(source)
    return runs[-1].read(source)
