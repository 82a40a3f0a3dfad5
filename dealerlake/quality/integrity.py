"""Checks for referential integrity, key uniqueness and sales census coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.extraction.views import header_sellers
from dealerlake.functions.expressions import literal, decimal_sum
from dealerlake.gold.records import machine_per_batch
from dealerlake.operators.cleaning import filter_active
from dealerlake.operators.joins import join_dimension, union_all
from dealerlake.settings import RunSettings
from dealerlake.silver.shapes import filter_by_language, deduplicate_materials
from dealerlake.sources.catalog import (
    BILLING,
    CUSTOMER,
    EQUIPMENT,
    MATERIAL,
    RECEIVABLE,
    SALES_ORDER,
    SELLER,
    Source,
)
from dealerlake.sources.landing import RawTables

# Foreign key columns of each source, mapped to the source they reference.
FOREIGN_KEYS = {
    SALES_ORDER: {"kunnr": CUSTOMER, "matnr": MATERIAL, "parnr": SELLER},
    BILLING: {
        "kunag": CUSTOMER,
        "kunrg": CUSTOMER,
        "matnr": MATERIAL,
        "parnr": SELLER,
        "aubel": SALES_ORDER,
    },
    RECEIVABLE: {"kunnr": CUSTOMER},
    EQUIPMENT: {"matnr": MATERIAL},
}


def find_orphan_references(raw: RawTables, settings: RunSettings) -> DataFrame:
    """Return orphaned foreign key values in current records, with the number of rows referencing each.

    References are aggregated before the join, so a hot customer key contributes one row and causes no skew.
    """

    def read_foreign_keys(source: Source) -> DataFrame:
        stack_args = [
            f"{literal(name)}, {literal(target.name)}, {name}"
            for name, target in FOREIGN_KEYS[source].items()
        ]
        return source.current(raw.read(source)).selectExpr(
            f"{literal(source.landed_as)} AS table_name",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, target, missing_id)",
        )

    def read_existing_ids(source: Source) -> DataFrame:
        df = source.current(raw.read(source))
        df = filter_by_language(df, settings) if source is MATERIAL else df
        return df.selectExpr(
            f"{literal(source.name)} AS target", f"{source.key[0]} AS missing_id"
        )

    reference_counts = (
        union_all(map(read_foreign_keys, FOREIGN_KEYS))
        .where("missing_id <> ''")
        .groupBy("table_name", "column_name", "target", "missing_id")
        .agg(F.count("*").alias("row_count"))
    )
    existing_ids = union_all(
        map(read_existing_ids, (CUSTOMER, MATERIAL, SELLER, SALES_ORDER))
    ).distinct()
    orphans = reference_counts.join(existing_ids, ["target", "missing_id"], "left_anti")
    return orphans.select("table_name", "column_name", "missing_id", "row_count")


def find_key_conflicts(
    equipment: DataFrame, ledger: DataFrame, partners: DataFrame
) -> DataFrame:
    """Return keys that the feeds assume are unique but that are duplicated in the typed source records."""
    candidates = [
        equipment.where("charge <> ''").selectExpr(
            "'equipment_batch'", "charge", "swerk", "''"
        ),
        ledger.selectExpr("'receivable_id'", "belnr", "gjahr", "buzei"),
        header_sellers(partners)
        .distinct()
        .selectExpr("'document_seller'", "vbeln", "''", "''"),
    ]
    group_cols = ["check_name", "key_1", "key_2", "key_3"]
    return (
        union_all(df.toDF(*group_cols) for df in candidates)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("candidates"))
        .where("candidates > 1")
    )


def compute_equipment_coverage(
    billing: DataFrame, materials: DataFrame, equipment: DataFrame
) -> DataFrame:
    """Compute the fraction of billed machines that match equipment on ``batch`` and ``plant``, per brand and overall.

    Also counts unmatched items whose batch is blank or exists only in another plant.
    """
    plant_batches = (
        equipment.where("batch <> ''")
        .selectExpr("batch", "plant", "true AS in_plant")
        .distinct()
    )
    known_batches = plant_batches.selectExpr("batch", "true AS in_stock").distinct()
    batch_counts = (
        _get_sold_machines(billing, materials)
        .groupBy("brand", "batch", "plant")
        .count()
    )
    joined_df = join_dimension(
        join_dimension(batch_counts, plant_batches, ["batch", "plant"]),
        known_batches,
        ["batch"],
    )

    scoped_df = joined_df.selectExpr(
        "* EXCEPT (brand)", "stack(2, 'BRAND', brand, 'ALL', '') AS (scope, brand)"
    )
    default_total_df = billing.sparkSession.sql(
        "SELECT 'ALL' AS scope, '' AS brand, 0L AS count"
    )
    return (
        scoped_df.unionByName(default_total_df, allowMissingColumns=True)
        .groupBy("scope", "brand")
        .agg(
            F.expr("sum(count) AS machine_items"),
            F.expr("sum(if(in_plant, count, 0)) AS matched"),
            F.expr("sum(if(batch = '', count, 0)) AS blank_batch"),
            F.expr("sum(if(in_stock AND in_plant IS NULL, count, 0)) AS other_plant"),
        )
        .selectExpr("*", "try_divide(matched, machine_items) AS coverage")
    )


def find_machines_without_vin(
    billing: DataFrame, materials: DataFrame, equipment: DataFrame
) -> DataFrame:
    """Return non-cancelled machine items of any brand that have no matching serial number, with the ``reason``."""
    machines = machine_per_batch(equipment).select(
        "batch", "plant", "equipment_id", "serial_number"
    )
    known_batches = machines.selectExpr("batch", "true AS in_stock").distinct()
    reason_expr = """CASE
        WHEN batch = '' THEN 'NO_BATCH'
        WHEN in_stock IS NULL THEN 'NO_EQUIPMENT'
        WHEN equipment_id IS NULL THEN 'OTHER_PLANT'
        ELSE 'NO_SERIAL_NUMBER'
    END"""
    items_without_vin = join_dimension(
        _get_sold_machines(billing, materials), machines, ["batch", "plant"]
    ).where("coalesce(serial_number, '') = ''")
    return join_dimension(items_without_vin, known_batches, ["batch"]).selectExpr(
        "billing_id",
        "billing_item",
        "brand",
        "material_id",
        "batch",
        "plant",
        "equipment_id",
        f"{reason_expr} AS reason",
    )


def find_missing_config_codes(
    billing: DataFrame,
    materials: DataFrame,
    plants: DataFrame,
    vehicle_states: DataFrame,
) -> DataFrame:
    """Return plant and machine division codes used by billing items but missing from the configured code lists."""
    machines = deduplicate_materials(materials, ["division", "is_machine"]).where(
        "is_machine"
    )
    used_codes = (
        join_dimension(
            billing.select("material_id", "plant"), machines, ["material_id"]
        )
        .selectExpr(
            "stack(2, 'plant', plant, 'vehicle_state', division) AS (config_name, code)"
        )
        .where("code <> ''")
        .groupBy("config_name", "code")
        .agg(F.count("*").alias("billing_items"))
    )
    configured_codes = plants.selectExpr("'plant' AS config_name", "code").unionByName(
        vehicle_states.selectExpr("'vehicle_state' AS config_name", "code")
    )
    return used_codes.join(configured_codes, ["config_name", "code"], "left_anti")


def summarize_census_exclusions(
    billing: DataFrame, customers: DataFrame, materials: DataFrame, brand: str
) -> DataFrame:
    """Aggregate billing item counts and net value by currency and first matching census exclusion rule, if any."""
    known_customers = customers.selectExpr("customer_id", "true AS has_customer")
    items = join_dimension(
        join_dimension(billing, known_customers, ["customer_id"]),
        deduplicate_materials(materials, ["brand"]),
        ["material_id"],
    )
    outcome_expr = f"""CASE
        WHEN is_cancelled THEN 'CANCELLED'
        WHEN has_customer IS NULL THEN 'NO_CUSTOMER'
        WHEN brand IS NULL THEN 'NO_MATERIAL'
        WHEN brand <> {literal(brand)} THEN 'OTHER_BRAND'
        ELSE 'INCLUDED'
    END"""
    return items.groupBy(F.expr(outcome_expr).alias("outcome"), "currency").agg(
        F.expr("count(*) AS item_count"),
        F.expr(f"{decimal_sum('net_value_item')} AS net_value"),
    )


def _get_sold_machines(billing: DataFrame, materials: DataFrame) -> DataFrame:
    machines = deduplicate_materials(materials, ["brand", "is_machine"]).where(
        "is_machine"
    )
    return join_dimension(
        filter_active(billing, "is_cancelled"), machines, ["material_id"], "inner"
    )
