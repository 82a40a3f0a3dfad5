"""Transforms that select each feed's rows and enrich them with customer, material and machine attributes.

Each dimension is first deduplicated on its join key, so none of these joins fan out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.functions import statuses
from dealerlake.functions.expressions import literal, is_in
from dealerlake.functions.sort_keys import id_sort_key
from dealerlake.operators.brands import filter_by_brand
from dealerlake.operators.cleaning import filter_active
from dealerlake.operators.joins import join_dimension
from dealerlake.operators.versions import get_first_per_key
from dealerlake.silver.entities import CUSTOMER, EQUIPMENT, MATERIAL, Silver
from dealerlake.silver.shapes import get_document_headers, deduplicate_materials


def brand_items(materials: DataFrame, silver: Silver) -> DataFrame:
    """Return the configured brand's materials, one row per material and plant."""
    return filter_by_brand(materials, silver.settings.brand)


def with_customer(rows: DataFrame, silver: Silver, how: str = "left") -> DataFrame:
    """Join the customer dimension to add ``customer_name`` and ``customer_tax_id``."""
    customers_df = silver.read(CUSTOMER).selectExpr(
        "customer_id", "name AS customer_name", "tax_id AS customer_tax_id"
    )
    return join_dimension(rows, customers_df, ["customer_id"], how)


def orders(items: DataFrame, silver: Silver) -> DataFrame:
    """Aggregate order items to one row per order.

    An order is lost or cancelled if all its items are, billed if any item is, and pending otherwise.
    """
    status_expr = statuses.order_status(
        rejected=f"bool_and({is_in('status', (statuses.ORDER_CANCELLED, statuses.ORDER_LOST))})",
        billed=f"bool_or(status = {literal(statuses.ORDER_BILLED)})",
        lost=f"bool_and(status = {literal(statuses.ORDER_LOST)})",
    )
    header_expr = f"min_by(struct(customer_id, seller_id, plant, order_date, created_date), {id_sort_key('order_item')})"
    orders_df = items.groupBy("order_id").agg(
        F.expr(f"{header_expr} AS header"), F.expr(f"{status_expr} AS status")
    )
    return with_customer(orders_df.select("order_id", "header.*", "status"), silver)


def invoices(items: DataFrame, silver: Silver) -> DataFrame:
    """Return one row per billing document, including cancelled documents."""
    return with_customer(
        get_document_headers(items, "billing_id", "billing_item"), silver
    )


def invoice_items(items: DataFrame, silver: Silver) -> DataFrame:
    """Enrich billing items with customer details and ``material_category``.

    Customers are joined first, while each document's items are still adjacent and compress well in the shuffle.
    """
    categories_df = deduplicate_materials(
        silver.read(MATERIAL), ["item_category"]
    ).toDF("material_id", "material_category")
    return join_dimension(with_customer(items, silver), categories_df, ["material_id"])


def sales_census(items: DataFrame, silver: Silver) -> DataFrame:
    """Return the configured brand's uncancelled billing items that match a customer, with machine details.

    The brand join runs first because it is the most selective. Most items have no batch and bypass the equipment
    join and its shuffle. Spare part lot numbers can collide with machine batches, so only machines are matched.
    """
    brand_materials_df = filter_by_brand(
        deduplicate_materials(silver.read(MATERIAL), ["brand", "is_machine"]),
        silver.settings.brand,
    )
    with_batch_df, without_batch_df = (
        join_dimension(
            filter_active(items, "is_cancelled").where(condition),
            brand_materials_df,
            ["material_id"],
            "inner",
        )
        for condition in ("batch <> ''", "batch = ''")
    )
    machines_df = machine_per_batch(silver.read(EQUIPMENT)).selectExpr(
        "true AS is_machine",
        "batch",
        "plant",
        "serial_number",
        "model_name",
        "vehicle_state",
    )
    sales_df = join_dimension(
        with_batch_df, machines_df, ["is_machine", "batch", "plant"]
    ).unionByName(without_batch_df, allowMissingColumns=True)
    return with_customer(sales_df, silver, "inner")


def machine_per_batch(equipment_df: DataFrame) -> DataFrame:
    """Deduplicate equipment by batch and plant, keeping the lowest id and dropping blank batches."""
    return get_first_per_key(
        equipment_df.where("batch <> ''"),
        ["batch", "plant"],
        [id_sort_key("equipment_id")],
    )
