"""Order fulfilment, order-to-cash metrics and document lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.functions.expressions import decimal_sum
from dealerlake.functions.sort_keys import first_id, pack_ids, second_id
from dealerlake.functions.statuses import order_status
from dealerlake.operators.graphs import find_nearest_roots
from dealerlake.operators.joins import join_dimension
from dealerlake.session import materialize
from dealerlake.silver.shapes import (
    IS_INVOICE,
    IS_ACTIVE_INVOICE,
    ORDER_KEY,
    get_document_headers,
)


def order_fulfilment(order_items: DataFrame, billing: DataFrame) -> DataFrame:
    """Return each order item's billed quantity, open quantity and status, using the order references in billing.

    A cancelled invoice still marks the item as billed, but its quantity counts as open.
    """
    invoiced_quantities = (
        billing.where(f"{IS_INVOICE} AND sales_order_ref <> ''")
        .groupBy(
            F.col("sales_order_ref").alias("order_id"),
            F.col("sales_order_item").alias("order_item"),
        )
        .agg(
            F.expr(decimal_sum("if(is_cancelled, 0, billed_qty)", scale=3)).alias(
                "invoiced"
            )
        )
    )
    is_rejected = "rejection_reason <> ''"
    billed_qty = "coalesce(invoiced, 0)"
    return order_items.join(invoiced_quantities, list(ORDER_KEY), "left").selectExpr(
        *ORDER_KEY,
        "quantity AS ordered_qty",
        f"{billed_qty} AS billed_qty",
        f"cast(if({is_rejected} OR quantity < {billed_qty}, 0, quantity - {billed_qty}) AS DECIMAL(28,3)) AS open_qty",
        "invoiced IS NOT NULL AS has_billing",
        f"{order_status(is_rejected, 'invoiced IS NOT NULL')} AS status",
    )


def order_to_cash(
    order_items: DataFrame, billing: DataFrame, receivables: DataFrame
) -> DataFrame:
    """Return each order's invoice and ledger line counts, and the days to first invoice and to full payment.

    An order is paid once every invoice has ledger lines and none of them is open. To avoid join fan-out, ledger
    lines are pre-aggregated by invoice and billing items by order and invoice.
    """
    invoices = (
        billing.where(f"{IS_ACTIVE_INVOICE} AND sales_order_ref <> ''")
        .groupBy(F.col("sales_order_ref").alias("order_id"), "billing_id")
        .agg(F.min("billing_date").alias("billed"))
    )
    ledger_summary = (
        receivables.where("billing_id <> ''")
        .groupBy("billing_id")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("count_if(NOT is_cleared) AS unpaid"),
            F.expr("max(clearing_date) AS cleared"),
        )
    )
    order_summary = (
        join_dimension(invoices, ledger_summary, ["billing_id"])
        .groupBy("order_id")
        .agg(
            F.expr("count(*) AS invoices"),
            F.expr("min(billed) AS first_billed"),
            F.expr("sum(lines) AS ledger_lines"),
            F.expr("sum(unpaid) AS open_lines"),
            F.expr("if(bool_and(unpaid <=> 0), max(cleared), NULL) AS paid_date"),
        )
    )
    return (
        get_document_headers(order_items, *ORDER_KEY)
        .select("order_id", "order_date")
        .join(order_summary, "order_id", "left")
        .fillna(0, ["invoices", "ledger_lines", "open_lines"])
        .selectExpr(
            "*",
            "datediff(first_billed, order_date) AS days_to_bill",
            "datediff(paid_date, order_date) AS days_to_cash",
        )
    )


def document_origins(document_flow: DataFrame) -> DataFrame:
    """Map each item in the typed document flow to its nearest root, an item with no predecessor.

    Items in or downstream of a cycle have no origin unless they are also reachable from a root.
    """
    edges = document_flow.where("vbelv <> '' AND vbeln <> ''").selectExpr(
        f"{pack_ids('vbelv', 'posnv')} AS source",
        f"{pack_ids('vbeln', 'posnn')} AS target",
    )
    return find_nearest_roots(materialize(edges)).selectExpr(
        f"{first_id('node')} AS document_id",
        f"{second_id('node')} AS item_id",
        f"{first_id('origin')} AS origin_document",
        f"{second_id('origin')} AS origin_item",
        "hops",
    )
