"""Reconcile billing documents against their line items, the receivables ledger and the landed data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.functions.expressions import literal, decimal_sum
from dealerlake.functions.sort_keys import id_sort_key
from dealerlake.operators.comparison import table_diff
from dealerlake.silver.entities import BILLING, Silver, filter_not_deleted
from dealerlake.silver.shapes import get_document_headers

# Status of a document that has been posted to accounting.
POSTED_STATUS = "C"


def reconcile_headers_with_items(billing: DataFrame) -> DataFrame:
    """Return documents whose header amount differs from the sum of their items, or that have an unparseable amount."""
    documents = billing.groupBy("billing_id").agg(
        F.expr(
            f"min_by(struct(currency, net_value_header), {id_sort_key('billing_item')}) AS header"
        ),
        F.expr(f"{decimal_sum('net_value_item')} AS items_net"),
        F.expr("count(*) AS item_count"),
        F.expr("count_if(net_value_item IS NULL) AS unreadable_items"),
    )
    return documents.selectExpr(
        "billing_id",
        "header.currency",
        "header.net_value_header AS header_net",
        "items_net",
        "cast(header.net_value_header - items_net AS DECIMAL(28,2)) AS difference",
        "item_count",
        "unreadable_items",
    ).where("difference IS DISTINCT FROM 0 OR unreadable_items > 0")


def reconcile_billing_with_ledger(
    billing: DataFrame, receivables: DataFrame
) -> DataFrame:
    """Find posted documents without ledger lines, ledger lines without a document, and mismatched amounts.

    Amounts are compared by absolute value because credits can arrive with either sign.
    """
    headers = get_document_headers(billing, "billing_id", "billing_item").selectExpr(
        "billing_id", "billing_status", "net_value_header AS billing_net"
    )
    ledger_totals = (
        receivables.where("billing_id <> ''")
        .groupBy("billing_id")
        .agg(
            F.expr(f"{decimal_sum('amount')} AS ledger_amount"),
            F.expr("count(*) AS lines"),
        )
    )
    finding_expr = f"""CASE
        WHEN lines IS NULL THEN if(billing_status = {literal(POSTED_STATUS)}, 'NO_RECEIVABLE', NULL)
        WHEN billing_status IS NULL THEN 'NO_BILLING'
        WHEN abs(billing_net) IS DISTINCT FROM abs(ledger_amount) THEN 'AMOUNT_DIFFERS'
    END"""
    return (
        headers.join(ledger_totals, "billing_id", "full")
        .selectExpr(
            "billing_id",
            f"{finding_expr} AS finding",
            "billing_net",
            "ledger_amount",
            "coalesce(lines, 0) AS ledger_lines",
        )
        .where("finding IS NOT NULL")
    )


def reconcile_billing_load(bronze_df: DataFrame, silver: Silver) -> DataFrame:
    """Find missing or stale items in a bronze billing table by comparing it with ``silver`` built from all landed data."""
    compare_cols = [
        *BILLING.key,
        "billing_date",
        "billing_status",
        "is_cancelled",
        "net_value_item",
    ]
    loaded_df = filter_not_deleted(silver.versions(BILLING, bronze_df))
    return table_diff(
        loaded_df.select(*compare_cols), silver.read(BILLING).select(*compare_cols)
    )
