"""Ordered listings and sample records for inspecting real data and choosing test fixtures."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.functions import statuses
from dealerlake.functions.expressions import literal
from dealerlake.functions.sort_keys import id_sort_key
from dealerlake.operators.brands import filter_by_brand
from dealerlake.operators.cleaning import filter_records
from dealerlake.operators.joins import join_dimension, union_all
from dealerlake.operators.ranking import add_row_numbers, get_top_n
from dealerlake.silver import entities
from dealerlake.silver.entities import Silver
from dealerlake.silver.shapes import (
    IS_ACTIVE_INVOICE,
    get_document_headers,
    filter_invoice_links,
    deduplicate_materials,
)


def list_billing_documents(
    billing: DataFrame, sales_org: str, start_date: date
) -> DataFrame:
    """Return the headers of a sales organisation's documents billed on or after ``start_date``."""
    headers = get_document_headers(billing, "billing_id", "billing_item")
    return filter_records(
        headers, equal={"sales_org": sales_org}, since={"billing_date": start_date}
    )


def get_latest_documents(headers: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most recently billed documents."""
    documents = headers.select(
        "billing_id",
        "billing_date",
        "billing_type",
        "division",
        "is_cancelled",
        "sd_doc_category",
        "billing_status",
    )
    return get_top_n(
        documents,
        [F.desc("billing_date"), F.expr(id_sort_key("billing_id")).desc()],
        limit,
    )


def list_receivables(
    receivables: DataFrame,
    company_code: str,
    start_date: date,
    customer_ids: Iterable[str] | None = None,
) -> DataFrame:
    """Return a company's receivable lines posted on or after ``start_date``.

    Open and cleared lines are numbered separately, newest first.
    """
    columns = ["customer_id", "doc_number", "fiscal_year", "line_item"]
    columns += ["posting_date", "amount", "debit_credit", "currency"]
    filtered_df = filter_records(
        receivables,
        equal={"company_code": company_code},
        among={"customer_id": customer_ids},
        since={"posting_date": start_date},
    ).selectExpr("if(is_cleared, 'CLEARED', 'OPEN') AS item_type", *columns)
    order_by = [
        F.desc("posting_date"),
        F.expr(id_sort_key("customer_id")),
        "doc_number",
        "fiscal_year",
        "line_item",
    ]
    return add_row_numbers(filtered_df, ["item_type"], order_by).select(
        "item_type", "position", *columns
    )


def list_order_invoices(document_flow: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return the invoice items linked to each existing order in the typed document flow, numbered by date."""
    link_cols = ["order_item", "billing_id", "billing_item"]
    links = (
        filter_invoice_links(document_flow)
        .groupBy("order_id", *link_cols)
        .agg(F.min("created_date").alias("created_date"))
    )
    matched_links = join_dimension(
        links, order_items.select("order_id").distinct(), ["order_id"], "left_semi"
    )
    tiebreakers = [
        F.expr(id_sort_key(name))
        for name in ("billing_id", "billing_item", "order_item")
    ]
    numbered_df = add_row_numbers(
        matched_links, ["order_id"], [F.asc_nulls_last("created_date"), *tiebreakers]
    )
    return numbered_df.select("order_id", "position", *link_cols, "created_date")


def select_scenario_samples(silver: Silver) -> DataFrame:
    """Return the matching record count and the smallest matching ID for each of eleven test scenarios."""
    materials = deduplicate_materials(
        silver.read(entities.MATERIAL), ["brand", "is_machine", "is_part"]
    )
    customer_scenarios = {
        "active_customer": "NOT is_deleted",
        "deleted_customer": "is_deleted",
    }
    material_scenarios = {"machine": "is_machine", "part": "is_part"}
    billing_scenarios = {
        "machine_invoice": f"{IS_ACTIVE_INVOICE} AND batch <> ''",
        "parts_invoice": f"{IS_ACTIVE_INVOICE} AND batch = ''",
        "cancelled_invoice": "is_cancelled",
        "credit_memo": f"sd_doc_category = {literal(statuses.CREDIT_MEMO_CATEGORY)}",
    }
    equipment_scenarios = {"equipment_with_vin": "serial_number <> ''"}
    receivable_scenarios = {
        "overdue_receivable": "is_overdue",
        "cleared_receivable": "is_cleared",
    }
    return union_all(
        [
            _aggregate_scenarios(
                silver.read(entities.CUSTOMER),
                id_sort_key("customer_id"),
                customer_scenarios,
            ),
            _aggregate_scenarios(
                filter_by_brand(materials, silver.settings.brand),
                id_sort_key("material_id"),
                material_scenarios,
            ),
            _aggregate_scenarios(
                silver.read(entities.BILLING),
                id_sort_key("billing_id"),
                billing_scenarios,
            ),
            _aggregate_scenarios(
                silver.read_own(entities.EQUIPMENT),
                id_sort_key("equipment_id"),
                equipment_scenarios,
            ),
            _aggregate_scenarios(
                silver.read(entities.RECEIVABLE),
                "struct(doc_number AS id)",
                receivable_scenarios,
            ),
        ]
    )


def _aggregate_scenarios(
    df: DataFrame, sort_key: str, scenarios: Mapping[str, str]
) -> DataFrame:
    scenario_exprs = [
        f"struct({literal(name)} AS scenario, count_if({predicate}) AS records, "
        f"min(if({predicate}, {sort_key}, NULL)).id AS picked_id)"
        for name, predicate in scenarios.items()
    ]
    return df.selectExpr(f"array({', '.join(scenario_exprs)}) AS picks").selectExpr(
        "inline(picks)"
    )
