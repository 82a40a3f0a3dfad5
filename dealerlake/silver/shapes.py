"""Transformations from typed ERP records to silver entities.

Every ``transform_`` function expects one row per record and preserves that grain. ``seq`` and
``_deleted`` are passed through so that a merge can detect newer versions and deletions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.functions import statuses
from dealerlake.functions.expressions import literal, is_in
from dealerlake.functions.parsing import extract_digits, full_name, default_if_blank
from dealerlake.functions.sort_keys import id_sort_key
from dealerlake.operators.brands import classify_brands
from dealerlake.operators.cleaning import filter_active
from dealerlake.operators.joins import join_dimension
from dealerlake.operators.versions import get_first_per_key
from dealerlake.session import collect_config_rows
from dealerlake.settings import RunSettings

VERSION_COLUMNS = ("seq", "_deleted")
ORDER_KEY = ("order_id", "order_item")

# Predicates for billing items that belong to an invoice, and to an invoice that has not been cancelled.
IS_INVOICE = f"sd_doc_category = {literal(statuses.INVOICE_CATEGORY)}"
IS_ACTIVE_INVOICE = f"{IS_INVOICE} AND NOT is_cancelled"


def transform_customers(df: DataFrame, settings: RunSettings) -> DataFrame:
    """Normalize customers to a full name, digits-only tax id and phone, lowercase email and a deletion flag."""
    customers_df = df.selectExpr(
        "customer_number AS customer_id",
        f"{full_name('name1', 'name2')} AS name",
        f"{extract_digits('stcd1')} AS tax_id",
        "street",
        "city",
        "region",
        "postal_code",
        f"{default_if_blank('country', settings.default_country)} AS country",
        f"{extract_digits('tel_number')} AS phone",
        "lower(email) AS email",
        "loevm AS is_deleted",
        "erdat AS created_date",
        *_build_audit_exprs(settings),
    )
    return (
        filter_active(customers_df, "is_deleted")
        if settings.drop_deleted_customers
        else customers_df
    )


def transform_sellers(df: DataFrame, settings: RunSettings) -> DataFrame:
    """Normalize seller contact details. The tax id keeps its punctuation."""
    return df.selectExpr(
        "seller_id",
        "seller_name AS name",
        "document",
        f"{extract_digits('phone')} AS phone",
        "lower(email) AS email",
        "erdat AS created_date",
        *_build_audit_exprs(settings),
    )


def transform_materials(
    df: DataFrame, brand_rules_df: DataFrame, settings: RunSettings
) -> DataFrame:
    """Return materials per plant in the configured language, with brand and category from the rule table."""
    classified_df = classify_brands(filter_by_language(df, settings), brand_rules_df)
    classification_columns = ("brand", "item_category", "is_part", "is_machine")
    return select_material_columns(
        classified_df,
        *classification_columns,
        "ersda AS created_date",
        *_build_audit_exprs(settings),
    )


def select_material_columns(df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the base material columns, followed by ``extra_exprs``."""
    return df.selectExpr(
        "matnr AS material_id",
        "werks AS plant",
        "maktx AS description",
        "mtart AS material_type",
        "matkl AS material_group",
        "spart AS division",
        "meins AS base_uom",
        "mfrnr AS manufacturer",
        *extra_exprs,
    )


def transform_equipment(
    df: DataFrame,
    materials_df: DataFrame,
    vehicle_states_df: DataFrame,
    settings: RunSettings,
) -> DataFrame:
    """Return equipment with its VIN, looking up the model by material and the new/used state by material division."""
    state_rows_desc = sorted(
        collect_config_rows(vehicle_states_df.select("code", "code_value")),
        reverse=True,
    )
    state_map_args = ", ".join(
        f"{literal(division)}, {literal(state)}"
        for division, state in dict(state_rows_desc).items()
    )
    models_df = deduplicate_materials(
        materials_df, ["description", "division"]
    ).withColumnRenamed("description", "model")
    equipment_df = select_equipment_columns(df, *VERSION_COLUMNS)
    return join_dimension(equipment_df, models_df, ["material_id"]).selectExpr(
        *(name for name in equipment_df.columns if name not in VERSION_COLUMNS),
        "coalesce(model, '') AS model_name",
        f"coalesce(cast(map({state_map_args}) AS MAP<STRING, STRING>)[division], '') AS vehicle_state",
        *_build_audit_exprs(settings),
    )


def select_equipment_columns(df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the base equipment columns, followed by ``extra_exprs``."""
    return df.selectExpr(
        "equnr AS equipment_id",
        "eqktx AS description",
        "sernr AS serial_number",
        "matnr AS material_id",
        "charge AS batch",
        "swerk AS plant",
        *extra_exprs,
    )


def transform_orders(df: DataFrame, settings: RunSettings) -> DataFrame:
    """Return order items with a null ``status`` for ``with_order_status`` to populate."""
    return select_order_columns(
        df,
        "string(NULL) AS status",
        "erdat AS created_date",
        *_build_audit_exprs(settings),
    )


def select_order_columns(df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the base order item columns, followed by ``extra_exprs``."""
    return df.selectExpr(
        "vbeln AS order_id",
        "posnr AS order_item",
        "auart AS order_type",
        "vkorg AS sales_org",
        "vtweg AS dist_channel",
        "spart AS division",
        "kunnr AS customer_id",
        "matnr AS material_id",
        "arktx AS description",
        "kwmeng AS quantity",
        "vrkme AS sales_unit",
        "netwr AS net_value",
        "waerk AS currency",
        "audat AS order_date",
        "abgru AS rejection_reason",
        "werks AS plant",
        "parnr AS seller_id",
        *extra_exprs,
    )


def with_order_status(
    items_df: DataFrame, doc_flow_df: DataFrame, settings: RunSettings
) -> DataFrame:
    """Set ``status``. An item is billed once the document flow links it to any invoice."""
    billed_df = (
        filter_invoice_links(doc_flow_df)
        .selectExpr(*ORDER_KEY, "true AS has_billing")
        .distinct()
    )
    is_lost_sale = is_in("rejection_reason", settings.lost_sale_reasons)
    status_expr = statuses.order_status(
        "rejection_reason <> ''", "has_billing", is_lost_sale
    )
    return (
        items_df.join(billed_df, list(ORDER_KEY), "left")
        .withColumn("status", F.expr(status_expr))
        .drop("has_billing")
    )


def build_restated_order_status_expr(settings: RunSettings) -> str:
    """Build SQL to recompute order status under new settings. Reuses the stored billed status to avoid a join."""
    is_lost_sale = is_in("rejection_reason", settings.lost_sale_reasons)
    return statuses.order_status(
        "rejection_reason <> ''",
        f"status = {literal(statuses.ORDER_BILLED)}",
        is_lost_sale,
    )


def build_restated_invoice_status_expr(settings: RunSettings) -> str:
    """Build SQL to recompute a stored billing item's status under new settings."""
    return _build_invoice_status_expr(
        "is_cancelled", "cancelled_billing", "billing_status", settings
    )


def transform_billing(df: DataFrame, settings: RunSettings) -> DataFrame:
    """Return billing items with their invoice type and status. Amounts keep their source sign."""
    status_expr = _build_invoice_status_expr("fksto", "sfakn", "rfbsk", settings)
    return df.selectExpr(
        "vbeln AS billing_id",
        "posnr AS billing_item",
        "fkart AS billing_type",
        "fkdat AS billing_date",
        "vkorg AS sales_org",
        "vtweg AS dist_channel",
        "spart AS division",
        "kunag AS customer_id",
        "kunrg AS payer_id",
        "netwr_h AS net_value_header",
        "waerk AS currency",
        "bukrs AS company_code",
        "vbtyp AS sd_doc_category",
        "rfbsk AS billing_status",
        "fksto AS is_cancelled",
        "sfakn AS cancelled_billing",
        "matnr AS material_id",
        "arktx AS item_description",
        "fkimg AS billed_qty",
        "vrkme AS sales_unit",
        "netwr_i AS net_value_item",
        "mwsbp AS tax_amount",
        "werks AS plant",
        "matkl AS material_group",
        "pstyv AS item_category",
        "aubel AS sales_order_ref",
        "aupos AS sales_order_item",
        "charg AS batch",
        "parnr AS seller_id",
        f"{statuses.invoice_type('vbtyp')} AS invoice_type",
        f"{status_expr} AS invoice_status",
        "erdat AS created_date",
        *_build_audit_exprs(settings),
    )


def transform_receivables(df: DataFrame, settings: RunSettings) -> DataFrame:
    """Return ledger lines with null status columns for ``with_receivable_status``. ``amount`` ignores debit/credit."""
    return df.selectExpr(
        "bukrs AS company_code",
        "kunnr AS customer_id",
        "belnr AS doc_number",
        "gjahr AS fiscal_year",
        "buzei AS line_item",
        "budat AS posting_date",
        "bldat AS document_date",
        "zfbdt AS due_date",
        "dmbtr AS amount",
        "shkzg AS debit_credit",
        "waers AS currency",
        "zterm AS payment_terms",
        "vbeln AS billing_id",
        "augbl AS clearing_doc",
        "augdt AS clearing_date",
        "augbl <> '' AS is_cleared",
        "boolean(NULL) AS is_overdue",
        "string(NULL) AS status",
        *_build_audit_exprs(settings),
    )


def with_receivable_status(
    receivables_df: DataFrame, settings: RunSettings
) -> DataFrame:
    """Set ``is_overdue`` and ``status`` as of the run date."""
    is_overdue = statuses.is_overdue("is_cleared", "due_date", settings.run_date)
    status_expr = statuses.receivable_status("is_cleared", is_overdue)
    return receivables_df.withColumns(
        {"is_overdue": F.expr(is_overdue), "status": F.expr(status_expr)}
    )


def filter_by_language(materials_df: DataFrame, settings: RunSettings) -> DataFrame:
    """Filter typed material rows to the configured language."""
    return materials_df.where(f"spras = {literal(settings.language)}")


def filter_invoice_links(doc_flow_df: DataFrame) -> DataFrame:
    """Return the typed document flow rows that link to an invoice, without deduplicating them."""
    return doc_flow_df.where(
        f"vbtyp_n = {literal(statuses.INVOICE_CATEGORY)}"
    ).selectExpr(
        "vbelv AS order_id",
        "posnv AS order_item",
        "vbeln AS billing_id",
        "posnn AS billing_item",
        "erdat AS created_date",
    )


def deduplicate_materials(materials_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``material_id`` and ``columns`` from each material's lowest plant code, to prevent join fan-out."""
    return get_first_per_key(materials_df, ["material_id"], ["plant"]).select(
        "material_id", *columns
    )


def get_document_headers(
    items_df: DataFrame, document_column: str, item_column: str
) -> DataFrame:
    """Return each document's lowest-numbered item to use as its header."""
    return get_first_per_key(items_df, [document_column], [id_sort_key(item_column)])


def _build_invoice_status_expr(
    is_cancelled: str,
    reversed_document: str,
    posting_status: str,
    settings: RunSettings,
) -> str:
    return statuses.invoice_status(
        is_cancelled,
        reversed_document,
        posting_status,
        settings.completed_posting_codes,
        settings.cancelled_posting_codes,
    )


def _build_audit_exprs(settings: RunSettings) -> list[str]:
    return [f"{literal(settings.loaded_at)} AS _loaded_at", *VERSION_COLUMNS]
