"""Mappings from each feed's output fields to SQL expressions, in the partner's field order."""

from dealerlake.functions import statuses
from dealerlake.functions.expressions import literal
from dealerlake.functions.formatting import (
    composite_id,
    format_date_with_time,
    format_load_time,
    format_two_decimals,
    unit_value,
)
from dealerlake.functions.parsing import parse_identifier, default_if_blank
from dealerlake.gold.styles import FeedStyle
from dealerlake.settings import RunSettings

Fields = dict[str, str]

# The dealer issues all invoices in one series.
INVOICE_SERIES = "1"

# This field changes on every run, even for unchanged records.
LOAD_TIME_FIELD = "updatedAt"


def customer(settings: RunSettings, style: FeedStyle) -> Fields:
    """Return the field mapping for customers, including contact details."""
    return {
        "identification": _branch(settings),
        "id": "customer_id",
        **_times(settings),
        "companyName": "name",
        "clientIdentification": "tax_id",
        "phones": "phone",
        "email": "email",
    }


def customer_property(settings: RunSettings, style: FeedStyle) -> Fields:
    """Return the field mapping for properties.

    The ERP does not model farms or sites, so each customer has one property, keyed by customer id.
    """
    return {
        "identification": _branch(settings),
        "id": "customer_id",
        **_times(settings),
        "clientId": "customer_id",
        "companyName": "name",
        "identificationProperty": literal(settings.company_tax_id),
    }


def item(settings: RunSettings, style: FeedStyle) -> Fields:
    """Return the field mapping for items, keyed by material and plant."""
    return {
        "identification": _branch(settings, "plant"),
        "id": "material_id",
        **_times(settings),
        "sku": "material_id",
        "description": "description",
    }


def seller(settings: RunSettings, style: FeedStyle) -> Fields:
    """Return the field mapping for sellers. ``identification`` is the seller id rather than a branch id."""
    return {
        "identification": "seller_id",
        "id": "seller_id",
        "document": "document",
        "companyName": "name",
        "phones": "phone",
        "email": "email",
        **_times(settings),
    }


def order(settings: RunSettings, style: FeedStyle) -> Fields:
    """Return the field mapping for orders, including the overall status."""
    return {
        "identification": _branch(settings, "plant"),
        "id": "order_id",
        **_times(settings),
        "issuedAt": style.business_day("order_date"),
        "status": "status",
        "clientId": "customer_id",
        "clientIdentification": "customer_tax_id",
        "companyIdentification": literal(settings.company_tax_id),
        "sellers": "seller_id",
    }


def order_item(settings: RunSettings, style: FeedStyle) -> Fields:
    """Return the field mapping for order items, including the unit value."""
    return {
        "identification": _branch(settings, "plant"),
        "id": composite_id("order_id", style.item_number("order_item")),
        "orderId": "order_id",
        "issuedAt": style.business_day("order_date"),
        "status": "status",
        "clientIdentification": "customer_tax_id",
        "idItem": "material_id",
        "itemSku": "material_id",
        "itemDescription": "description",
        "itemMeasureUnit": "sales_unit",
        "quantity": style.quantity("quantity"),
        "netUnitValue": format_two_decimals(unit_value("net_value", "quantity")),
        "totalValue": format_two_decimals("net_value"),
        **_times(settings),
    }


def invoice(settings: RunSettings, style: FeedStyle) -> Fields:
    """Return the field mapping for billing documents, including type and status."""
    return {
        "identification": _branch(settings, "plant"),
        "id": "billing_id",
        "clientId": "customer_id",
        "clientDocument": "customer_tax_id",
        "number": "billing_id",
        "serie": literal(INVOICE_SERIES),
        "issuedAt": style.business_day("billing_date"),
        "type": "invoice_type",
        "status": "invoice_status",
        "statusId": "invoice_status",
        "orderId": "sales_order_ref",
        **_times(settings),
    }


def invoice_item(settings: RunSettings, style: FeedStyle) -> Fields:
    """Return the field mapping for billing items. Only credits set ``parentInvoiceId``, the reversed invoice."""
    parent_invoice_id = parse_identifier("cancelled_billing")
    return {
        "identification": _branch(settings, "plant"),
        "id": composite_id("billing_id", style.item_number("billing_item")),
        "number": "billing_id",
        "serie": literal(INVOICE_SERIES),
        "issuedAt": style.business_day("billing_date"),
        "orderId": "sales_order_ref",
        "type": "invoice_type",
        "clientId": "customer_id",
        "clientDocument": "customer_tax_id",
        "parentInvoiceId": f"if(invoice_type = {literal(statuses.CREDIT)}, {parent_invoice_id}, '')",
        "parentInvoice": parent_invoice_id,
        "itemId": "material_id",
        "itemDescription": "item_description",
        "itemSku": "material_id",
        "itemMeasureUnit": "sales_unit",
        "itemQuantity": style.quantity("billed_qty"),
        "itemUnitValue": format_two_decimals(
            unit_value("net_value_item", "billed_qty")
        ),
        "itemTotalValue": format_two_decimals("net_value_item"),
        "sellerIdentification": "seller_id",
        "category": "material_category",
        "status": style.item_status("invoice_status"),
        "statusId": "invoice_status",
        **({"itemCfop": "''"} if style.has_fiscal_code else {}),
        **_times(settings),
    }


def receivable(settings: RunSettings, style: FeedStyle) -> Fields:
    """Return the field mapping for receivable lines. The ERP does not extend due dates, so both are the same."""
    return {
        "identification": _branch(settings),
        "id": composite_id("doc_number", "fiscal_year", "line_item"),
        "titlenumber": "doc_number",
        "clientId": "customer_id",
        "supplierName": "customer_name",
        "issuedAt": style.business_day("document_date"),
        "number": "doc_number",
        "serie": "fiscal_year",
        "originalDueAt": style.business_day("due_date"),
        "extendedDueAt": style.business_day("due_date"),
        "netValue": format_two_decimals("amount"),
        "status": "status",
        "paidAt": style.business_day("if(is_cleared, clearing_date, NULL)"),
        "sellers": "''",
        **_times(settings, "posting_date"),
    }


def sales_census(settings: RunSettings, style: FeedStyle) -> Fields:
    """Return the field mapping for sold items, including VIN, model and new or used state for machines."""
    return {
        "dealerCode": literal(settings.dealer_code),
        "billingDocument": "billing_id",
        "billingItem": style.item_number("billing_item"),
        "billingDate": style.business_day("billing_date"),
        "customerNumber": "customer_id",
        "customerName": "customer_name",
        "materialNumber": "material_id",
        "materialDescription": "item_description",
        "quantity": style.quantity("billed_qty"),
        "netValue": format_two_decimals("net_value_item"),
        "currency": "currency",
        "plant": "plant",
        "chassi": "serial_number",
        "model": "model_name",
        "vehicleState": "vehicle_state",
        "sellerCode": "seller_id",
        "invoiceType": "invoice_type",
        "isMachinery": "is_machine",
    }


def _branch(settings: RunSettings, plant_expr: str = "''") -> str:
    """Build the expression for the partner's dealer branch id, a composite of company tax id and plant."""
    return composite_id(
        literal(settings.company_tax_id),
        default_if_blank(plant_expr, settings.default_plant),
    )


def _times(settings: RunSettings, created_col: str = "created_date") -> Fields:
    return {
        "createdAt": format_date_with_time(created_col),
        LOAD_TIME_FIELD: literal(format_load_time(settings.loaded_at)),
    }
