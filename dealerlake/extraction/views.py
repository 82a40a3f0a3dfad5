"""Extraction views, implemented as joins over typed copies of the ERP tables.

Brand filtering is left to the feeds. Each view declares its fields as ``name: table.column`` and omits any
field whose source column is missing from the input tables.
"""

from collections.abc import Iterable, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.functions.expressions import literal, alias_expressions, is_in
from dealerlake.functions.sort_keys import id_sort_key
from dealerlake.operators.joins import join_dimension
from dealerlake.operators.versions import get_first_per_key

# The seller partner role, and the item number that marks a header-level row.
SELLER_ROLE = "VE"
HEADER_ITEM_NUMBER = "000000"

# Change log object classes for customers, materials, orders, billing, equipment and accounting.
CHANGE_CLASSES = ("DEBI", "MATERIAL", "VERKBELEG", "FAKTBELEG", "EQUI", "FKKKO")

CUSTOMER_FIELDS = {
    "customer_id": "master.kunnr",
    "name1": "master.name1",
    "name2": "master.name2",
    "tax_number": "master.stcd1",
    "second_tax_number": "master.stcd2",
    "account_group": "master.ktokd",
    "country": "master.land1",
    "region": "master.regio",
    "language": "master.spras",
    "industry": "master.brsch",
    "customer_class": "master.kukla",
    "created_date": "master.erdat",
    "created_by": "master.ernam",
    "is_deleted": "master.loevm",
    "address_number": "master.adrnr",
    "street": "address.street",
    "house_number": "address.house_num1",
    "city": "address.city1",
    "district": "address.city2",
    "postal_code": "address.post_code1",
    "address_region": "address.region",
    "address_country": "address.country",
    "phone": "address.tel_number",
    "fax": "address.fax_number",
    "email": "mailbox.smtp_addr",
    "date_from": "address.date_from",
}

SELLER_FIELDS = {
    "seller_id": "partner.parnr",
    "account_id": "partner.kunnr",
    "document": "account.tax_number",
    "seller_name": "account.name1",
    "phone": "account.phone",
    "email": "partner.email",
    "created_date": "account.created_date",
}

ORDER_FIELDS = {
    "order_id": "item.vbeln",
    "order_item": "item.posnr",
    "order_type": "header.auart",
    "sales_org": "header.vkorg",
    "dist_channel": "header.vtweg",
    "division": "header.spart",
    "sales_office": "header.vkbur",
    "sales_group": "header.vkgrp",
    "customer_id": "header.kunnr",
    "net_value_header": "header.netwr",
    "currency": "header.waerk",
    "order_date": "header.audat",
    "created_date": "header.erdat",
    "created_time": "header.erzet",
    "created_by": "header.ernam",
    "material_id": "item.matnr",
    "description": "item.arktx",
    "quantity": "item.kwmeng",
    "sales_unit": "item.vrkme",
    "net_value": "item.netwr",
    "plant": "item.werks",
    "storage_location": "item.lgort",
    "material_group": "item.matkl",
    "item_category": "item.pstyv",
    "rejection_reason": "item.abgru",
    "seller_id": "header.parnr",
}

MATERIAL_FIELDS = {
    "material_id": "master.matnr",
    "plant": "plant.werks",
    "description": "text.maktx",
    "material_type": "master.mtart",
    "material_group": "master.matkl",
    "division": "master.spart",
    "product_hierarchy": "master.prdha",
    "manufacturer": "master.mfrnr",
    "manufacturer_part": "master.mfrpn",
    "base_uom": "master.meins",
    "gross_weight": "master.brgew",
    "net_weight": "master.ntgew",
    "weight_unit": "master.gewei",
    "is_deleted": "master.lvorm",
    "created_date": "master.ersda",
    "changed_date": "master.laeda",
    "planner": "plant.dispo",
    "planning_type": "plant.dismm",
    "delivery_days": "plant.plifz",
    "safety_stock": "plant.eisbe",
    "service_level": "plant.lgrad",
}

BILLING_FIELDS = {
    "billing_id": "item.vbeln",
    "billing_item": "item.posnr",
    "billing_type": "header.fkart",
    "billing_date": "header.fkdat",
    "sales_org": "header.vkorg",
    "dist_channel": "header.vtweg",
    "division": "header.spart",
    "customer_id": "header.kunag",
    "payer_id": "header.kunrg",
    "net_value_header": "header.netwr",
    "currency": "header.waerk",
    "company_code": "header.bukrs",
    "sd_doc_category": "header.vbtyp",
    "billing_status": "header.rfbsk",
    "is_cancelled": "header.fksto",
    "cancelled_billing": "header.sfakn",
    "created_date": "header.erdat",
    "created_time": "header.erzet",
    "material_id": "item.matnr",
    "item_description": "item.arktx",
    "billed_qty": "item.fkimg",
    "sales_unit": "item.vrkme",
    "net_value_item": "item.netwr",
    "tax_amount": "item.mwsbp",
    "plant": "item.werks",
    "storage_location": "item.lgort",
    "material_group": "item.matkl",
    "item_category": "item.pstyv",
    "batch": "item.charg",
    "sales_order_ref": "item.aubel",
    "sales_order_item": "item.aupos",
    "delivery_ref": "item.vgbel",
    "delivery_item": "item.vgpos",
    "seller_id": "header.parnr",
}

EQUIPMENT_FIELDS = {
    "equipment_id": "master.equnr",
    "serial_number": "master.sernr",
    "maker_serial_number": "master.serge",
    "material_id": "master.matnr",
    "batch": "master.charge",
    "plant": "master.swerk",
    "equipment_category": "master.eqart",
    "type_description": "master.typbz",
    "manufacturer": "master.herst",
    "created_date": "master.erdat",
    "changed_date": "master.aedat",
    "is_deleted": "master.lvorm",
    "description": "text.eqktx",
}

RECEIVABLE_FIELDS = {
    "item_type": "line.item_type",
    "company_code": "line.bukrs",
    "customer_id": "line.kunnr",
    "doc_number": "line.belnr",
    "fiscal_year": "line.gjahr",
    "line_item": "line.buzei",
    "doc_type": "line.blart",
    "posting_date": "line.budat",
    "document_date": "line.bldat",
    "due_date": "line.zfbdt",
    "currency": "line.waers",
    "amount": "line.dmbtr",
    "document_amount": "line.wrbtr",
    "debit_credit": "line.shkzg",
    "first_term_days": "line.zbd1t",
    "second_term_days": "line.zbd2t",
    "net_term_days": "line.zbd3t",
    "invoice_reference": "line.rebzg",
    "billing_id": "line.vbeln",
    "assignment": "line.zuonr",
    "item_text": "line.sgtxt",
    "clearing_doc": "line.augbl",
    "clearing_date": "line.augdt",
}

CHANGE_FIELDS = {
    "object_class": "field.objectclas",
    "object_id": "field.objectid",
    "change_number": "field.changenr",
    "table_name": "field.tabname",
    "table_key": "field.tabkey",
    "field_name": "field.fname",
    "changed_by": "header.username",
    "change_date": "header.udate",
    "change_time": "header.utime",
    "transaction_code": "header.tcode",
    "change_indicator": "field.chngind",
    "new_value": "field.value_new",
    "old_value": "field.value_old",
}


def extract_customers(
    master: DataFrame,
    addresses: DataFrame | None = None,
    as_of: date | None = None,
    mailboxes: DataFrame | None = None,
) -> DataFrame:
    """Return all customers with their email and latest default address valid on ``as_of``, if any.

    A default address has a blank ``nation``. If present, ``seq`` breaks ties between addresses with the
    same ``date_from``. ``email`` comes from ``select_primary_emails`` and defaults to blank.
    """
    joins = []
    if addresses is not None:
        valid_addresses = addresses.where(
            "nation = ''" + (f" AND date_from <= {literal(as_of)}" if as_of else "")
        )
        order_by = [
            f"{name} DESC" for name in ("date_from", "seq") if name in addresses.columns
        ]
        latest = get_first_per_key(
            valid_addresses, ["addrnumber"], order_by
        ).withColumnRenamed("addrnumber", "adrnr")
        joins.append(_JoinSpec("address", latest, ("adrnr",), "left"))
    if mailboxes is None:
        return _build_view(CUSTOMER_FIELDS, "master", master, *joins).withColumn(
            "email", F.lit("")
        )
    email_join = _JoinSpec(
        "mailbox", select_primary_emails(mailboxes), ("adrnr",), "left"
    )
    return _build_view(CUSTOMER_FIELDS, "master", master, *joins, email_join).fillna(
        "", "email"
    )


def select_primary_emails(mailboxes: DataFrame) -> DataFrame:
    """Select one trimmed, non-blank ``smtp_addr`` per non-blank ``addrnumber`` (renamed to ``adrnr``).

    Prefer the default email (``flgdefault``), then the latest (``seq``), then the lexicographically smallest.
    The ``flgdefault`` and ``seq`` columns are optional.
    """
    sort_exprs = {
        "flgdefault": "flgdefault <=> 'X' DESC",
        "seq": "seq DESC",
        "smtp_addr": "smtp_addr",
    }
    order_by = [expr for name, expr in sort_exprs.items() if name in mailboxes.columns]
    valid_emails = mailboxes.where("trim(addrnumber) <> '' AND trim(smtp_addr) <> ''")
    primary_emails = get_first_per_key(valid_emails, ["addrnumber"], order_by)
    return primary_emails.selectExpr(
        "addrnumber AS adrnr", "trim(smtp_addr) AS smtp_addr"
    )


def extract_sellers(partners: DataFrame) -> DataFrame:
    """Return the distinct partner numbers with the seller role at header or item level."""
    return _filter_sellers(partners).selectExpr("parnr AS seller_id").distinct()


def extract_seller_details(partners: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join sellers to their own customer accounts, as returned by ``extract_customers``.

    ``email`` is blank because the ERP does not store seller emails.
    """
    sellers = (
        _filter_sellers(partners).selectExpr("parnr", "kunnr", "'' AS email").distinct()
    )
    account_lookup = accounts.withColumnRenamed("customer_id", "kunnr")
    return _build_view(
        SELLER_FIELDS,
        "partner",
        sellers,
        _JoinSpec("account", account_lookup, ("kunnr",), "inner"),
    )


def extract_orders(
    headers: DataFrame, items: DataFrame, partners: DataFrame
) -> DataFrame:
    """Join order items to their header and its seller, dropping items without a header."""
    return _join_document_tables(ORDER_FIELDS, headers, items, partners)


def extract_billing(
    headers: DataFrame, items: DataFrame, partners: DataFrame
) -> DataFrame:
    """Join billing items to their header and its seller, dropping items without a header."""
    return _join_document_tables(BILLING_FIELDS, headers, items, partners)


def extract_materials(
    master: DataFrame,
    texts: DataFrame,
    plants: DataFrame,
    language: str,
    plant: str | None = None,
) -> DataFrame:
    """Return one row per material and plant, optionally restricting the plants to ``plant``.

    Materials without a description in ``language`` are dropped. Those with no matching plant appear once,
    with a blank plant.
    """
    text_join = _JoinSpec(
        "text", texts.where(f"spras = {literal(language)}"), ("matnr",), "inner"
    )
    plant_join = _JoinSpec(
        "plant",
        plants.where(f"werks = {literal(plant)}") if plant else plants,
        ("matnr",),
        "left",
    )
    return _build_view(MATERIAL_FIELDS, "master", master, text_join, plant_join).fillna(
        "", "plant"
    )


def extract_equipment(master: DataFrame, texts: DataFrame, language: str) -> DataFrame:
    """Return all equipment records with their description in ``language``, if any."""
    text_join = _JoinSpec(
        "text", texts.where(f"spras = {literal(language)}"), ("equnr",), "left"
    )
    return _build_view(EQUIPMENT_FIELDS, "master", master, text_join)


def extract_receivables(open_items: DataFrame, cleared_items: DataFrame) -> DataFrame:
    """Union open and cleared ledger lines, tagged by ``item_type``. Open lines get empty clearing fields."""
    open_defaults = {
        "augbl": F.lit(""),
        "augdt": F.lit(None),
        "item_type": F.lit("OPEN"),
    }
    lines = cleared_items.withColumn("item_type", F.lit("CLEARED")).unionByName(
        open_items.withColumns(open_defaults)
    )
    return _build_view(RECEIVABLE_FIELDS, "line", lines)


def extract_changes(
    headers: DataFrame,
    field_changes: DataFrame,
    classes: Iterable[str] = CHANGE_CLASSES,
) -> DataFrame:
    """Return field-level changes for the given object classes, with the user and time of each change."""
    in_scope = is_in("objectclas", classes)
    header_join = _JoinSpec(
        "header",
        headers.where(in_scope),
        ("objectclas", "objectid", "changenr"),
        "inner",
    )
    return _build_view(
        CHANGE_FIELDS, "field", field_changes.where(in_scope), header_join
    )


def header_sellers(partners: DataFrame) -> DataFrame:
    """Return ``vbeln`` and ``parnr`` for header-level sellers. A document may have several."""
    is_valid_header = (
        f"posnr = {literal(HEADER_ITEM_NUMBER)} AND vbeln <> '' AND parnr <> ''"
    )
    return _filter_sellers(partners).where(is_valid_header).select("vbeln", "parnr")


def _filter_sellers(partners: DataFrame) -> DataFrame:
    return partners.where(f"parvw = {literal(SELLER_ROLE)}")


def _join_document_tables(
    fields: Mapping[str, str], headers: DataFrame, items: DataFrame, partners: DataFrame
) -> DataFrame:
    """Join items to headers, adding each header's lowest seller ID first so the items are joined only once."""
    sellers = get_first_per_key(
        header_sellers(partners), ["vbeln"], [id_sort_key("parnr")]
    )
    header_join = _JoinSpec(
        "header",
        headers.join(sellers, "vbeln", "left").fillna("", "parnr"),
        ("vbeln",),
        "inner",
    )
    return _build_view(fields, "item", items, header_join)


class _JoinSpec(NamedTuple):
    """A table to join to a view's base table, with its alias, join key and join type."""

    name: str
    rows: DataFrame
    key: tuple[str, ...]
    how: str


def _build_view(
    fields: Mapping[str, str], base_alias: str, base_df: DataFrame, *joins: _JoinSpec
) -> DataFrame:
    def select_fields(alias: str, df: DataFrame, join_keys: Iterable[str]) -> DataFrame:
        available = {f"{alias}.{column}": column for column in df.columns}
        projection = {
            field: available[column_ref]
            for field, column_ref in fields.items()
            if column_ref in available
        }
        return df.selectExpr(*join_keys, *alias_expressions(projection))

    view = select_fields(
        base_alias, base_df, sorted({column for join in joins for column in join.key})
    )
    for join in joins:
        view = join_dimension(
            view, select_fields(join.name, join.rows, join.key), join.key, join.how
        )
    return view.select(*(field for field in fields if field in view.columns))
