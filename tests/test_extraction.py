"""Tests for extraction views over normalised tables and for landing extracts that use the views' field names."""

from datetime import date
from decimal import Decimal

import pytest

from dealerlake.extraction import views
from dealerlake.extraction.landed_views import VIEW_FIELDS, LandedViews
from dealerlake.plans.customer_emails import publish_customer_emails
from dealerlake.session import create_small_df
from dealerlake.settings import SAMPLE_SETTINGS
from dealerlake.silver.entities import BILLING
from dealerlake.sources import catalog
from tests.support import collect_tuples


def test_joins_customer_to_latest_default_address(spark):
    master_df = create_small_df(
        spark,
        [("1", "A", "Z001"), ("2", "B", "Z001")],
        "kunnr STRING, adrnr STRING, ktokd STRING",
    )
    addresses_df = create_small_df(
        spark,
        [
            ("A", "", date(2020, 1, 1), "old"),
            ("A", "", date(2024, 1, 1), "present"),
            ("A", "I", date(2024, 6, 1), "international"),
            ("A", "", date(2030, 1, 1), "future"),
            ("A", "", None, "undated"),
        ],
        "addrnumber STRING, nation STRING, date_from DATE, street STRING",
    )
    as_of_df = views.extract_customers(master_df, addresses_df, date(2024, 12, 31))
    assert as_of_df.columns == [
        "customer_id",
        "account_group",
        "address_number",
        "street",
        "date_from",
        "email",
    ]
    assert collect_tuples(as_of_df, "customer_id", "street") == [
        ("1", "present"),
        ("2", None),
    ]
    assert collect_tuples(
        views.extract_customers(master_df, addresses_df), "street"
    ) == [(None,), ("future",)]


@pytest.mark.parametrize("extract", [views.extract_orders, views.extract_billing])
def test_joins_items_to_header_and_lowest_seller_id(spark, extract):
    headers_df = create_small_df(
        spark, [("1", 30), ("2", 5), ("9", 0)], "vbeln STRING, netwr INT"
    )
    items = [("1", "10", 10), ("1", "20", 20), ("2", "10", 5), ("3", "10", 7)]
    partners = [("1", "000000", "VE", seller) for seller in ("100", "20", "20", "")]
    partners += [("2", "000010", "VE", "7"), ("2", "000000", "AG", "8")]
    view_df = extract(
        headers_df,
        create_small_df(spark, items, "vbeln STRING, posnr STRING, netwr INT"),
        create_small_df(
            spark, partners, "vbeln STRING, posnr STRING, parvw STRING, parnr STRING"
        ),
    )
    assert collect_tuples(view_df) == [
        ("1", "10", 30, 10, "20"),
        ("1", "20", 30, 20, "20"),
        ("2", "10", 5, 5, ""),
    ]


def test_material_requires_description_row_but_not_plant(spark):
    master_df = create_small_df(spark, [("1",), ("2",), ("3",)], "matnr STRING")
    descriptions = [
        ("1", "S", "uno"),
        ("1", "E", "one"),
        ("2", "S", ""),
        ("3", "E", "three"),
    ]
    tables = (
        master_df,
        create_small_df(
            spark, descriptions, "matnr STRING, spras STRING, maktx STRING"
        ),
        create_small_df(
            spark,
            [("1", "1010"), ("1", "1020"), ("3", "1010")],
            "matnr STRING, werks STRING",
        ),
    )
    assert collect_tuples(views.extract_materials(*tables, "S")) == [
        ("1", "1010", "uno"),
        ("1", "1020", "uno"),
        ("2", "", ""),
    ]
    assert collect_tuples(views.extract_materials(*tables, "E", "1020")) == [
        ("1", "1020", "one"),
        ("3", "", "three"),
    ]


def test_keeps_equipment_without_description(spark):
    master_df = create_small_df(spark, [("1",), ("2",)], "equnr STRING")
    descriptions = [("1", "S", "uno"), ("1", "E", "one"), ("2", "E", "two")]
    view_df = views.extract_equipment(
        master_df,
        create_small_df(
            spark, descriptions, "equnr STRING, spras STRING, eqktx STRING"
        ),
        "S",
    )
    assert collect_tuples(view_df) == [("1", "uno"), ("2", None)]


def test_line_in_both_ledger_tables_is_extracted_as_open_and_cleared(spark):
    clearing_date = date(2024, 1, 1)
    line_df = create_small_df(
        spark, [("1", "15", clearing_date)], "belnr STRING, augbl STRING, augdt DATE"
    )
    assert collect_tuples(views.extract_receivables(line_df, line_df)) == [
        ("CLEARED", "1", "15", clearing_date),
        ("OPEN", "1", "", None),
    ]


def test_changes_require_header_and_in_scope_object_class(spark):
    key_schema = "objectclas STRING, objectid STRING, changenr STRING"
    headers_df = create_small_df(
        spark,
        [("DEBI", "1", "1", "ana"), ("DEBITOR", "1", "2", "ana")],
        f"{key_schema}, username STRING",
    )
    field_changes = [
        ("DEBI", "1", "1", "STRAS"),
        ("DEBI", "1", "3", "STRAS"),
        ("DEBITOR", "1", "2", "STRAS"),
    ]
    view_df = views.extract_changes(
        headers_df, create_small_df(spark, field_changes, f"{key_schema}, fname STRING")
    )
    assert collect_tuples(view_df) == [("DEBI", "1", "1", "STRAS", "ana")]


def test_view_fields_map_to_declared_columns_and_cover_key():
    for source, mapping in VIEW_FIELDS.items():
        assert set(source.key) <= set(mapping.values()) <= set(source.readers)


@pytest.fixture
def landed(spark, inbox):
    return LandedViews(spark, str(inbox), SAMPLE_SETTINGS)


def test_landed_order_view_uses_creation_date_as_document_date(spark, landed):
    created_date = date(2024, 5, 1)
    schema = "SALESORDER STRING, SalesOrderItem INT, OrderQty DECIMAL(13,3), CreatedDate DATE, SalesOffice STRING"
    landed.land(
        catalog.SALES_ORDER,
        create_small_df(spark, [("007", 10, Decimal(2), created_date, "x")], schema),
    )
    actual = collect_tuples(
        landed.current(catalog.SALES_ORDER),
        "vbeln",
        "posnr",
        "kwmeng",
        "audat",
        "abgru",
    )
    assert actual == [("7", "10", Decimal(2), created_date, "")]


def test_landed_material_view_uses_configured_language(spark, landed):
    landed.land(catalog.MATERIAL, create_small_df(spark, [("01",)], "Material STRING"))
    assert collect_tuples(landed.current(catalog.MATERIAL), "matnr", "spras") == [
        ("1", "S")
    ]


def test_landed_ledger_view_deduplicates_to_cleared_line(spark, landed):
    key_schema = "CompanyCode STRING, Customer STRING, AccountingDoc STRING, FiscalYear STRING, LineItem STRING"
    lines = [
        ("1000", "1", "01", "2024", "001", clearing_doc)
        for clearing_doc in ("", "15", None)
    ]
    landed.land(
        catalog.RECEIVABLE,
        create_small_df(spark, lines, f"{key_schema}, ClearingDoc STRING"),
    )
    assert collect_tuples(landed.current(catalog.RECEIVABLE), "augbl") == [("15",)]


def test_loads_default_customer_email_into_bronze(spark, landed):
    master_df = create_small_df(
        spark, [("1", "A"), ("2", "B")], "kunnr STRING, adrnr STRING"
    )
    addresses_df = create_small_df(
        spark, [], "addrnumber STRING, nation STRING, date_from DATE"
    )
    # Synthetic email addresses.
    emails = [
        ("A", "a@farm.example", None),
        ("A", "z@farm.example", "X"),
        ("B", "", "X"),
    ]
    emails = create_small_df(
        spark, emails, "addrnumber STRING, smtp_addr STRING, flgdefault STRING"
    )
    landed.land(
        catalog.CUSTOMER,
        views.extract_customers(master_df, addresses_df, mailboxes=emails),
    )
    assert collect_tuples(
        landed.current(catalog.CUSTOMER), "customer_number", "email"
    ) == [("1", "z@farm.example"), ("2", "")]


def test_publishes_latest_email_and_does_not_join_on_blank_address_number(
    spark, landed, lake
):
    master_df = create_small_df(
        spark, [("001", "A"), ("2", ""), ("3", None)], "kunnr STRING, adrnr STRING"
    )
    # Synthetic email addresses.
    emails = [
        ("A", 1, "a@farm.example"),
        ("A", 2, " Z@Farm.example"),
        ("A", 3, " "),
        ("", 4, "b@farm.example"),
    ]
    emails = create_small_df(
        spark, emails * 2, "addrnumber STRING, seq BIGINT, smtp_addr STRING"
    )
    actual = collect_tuples(publish_customer_emails(master_df, emails, landed, lake))
    assert actual == [
        ("1", "A", "Z@Farm.example", "z@farm.example"),
        ("2", "", "", ""),
        ("3", "", "", ""),
    ]
    assert (
        collect_tuples(
            publish_customer_emails(master_df, None, landed, lake),
            "email",
            "feed_email",
        )
        == [("", "")] * 3
    )
