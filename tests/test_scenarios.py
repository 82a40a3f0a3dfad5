"""End-to-end tests of business scenarios, from landing through every layer. The dealer and its data are fictional."""

from dataclasses import replace
from datetime import date

import pytest

from dealerlake import Landing
from dealerlake.gold import feeds
from dealerlake.settings import SAMPLE_SETTINGS
from dealerlake.silver.entities import Silver
from dealerlake.sources import catalog
from tests.support import land, collect_tuples

RULES = [
    ("ACME", "PART", "mfrnr", "IN", "0000731204", "PARTS"),
    ("ACME", "MACHINE", "spart", "LIKE", "M%", "MACHINERY"),
    ("ACME", "MACHINE", "matkl", "EQ", "0042", "MACHINERY"),
    ("BORVEX", "PART", "mfrnr", "EQ", "0000655310", "PARTS"),
]
BILLING_ITEM = {
    "posnr": "000010",
    "kunag": "0000000042",
    "werks": "1010",
    "vbtyp": "M",
    "fkdat": "20250215",
    "fkimg": "2",
}
RECEIVABLE_LINE = {
    "bukrs": "1000",
    "kunnr": "0000000042",
    "gjahr": "2025",
    "buzei": "001",
}
TABLES = {
    "brand_rules": [dict(zip(catalog.BRAND_RULES.readers, rule)) for rule in RULES],
    "config_codes": [{"config_name": "vehicle_state", "code": "M2", "code_value": "N"}],
    "customer_raw": [
        {
            "customer_number": "042",
            "name1": "Campo",
            "name2": "Sur",
            "stcd1": "55.666.777-8",
            "erdat": "20230704",
        },
        {"customer_number": "043", "loevm": "X"},
    ],
    "material_raw": [
        {
            "matnr": "700",
            "spras": "S",
            "werks": "1010",
            "spart": "M2",
            "matkl": "0042",
            "maktx": "Tractor 90",
        },
        {
            "matnr": "700",
            "spras": "S",
            "werks": "1020",
            "spart": "M2",
            "matkl": "0042",
            "maktx": "Tractor",
        },
        {"matnr": "FX20", "spras": "S", "spart": "R1", "mfrnr": "0000731204"},
        {"matnr": "BX1", "spras": "S", "spart": "R1", "mfrnr": "0000655310"},
    ],
    "equipment_raw": [
        {
            "equnr": "1",
            "sernr": "VIN0001",
            "matnr": "0700",
            "charge": "B1",
            "swerk": "1010",
        }
    ],
    "billing_raw": [
        BILLING_ITEM | {"vbeln": "91", "matnr": "700", "charg": "B1", "rfbsk": "C"},
        BILLING_ITEM | {"vbeln": "92", "matnr": "700", "fksto": "X", "rfbsk": "C"},
        BILLING_ITEM
        | {"vbeln": "93", "matnr": "FX20", "vbtyp": "O", "netwr_i": "250.50-"},
        BILLING_ITEM | {"vbeln": "94", "matnr": "FX20", "charg": "B1", "kunag": "43"},
        BILLING_ITEM | {"vbeln": "95", "matnr": "BX1"},
    ],
    "receivable_raw": [
        RECEIVABLE_LINE | {"belnr": "01", "zfbdt": "20250629"},
        RECEIVABLE_LINE
        | {"belnr": "02", "zfbdt": "20250101", "augbl": "15", "augdt": "20250110"},
        RECEIVABLE_LINE | {"belnr": "03", "zfbdt": "20250630", "augdt": "20250110"},
    ],
}


def test_configured_rejection_reasons_count_as_lost_sales(spark, inbox):
    rows = [
        ("1", "10", "Z1"),
        ("2", "10", "Z1"),
        ("2", "20", "Z2"),
        ("3", "10", "Z1"),
        ("3", "20", ""),
    ]
    order_items = [dict(zip(("vbeln", "posnr", "abgru"), row)) for row in rows]
    landing = Landing(spark, land(inbox, sales_order_raw=order_items))
    silver = Silver(landing, replace(SAMPLE_SETTINGS, lost_sale_reasons=("Z1",)))
    assert [
        status
        for _, status in collect_tuples(feeds.ORDER_ITEM.build(silver), "id", "status")
    ] == list("33230")
    assert [
        status
        for _, status in collect_tuples(feeds.ORDER.build(silver), "id", "status")
    ] == list("320")
