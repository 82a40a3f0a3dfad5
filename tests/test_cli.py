"""Tests for the command-line interface."""

import json
from datetime import date

import pytest
from pyspark import cloudpickle

from dealerlake import cli
from dealerlake.gold import feeds
from dealerlake.sources.checks import ValidationError
from tests import partners
from tests.support import land, collect_tuples

cloudpickle.register_pickle_by_value(partners)


@pytest.fixture
def arguments(tmp_path, inbox, lake):
    """Land test data and return the ``@path`` of a CLI argument file for a fictional dealer."""
    land(
        inbox,
        material_raw=[
            {"matnr": "01", "spras": "S", "mfrnr": "007"},
            {"matnr": "02", "spras": "S", "mfrnr": "7"},
        ],
        billing_raw=[{"vbeln": "1", "posnr": "10"}],
    )
    options = {
        "landing": inbox,
        "lake": lake.root,
        "loaded-at": "2025-03-04T06:00:00-03:00",
    }
    options |= {
        "company-tax-id": "1-9",
        "dealer-code": "SUR",
        "default-plant": "2010",
        "brand": "ZED",
    }
    args_file = tmp_path / "dealer.args"
    args_file.write_text(
        "".join(f"--{name}={value}\n" for name, value in options.items())
    )
    return f"@{args_file}"


def test_daily_run_with_csv_config_then_send(tmp_path, lake, arguments, monkeypatch):
    (tmp_path / "brand_rules.csv").write_text(
        "b,t,f,o,v,c,d\nZED,PART,mfrnr,EQ,007,PARTS,\n"
    )
    for name in ("vehicle_state", "plant"):
        (tmp_path / f"{name}.csv").write_text("code,code_value,description\n")
    assert cli.main(["daily", arguments, f"--config={tmp_path}"]) == 0
    items = collect_tuples(
        feeds.ITEM.table(lake).read(), "identification", "id", "updatedAt"
    )
    assert items == [("1-9_2010", "1", "04-03-2025 06:00:00")]

    credentials_file = tmp_path / "credentials.json"
    credentials_file.write_text(json.dumps(partners.CREDENTIALS))
    send_args = [
        "send",
        f"--lake={lake.root}",
        "--url=https://partner.example",
        f"--credentials={credentials_file}",
    ]
    for responses, exit_code in (({"1": 400}, 1), ({}, 0)):
        partner = partners.RecordingPartner(tmp_path, responses)
        monkeypatch.setattr(
            cli, "HttpTransport", lambda url, paths, partner=partner: partner
        )
        assert (
            cli.main([*send_args, "--delivery=morning", "--feeds=item", "--workers=1"])
            == exit_code
        )
    assert [record["sku"] for record in partner.accepted("item")] == ["1"]


def test_stream_processes_available_data_and_exits(lake, arguments):
    assert cli.main(["stream", "billing_upsert", arguments]) == 0
    assert lake.table("silver", "billing").read().count() == 1


def build_code_list(config_name, **values):
    return [
        {"config_name": config_name, "code": code, "code_value": value}
        for code, value in values.items()
    ]


def test_loads_company_settings_and_posting_status_mapping_from_config(inbox, lake):
    land(
        inbox,
        billing_raw=[
            {"vbeln": status, "posnr": "10", "rfbsk": status} for status in "ABC"
        ],
    )
    command = [
        "stream",
        "billing_upsert",
        f"--landing={inbox}",
        f"--lake={lake.root}",
        "--brand=ZED",
    ]
    with pytest.raises(SystemExit, match="dealer_code"):
        cli.main(command)
    company_config = build_code_list(
        "company", company_tax_id="1-9", dealer_code="SUR", default_plant="2010"
    )
    land(
        inbox,
        config_codes=company_config + build_code_list("posting_status", A="2", C="1"),
    )
    assert cli.main(command) == 0
    statuses = collect_tuples(
        lake.table("silver", "billing").read(), "billing_status", "invoice_status"
    )
    assert statuses == [("A", "2"), ("B", "1"), ("C", "1")]

    land(inbox, config_codes=build_code_list("posting_status", A="1"))
    with pytest.raises(ValidationError, match="one value per code"):
        cli.main(command)


def test_send_requires_explicit_sales_census_path(lake):
    with pytest.raises(SystemExit, match="--path salesCensus="):
        cli.main(
            [
                "send",
                f"--lake={lake.root}",
                "--url=https://partner.example",
                "--credentials=none",
                "--delivery=x",
            ]
        )


def test_lists_superseded_directories_of_all_tables_without_deleting_them(
    spark, lake, capsys
):
    superseded_dirs = []
    for table in (
        lake.table("delivery", "send_log/monday"),
        lake.table("gold", "item"),
    ):
        table.replace(spark.range(1))
        superseded_dirs += table.folders()
        table.replace(spark.range(2))
    lake.watermarks.advance({"billing_raw": date(2025, 3, 4)})
    assert cli.main(["superseded", f"--lake={lake.root}/"]) == 0
    assert capsys.readouterr().out.splitlines() == superseded_dirs
    assert spark.read.parquet(*superseded_dirs).count() == 2
