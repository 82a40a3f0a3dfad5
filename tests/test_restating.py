"""Tests for restating stored tables after a config change. Companies and codes are fictional."""

from dataclasses import replace

import pytest

from dealerlake import cli
from dealerlake.gold import feeds
from dealerlake.sources.csv_files import ConfigFolder
from tests.support import land, collect_tuples


def create_config_folder(spark, folder, **code_mappings):
    folder.mkdir()
    for name, entries in code_mappings.items():
        lines = "".join(f"{code},{value},note\n" for code, value in entries.items())
        (folder / f"{name}.csv").write_text(f"code,code_value,description\n{lines}")
    return ConfigFolder(spark, str(folder))


def test_restate_rejects_arguments_that_conflict_with_config(
    spark, tmp_path, inbox, lake
):
    company = {
        "company_tax_id": "1-9",
        "dealer_code": "SUR",
        "default_plant": "2010",
        "brand": "ZED",
    }
    config = create_config_folder(spark, tmp_path / "config", company=company)
    command = [
        "restate",
        f"--landing={inbox}",
        f"--lake={lake.root}",
        f"--config={config.folder}",
    ]
    with pytest.raises(SystemExit, match="dealer_code"):
        cli.main([*command, "--dealer-code=X"])
