"""Tests for incremental loads: watermarks, out-of-order merges, interrupted runs and refreshes."""

import os
from dataclasses import replace
from datetime import date

import pytest

from dealerlake import Landing
from dealerlake.bronze.loads import Bronze
from dealerlake.bronze.watermark_history import track_watermarks
from dealerlake.gold import feeds
from dealerlake.quality.reconciliation import reconcile_billing_load
from dealerlake.settings import SAMPLE_SETTINGS
from dealerlake.silver import entities
from dealerlake.silver.store import SilverStore
from dealerlake.sources import catalog
from dealerlake.sources.checks import LoadReport
from dealerlake.sources.tables import Table
from tests.support import land, records, collect_tuples, utc


class SimulatedCrash(Exception):
    """Raised to simulate a run being killed."""


def stop(*args, **kwargs):
    raise SimulatedCrash


def corrupt_file(path):
    """Overwrite a file with invalid bytes so that reads fail, preserving its size and timestamps."""
    original_stat = path.stat()
    path.write_bytes(b"?" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def item(document_id, created_date, **overrides):
    return {"vbeln": document_id, "posnr": "10", "erdat": created_date, **overrides}


def build_change_record(object_class, object_id, change_date):
    row = {"changenr": "1", "tabname": "T", "tabkey": "K", "fname": "F"}
    return row | {
        "objectclas": object_class,
        "objectid": object_id,
        "udate": change_date,
    }


def test_snapshot_load_overwrites_table_and_reports_row_counts(spark, inbox, lake):
    rows = [{"matnr": "1", "spras": language} for language in ("S", " S ", "E")]
    bronze = Bronze(
        Landing(spark, land(inbox, material_raw=rows)), lake, SAMPLE_SETTINGS
    )
    for _ in range(2):
        assert bronze.load_snapshot(catalog.MATERIAL) == LoadReport(
            "bronze_material", 3, 2
        )
    assert collect_tuples(bronze.read(catalog.MATERIAL), "spras") == [(" S ",), ("S",)]


def test_watermark_is_inclusive_lower_bound(spark, inbox, lake):
    initial_rows = [item("1", "20240110"), item("2", None)]
    bronze = Bronze(
        Landing(spark, land(inbox, billing_raw=initial_rows)), lake, SAMPLE_SETTINGS
    )
    bronze.load_increment(catalog.BILLING)
    land(
        inbox,
        billing_raw=[
            item("001", "2024-01-10", change_mode="D"),
            item("3", "20240109"),
            item("4", None),
        ],
    )
    for _ in range(2):
        bronze.load_increment(catalog.BILLING)
        assert collect_tuples(bronze.read(catalog.BILLING), "vbeln", "change_mode") == [
            ("001", "D"),
            ("2", "I"),
        ]
    assert lake.watermarks.get("billing_raw") == date(2024, 1, 10)


@pytest.mark.parametrize("take_late_rows", [False, True])
@pytest.mark.parametrize(
    "first_extracted",
    [utc(2024, 1, 11), utc(2099, 1, 1)],
    ids=["delayed file", "future stamp"],
)
def test_incremental_load_does_not_filter_by_extraction_time(
    spark, inbox, lake, take_late_rows, first_extracted
):
    landing = Landing(
        spark,
        land(inbox, billing_raw=[item("1", "20240110", extracted_at=first_extracted)]),
    )
    bronze = Bronze(
        landing, lake, replace(SAMPLE_SETTINGS, take_late_rows=take_late_rows)
    )
    bronze.load_increment(catalog.BILLING)
    land(inbox, billing_raw=[item("2", "20240110", extracted_at=utc(2024, 1, 10, 20))])
    bronze.load_increment(catalog.BILLING)
    assert collect_tuples(bronze.read(catalog.BILLING), "vbeln") == [("1",), ("2",)]


def test_incremental_load_skips_only_fully_processed_files(spark, inbox, lake):
    bronze = Bronze(
        Landing(spark, land(inbox, billing_raw=[item("1", "20240110")])),
        lake,
        SAMPLE_SETTINGS,
    )
    bronze.load_increment(catalog.BILLING)
    corrupt_file(*inbox.glob("billing_raw.parquet/*"))
    land(inbox, billing_raw=[item("2", "20240110"), item("3", "20230101")])
    assert bronze.load_increment(catalog.BILLING) == LoadReport(
        "bronze_billing", rows_read=1, rows_written=2
    )
    assert bronze.load_increment(catalog.BILLING) == LoadReport(
        "bronze_billing", rows_read=0, rows_written=0
    )
    replace(
        bronze, settings=replace(SAMPLE_SETTINGS, take_late_rows=True)
    ).load_increment(catalog.BILLING)
    assert collect_tuples(bronze.read(catalog.BILLING), "vbeln") == [
        ("1",),
        ("2",),
        ("3",),
    ]


def test_overwritten_file_is_reloaded(spark, tmp_path, inbox, lake):
    bronze = Bronze(
        Landing(spark, land(inbox, billing_raw=[item("1", "20240110")])),
        lake,
        SAMPLE_SETTINGS,
    )
    bronze.load_increment(catalog.BILLING)
    land(tmp_path / "next", billing_raw=[item("2", "20240110")])
    (old_file,), (new_file,) = (
        folder.glob("billing_raw.parquet/*") for folder in (inbox, tmp_path / "next")
    )
    old_file.write_bytes(new_file.read_bytes())
    assert bronze.load_increment(catalog.BILLING).rows_written == 2


def test_daily_increment_leaves_most_files_unchanged(spark, data_dir, lake):
    landing = Landing(spark, str(data_dir / "sf0.1"))
    files_per_load = []
    for day in (11, 12):
        bronze = Bronze(landing.before(date(2025, 6, day)), lake, SAMPLE_SETTINGS)
        report = bronze.load_increment(catalog.BILLING)
        files_per_load.append(set(bronze.read(catalog.BILLING).inputFiles()))
    assert len(files_per_load[0] & files_per_load[1]) > len(files_per_load[0]) / 2
    assert 0 < report.rows_written < bronze.read(catalog.BILLING).count() / 3


def test_reconciliation_reports_row_missing_from_bronze(spark, inbox, lake):
    landing = Landing(
        spark, land(inbox, billing_raw=[item("1", "20240110"), item("2", "20240110")])
    )
    bronze = Bronze(landing, lake, SAMPLE_SETTINGS)
    bronze.load_increment(catalog.BILLING)
    bronze.table(catalog.BILLING).replace(
        bronze.read(catalog.BILLING).where("vbeln <> '2'")
    )
    diff_df = reconcile_billing_load(
        bronze.read(catalog.BILLING), entities.Silver(landing, SAMPLE_SETTINGS)
    )
    assert collect_tuples(diff_df, "side", "billing_id") == [("MISSING", "2")]


def test_track_watermarks_resumes_from_and_advances_stored_watermarks(
    spark, inbox, lake
):
    landing = Landing(
        spark, land(inbox, billing_raw=[item("1", "20240101"), item("2", "20240301")])
    )
    lake.watermarks.advance({"billing_raw": date(2024, 2, 1)})
    history_df = track_watermarks([landing], lake, [catalog.BILLING])
    assert collect_tuples(history_df) == [
        ("billing_raw", 1, date(2024, 2, 1), date(2024, 3, 1), 1, 1)
    ]
    assert lake.watermarks.get("billing_raw") == date(2024, 3, 1)


def test_failed_merge_does_not_advance_watermark(spark, inbox, lake, monkeypatch):
    bronze = Bronze(
        Landing(spark, land(inbox, billing_raw=[item("1", "20240110")])),
        lake,
        SAMPLE_SETTINGS,
    )
    monkeypatch.setattr(Table, "merge", stop)
    with pytest.raises(SimulatedCrash):
        bronze.load_increment(catalog.BILLING)
    assert lake.watermarks.get("billing_raw") is None


@pytest.mark.parametrize(
    "entity", entities.TRANSACTION_ENTITIES, ids=lambda entity: entity.table_name
)
def test_out_of_order_and_replayed_increments_match_full_rebuild(
    spark, dirty, narrow_lake, entity
):
    silver = SilverStore(Landing(spark, dirty), narrow_lake, SAMPLE_SETTINGS)
    expected = collect_tuples(silver.read(entity))
    for batch_filter in (
        "seq BETWEEN 150 AND 297",
        "seq > 297",
        "seq < 150",
        "seq > 297",
    ):
        silver.merge(entity, silver.raw.read(entity.source).where(batch_filter))
    assert len(silver.table(entity).folders()) > 1
    assert collect_tuples(silver.read(entity)) == expected


def test_unchanged_receivables_become_overdue_as_run_date_advances(
    spark, dirty, narrow_lake
):
    landing = Landing(spark, dirty)
    entity = entities.RECEIVABLE
    silver = SilverStore(landing, narrow_lake, SAMPLE_SETTINGS)
    expected = collect_tuples(silver.read(entity))
    SilverStore(
        landing, narrow_lake, replace(SAMPLE_SETTINGS, run_date=date(2025, 5, 1))
    ).rebuild(entity)
    assert collect_tuples(silver.read(entity)) != expected
    silver.merge(entity, landing.read(entity.source).limit(0))
    assert collect_tuples(silver.read(entity)) == expected


def test_unchanged_order_item_becomes_billed_when_doc_flow_link_arrives(
    spark, inbox, lake
):
    landing = Landing(
        spark, land(inbox, sales_order_raw=[item("1", None), item("2", None)])
    )
    silver = SilverStore(landing, lake, SAMPLE_SETTINGS)
    silver.rebuild(entities.SALES_ORDER)
    land(inbox, doc_flow=[{"vbelv": "01", "posnv": "000010", "vbtyp_n": "M"}] * 2)
    silver.merge(entities.SALES_ORDER, landing.read(catalog.SALES_ORDER).limit(0))
    assert collect_tuples(silver.read(entities.SALES_ORDER), "order_id", "status") == [
        ("1", "1"),
        ("2", "0"),
    ]


def test_refresh_reads_only_files_containing_changed_documents(spark, inbox, lake):
    silver = SilverStore(
        Landing(spark, land(inbox, billing_raw=[item("0090010001", None)])),
        lake,
        SAMPLE_SETTINGS,
    )
    (unaffected_file,) = inbox.glob("billing_raw.parquet/*")
    land(inbox, billing_raw=[item(" 0090050001", None)])
    silver.rebuild(entities.BILLING)
    changed_ids_df = spark.sql("SELECT '90050001'")
    silver.reload_objects(entities.BILLING, changed_ids_df)

    corrupt_file(unaffected_file)
    land(inbox, billing_raw=[item("90050001", None, fksto="X")])
    assert silver.reload_objects(entities.BILLING, changed_ids_df) == LoadReport(
        "silver_billing", 2, 1
    )
    stored_rows = collect_tuples(
        silver.read(entities.BILLING), "billing_id", "is_cancelled"
    )
    assert stored_rows == [("90010001", False), ("90050001", True)]
