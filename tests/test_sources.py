"""Tests for table storage, watermarks, ingestion and CSV I/O."""

from dataclasses import replace
from datetime import date
from functools import partial

import pytest
from pyspark.errors import PySparkException

from dealerlake.gold.exports import export_counts, export_feed
from dealerlake.operators.versions import replace_objects, upsert
from dealerlake.session import create_scratch_path, create_small_df
from dealerlake.silver.ingest import ingest
from dealerlake.sources import catalog
from dealerlake.sources.checks import (
    ValidationError,
    build_key_checks,
    build_non_null_string_checks,
)
from dealerlake.sources.csv_files import ConfigFolder
from dealerlake.sources.journal import ConcurrentWriteError, CommitLog
from tests.dirty_data import TEXTS
from tests.support import collect_tuples

UPSERT_BY_DOCUMENT = partial(upsert, key=["document"])


def documents(spark, numbers, seq=1):
    return create_small_df(
        spark, [(str(number), seq) for number in numbers], "document STRING, seq INT"
    )


def test_replace_overwrites_existing_rows(spark, lake):
    table = lake.table("silver", "t")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(documents(spark, [1, 2]))
    previous_snapshot_df = table.read()
    table.replace(documents(spark, [3]))
    assert collect_tuples(table.read()) == [("3", 1)]
    assert previous_snapshot_df.count() == 2


def test_failed_merge_leaves_table_readable(spark, lake):
    table = lake.table("silver", "t", "document")
    table.replace(documents(spark, [1]))
    failing_df = spark.range(3).selectExpr(
        "if(id = 2, raise_error('lost'), string(id)) AS document", "2 AS seq"
    )
    with pytest.raises(PySparkException, match="lost"):
        table.merge(failing_df, UPSERT_BY_DOCUMENT)
    assert collect_tuples(table.read()) == [("1", 1)]


@pytest.mark.parametrize("shuffled_by_key", [True, False])
@pytest.mark.parametrize(
    ("numbers", "fault"), [([2, 2], "a repeated key"), ([""], "an unfilled key")]
)
def test_duplicate_or_empty_keys_are_not_committed(
    spark, lake, shuffled_by_key, numbers, fault
):
    table = lake.table("silver", "t")
    checks = build_key_checks(["document"], shuffled_by_key=shuffled_by_key)
    table.replace(documents(spark, [1]), checks)
    with pytest.raises(ValidationError, match=f"{len(numbers)} rows with {fault}"):
        table.replace(documents(spark, numbers), checks)
    assert collect_tuples(table.read()) == [("1", 1)]


def test_feed_validation_requires_non_null_strings(spark, lake):
    with pytest.raises(ValidationError, match="not strings: seq"):
        build_non_null_string_checks(documents(spark, [1]))
    feed_df = create_small_df(spark, [("a",), (None,)], "id STRING")
    with pytest.raises(ValidationError, match="a null field"):
        lake.table("gold", "t").replace(feed_df, build_non_null_string_checks(feed_df))


@pytest.mark.parametrize("document", [None, "document"])
def test_every_data_file_is_either_active_or_superseded(
    spark, narrow_lake, tmp_path, document
):
    table = narrow_lake.table("silver", "t", document)
    table.replace(documents(spark, [1]))
    assert table.superseded() == []
    table.replace(documents(spark, range(30)))
    table.merge(documents(spark, [7], seq=2), UPSERT_BY_DOCUMENT)
    table.append(documents(spark, [31]))
    with pytest.raises(ValidationError):
        table.replace(documents(spark, [2, 2]), build_key_checks(["document"]))
    data_folders = {str(file.parent) for file in tmp_path.rglob("*.parquet")}
    superseded = tuple(f"{folder}/" for folder in table.superseded())
    assert len(superseded) == 3
    assert {
        folder for folder in data_folders if not f"{folder}/".startswith(superseded)
    } == set(table.folders())


def test_merge_rewrites_only_affected_partitions(spark, narrow_lake):
    table = narrow_lake.table("silver", "t", "document")
    table.replace(documents(spark, range(200)))
    original_folders = set(table.folders())
    write_metrics = table.merge(documents(spark, [7], seq=2), UPSERT_BY_DOCUMENT)
    assert len(original_folders) == 16
    assert len(original_folders - set(table.folders())) == 1
    assert write_metrics.count < 30
    assert collect_tuples(table.read()) == sorted(
        (str(number), 2 if number == 7 else 1) for number in range(200)
    )
    assert table.merge(documents(spark, []), UPSERT_BY_DOCUMENT).count == 0
    assert table.read().count() == 200


def test_merge_repartitions_table_after_layout_change(spark, lake, narrow_lake):
    lake.table("silver", "t", "document").replace(documents(spark, range(200)))
    table = replace(lake, layout=narrow_lake.layout).table("silver", "t", "document")
    for numbers in ([7, 200], [8]):
        table.merge(documents(spark, numbers), UPSERT_BY_DOCUMENT)
    assert len(table.folders()) == 16
    assert collect_tuples(table.read()) == collect_tuples(documents(spark, range(201)))


def test_table_is_range_partitioned_by_document_number(spark, lake):
    table = lake.table("silver", "t", "document")
    table.replace(documents(spark, [1, 9999, 10000, 19999, 20000]))
    assert sorted(spark.read.parquet(folder).count() for folder in table.folders()) == [
        1,
        2,
        2,
    ]


def test_rewrite_can_delete_all_rows_in_partition(spark, narrow_lake):
    table = narrow_lake.table("silver", "t", "document")
    table.replace(documents(spark, range(50)))
    deleted_keys_df = documents(spark, range(1, 50)).select("document")
    table.rewrite(
        deleted_keys_df,
        lambda target_df: replace_objects(
            target_df, deleted_keys_df, documents(spark, [])
        ),
    )
    assert collect_tuples(table.read()) == [("0", 1)]


def test_commit_log_rejects_duplicate_version(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    for version in range(1, 12):
        commit_log.publish(version, [{"n": version}])
    with pytest.raises(ConcurrentWriteError):
        commit_log.publish(11, [{"n": "other"}])
    assert commit_log.latest() == (11, [{"n": 11}])


def test_watermarks_are_monotonic_unless_reset(lake):
    early, late = date(2024, 1, 1), date(2025, 1, 1)
    lake.watermarks.advance({"a": late, "b": early, "c": None})
    lake.watermarks.advance({"a": early, "b": None})
    assert collect_tuples(lake.watermarks.read()) == [("a", late), ("b", early)]
    lake.watermarks.reset({"a": early, "b": None})
    assert (lake.watermarks.get("a"), lake.watermarks.get("b")) == (early, None)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = create_scratch_path(spark, "x")
    second_path = create_scratch_path(spark, "x")
    assert first_path != second_path
    assert first_path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_ingest_reports_row_counts_and_is_idempotent(spark, lake):
    table = lake.table("silver", "t")
    df = create_small_df(
        spark,
        [(" a", "b ", 1), (" a", "b ", 1), (None, None, None)],
        "x STRING, y STRING, n INT",
    )
    assert ingest(df, table) == (3, 2, 2, 4)
    assert ingest(table.read(), table) == (2, 2, 2, 0)
    assert collect_tuples(table.read()) == [("a", "b", 1)] * 2


def test_feed_round_trips_through_csv(spark, tmp_path):
    values = [*TEXTS, "", " padded ", "007", '""', "\\N", "null"]
    feed_df = create_small_df(
        spark,
        [(first, second) for first in values for second in values],
        "a STRING, b STRING",
    )
    export_feed(feed_df.limit(1), str(tmp_path))
    assert collect_tuples(
        export_feed(feed_df, str(tmp_path), files=3)
    ) == collect_tuples(feed_df)
    assert [file.read_bytes()[:8] for file in tmp_path.glob("*.csv")] == [
        b'"a","b"\n'
    ] * 3


def test_export_counts_groups_by_first_column(spark, tmp_path):
    df = create_small_df(
        spark, [("007", 1), ("007", 2), ("7", 3)], "code STRING, n INT"
    )
    assert collect_tuples(export_counts(df, str(tmp_path))) == [("007", 2), ("7", 1)]
    assert export_counts(spark.range(500), str(tmp_path)).count() == 100


def test_export_counts_writes_in_parallel_unless_single_file_requested(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = documents(spark, [*range(200)] * 2)
    expected = sorted((str(number), 2) for number in range(200))
    assert collect_tuples(export_counts(df, str(tmp_path))) == expected
    assert len(list(tmp_path.glob("*.csv"))) > 1
    assert collect_tuples(export_counts(df, str(tmp_path), files=1)) == expected
    assert len(list(tmp_path.glob("*.csv"))) == 1


def test_repeated_export_leaves_single_csv_without_duplicates(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    for _ in range(2):
        export_counts(documents(spark, [1, 2, 2]), str(tmp_path))
    (file,) = tmp_path.rglob("*.csv")
    assert file.parent == tmp_path
    assert collect_tuples(spark.read.csv(str(tmp_path), header=True)) == [
        ("1", "1"),
        ("2", "2"),
    ]


def test_export_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        export_counts(documents(spark, [1]), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_config_reader_preserves_leading_zeros_and_accepts_crlf(spark, tmp_path):
    (tmp_path / "plant.csv").write_bytes(
        'werks,bukrs,name\r\n0010,1000,"Ñuble, Sur"\r\n0020,1000,\r\n'.encode()
    )
    plants_df = ConfigFolder(spark, str(tmp_path)).read(catalog.PLANTS)
    assert collect_tuples(plants_df) == [
        ("0010", "1000", "Ñuble, Sur"),
        ("0020", "1000", None),
    ]
