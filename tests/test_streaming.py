"""Test that each streaming job converges to the batch result despite out-of-order input and a crash."""

import random
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from dealerlake import Lake, Landing
from dealerlake.settings import SAMPLE_SETTINGS
from dealerlake.streaming.billing import BillingUpsert, SalesCensus
from dealerlake.streaming.changes import ChangeSignals
from dealerlake.streaming.orders import OrderStatus
from dealerlake.streaming.receivables import ReceivableStatus
from tests.support import (
    LANDED_SCHEMAS,
    NARROW_RANGE_LAYOUT,
    SQL,
    assert_matches_sql,
    land,
    read_landed_rows,
    run_selected_checks,
    collect_tuples,
)

EXPECTED_QUERY_BY_JOB = {
    BillingUpsert: "billing_with_seq",
    SalesCensus: "gold_sales_census",
    OrderStatus: "order_item_statuses",
    ReceivableStatus: "receivable_totals",
    ChangeSignals: "change_signals",
}


def check_crash_recovery(spark, dirty, work_dir, job_type):
    inbox = work_dir / "landing"
    narrow_lake = Lake(spark, str(work_dir / "lake"), NARROW_RANGE_LAYOUT)
    tables = {table: read_landed_rows(dirty, table) for table in LANDED_SCHEMAS}
    streamed_tables = {
        source.landed_as: tables.pop(source.landed_as) for source in job_type.sources
    }
    for rows in streamed_tables.values():
        random.Random(0).shuffle(rows)
    batch_sizes = []

    class CrashingJob(job_type):
        def apply(self, batch_df):
            super().apply(batch_df)
            batch_sizes.append(batch_df.count())
            if len(batch_sizes) == 2:
                raise RuntimeError("stopped before its progress was saved")

    def land_batch(row_slice, **static_tables):
        return land(
            inbox,
            **static_tables,
            **{table: rows[row_slice] for table, rows in streamed_tables.items()}
        )

    job = CrashingJob(
        Landing(spark, land_batch(slice(70, None), **tables)),
        narrow_lake,
        SAMPLE_SETTINGS,
    )
    land_batch(slice(2, 70))
    with pytest.raises(StreamingQueryException, match="stopped before"):
        job.catch_up(files_per_portion=1)
    land_batch(slice(2))
    job.catch_up(files_per_portion=1)

    assert len(batch_sizes) == 4
    assert batch_sizes[1] == batch_sizes[2]
    assert_matches_sql(
        job.result(), dirty, SQL.statement(EXPECTED_QUERY_BY_JOB[job_type])
    )


@pytest.fixture(scope="module")
def streams(request, spark, dirty, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")
    return run_selected_checks(
        request,
        lambda job_type: check_crash_recovery(
            spark, dirty, root / job_type.name, job_type
        ),
    )


@pytest.mark.parametrize(
    "job_type", EXPECTED_QUERY_BY_JOB, ids=lambda job_type: job_type.name
)
def test_out_of_order_and_replayed_micro_batches_match_batch_result(
    request, streams, job_type
):
    streams[request.node.nodeid].result()


def test_totals_track_receivable_line_lifecycle(spark, inbox, lake):
    line = {
        "bukrs": "1000",
        "kunnr": "1",
        "belnr": "1",
        "gjahr": "2025",
        "buzei": "1",
        "zfbdt": "20250701",
    }
    job = ReceivableStatus(Landing(spark, str(inbox)), lake, SAMPLE_SETTINGS)

    def apply_change_and_get_counts(**overrides):
        land(inbox, receivable_raw=[line | overrides])
        job.catch_up()
        return collect_tuples(job.result(), "status", "line_count")

    assert apply_change_and_get_counts(seq=1) == [("Aberto", 1)]
    job_after_due_date = ReceivableStatus(
        job.landing, lake, replace(SAMPLE_SETTINGS, run_date=date(2025, 7, 2))
    )
    assert collect_tuples(job_after_due_date.result(), "status") == [("Atrasado",)]
    assert apply_change_and_get_counts(seq=3, augbl="15") == [("Liquidado", 1)]
    assert apply_change_and_get_counts(seq=4, change_mode="D") == []
    assert apply_change_and_get_counts(seq=2) == []
