"""Reports on endpoint totals, record outcomes and request rates, built from the send log."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.delivery.client import DELIVERED, FAILED, SKIPPED
from dealerlake.functions.expressions import literal, is_in, quote_identifier
from dealerlake.gold.feeds import Feed
from dealerlake.session import create_small_df

_MICROS_PER_MINUTE = 60_000_000
_IS_DELIVERED = f"result = {literal(DELIVERED)}"


def endpoint_summary(log_df: DataFrame, feeds: Iterable[Feed]) -> DataFrame:
    """Summarise records, batches and attempts per endpoint. Skipped records count as failed."""
    totals_df = log_df.groupBy("endpoint").agg(
        F.expr(f"sum(if({_IS_DELIVERED}, records, 0)) AS delivered"),
        F.expr(f"sum(if({is_in('result', (SKIPPED, FAILED))}, records, 0)) AS failed"),
        F.expr("max(attempt) AS most_attempts"),
        F.expr("count_if(attempt = 1) AS batches"),
        F.expr("max(records) AS largest_batch"),
    )
    return _fill_missing_endpoints(totals_df, feeds)


def record_outcomes(log_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per receipt for the feed, with the record key, outcome, response code and run number."""
    key_schema = ", ".join(f"{quote_identifier(name)} STRING" for name in feed.key)
    return (
        log_df.where(f"endpoint = {literal(feed.endpoint)}")
        .selectExpr(
            "explode(receipts) AS receipt",
            "result AS outcome",
            "response_code",
            "run_no",
        )
        .withColumn("key", F.from_json("receipt", key_schema))
        .select("key.*", "outcome", "response_code", "run_no")
    )


def acceptance_counts(log_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the number of successful deliveries and the first successful run for each record in the feed."""
    is_accepted = f"outcome = {literal(DELIVERED)}"
    return (
        record_outcomes(log_df, feed)
        .groupBy(*feed.key)
        .agg(
            F.expr(f"count_if({is_accepted}) AS times_accepted"),
            F.expr(f"min(if({is_accepted}, run_no, NULL)) AS run_no"),
        )
    )


def request_rates(log_df: DataFrame, feeds: Iterable[Feed]) -> DataFrame:
    """Summarise delivered records, requests, workers and the peak rolling 60-second request rate per endpoint.

    Each request is assigned to its own minute bucket and the next, so no window partition spans over two minutes.
    """
    window = f"PARTITION BY endpoint, minute ORDER BY time RANGE BETWEEN {_MICROS_PER_MINUTE} PRECEDING AND CURRENT ROW"
    totals_df = (
        log_df.selectExpr(
            "endpoint",
            "worker",
            "result",
            "records",
            "unix_micros(requested_at) AS time",
        )
        .selectExpr(
            "*",
            f"explode(array(time DIV {_MICROS_PER_MINUTE}, time DIV {_MICROS_PER_MINUTE} + 1)) AS minute",
        )
        .selectExpr("*", f"count(*) OVER ({window}) AS in_last_minute")
        .where(f"minute = time DIV {_MICROS_PER_MINUTE}")
        .groupBy("endpoint")
        .agg(
            F.expr(f"sum(if({_IS_DELIVERED}, records, 0)) AS delivered"),
            F.expr("count(*) AS requests"),
            F.expr("count(DISTINCT worker) AS workers"),
            F.expr("max(in_last_minute) AS peak_requests_per_minute"),
            F.expr("round((max(time) - min(time)) / 1e6, 3) AS elapsed_seconds"),
        )
    )
    return _fill_missing_endpoints(totals_df, feeds)


def _fill_missing_endpoints(totals_df: DataFrame, feeds: Iterable[Feed]) -> DataFrame:
    endpoints_df = create_small_df(
        totals_df.sparkSession, [(feed.endpoint,) for feed in feeds], "endpoint STRING"
    )
    return endpoints_df.join(totals_df, "endpoint", "left").fillna(0)
