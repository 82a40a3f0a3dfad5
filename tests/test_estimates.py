"""Tests for approximate aggregates against exact results, and for models against held-out data."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from math import isfinite
from statistics import mean

import pytest

from dealerlake.analytics import payment_risk, queries
from dealerlake.analytics.demand_forecast import forecast_parts
from dealerlake.settings import PREVIOUS_CUTOFF, SAMPLE_SETTINGS
from dealerlake.silver.entities import BILLING, MATERIAL, RECEIVABLE, Silver
from tests.support import SQL, records, run_sql, collect_tuples

FORECAST_MONTHS = [date(2025, month, 1) for month in range(1, 7)]


@pytest.fixture(params=["sample", "dirty", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def compute_auc(scores, labels):
    negatives = sorted(score for score, label in zip(scores, labels) if not label)
    positives = [score for score, label in zip(scores, labels) if label]
    return mean(
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    ) / (2 * len(negatives))


def get_line_key(line):
    return tuple(line[name] for name in RECEIVABLE.key)


def compute_demand_and_means(landing_dir):
    _, rows = run_sql(landing_dir, SQL.statement("monthly_parts_demand"))
    demand = {(part, month): quantity for part, month, quantity in rows}
    means = defaultdict(float)
    for (part, month), quantity in demand.items():
        if month.year in (2023, 2024):
            means[part] += quantity / 24
    return demand, means


def test_approx_buyer_counts_are_within_five_percent(spark, folder):
    exact = sorted(run_sql(folder, SQL.statement("exact_brand_buyers"))[1])
    for (*group, estimate), (*exact_group, exact_count) in zip(
        collect_tuples(queries.approx_brand_buyers(spark, folder)), exact, strict=True
    ):
        assert group == exact_group
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_payment_quantiles_are_observed_delays_within_rank_tolerance(spark, folder):
    exact = sorted(run_sql(folder, SQL.statement("sorted_payment_days"))[1])
    for actual, (*group, delays) in zip(
        collect_tuples(queries.approx_payment_days(spark, folder)), exact, strict=True
    ):
        size = len(delays)
        assert actual[:3] == (*group, size)
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual[3:], strict=True):
            acceptable = [
                delay
                for rank, delay in enumerate(delays, 1)
                if abs(rank - quantile * size) <= 0.005 * size + 1
            ]
            assert estimate in acceptable


def test_predicts_probability_for_every_line_posted_since_cutoff(spark, folder):
    lines = records(folder, SQL.statement("payment_outcomes"))
    predictions = collect_tuples(queries.late_payment_risk(spark, folder))
    assert [row[:-1] for row in predictions] == sorted(
        get_line_key(line) for line in lines if line["posting_date"] >= PREVIOUS_CUTOFF
    )
    assert all(0 < row[-1] < 1 for row in predictions)


def test_risk_model_auc_beats_customer_late_rate_baseline(spark, sample):
    lines = records(sample, SQL.statement("payment_outcomes"))
    history = defaultdict(list)
    for line in lines:
        if max(line["posting_date"], line["due_date"]) < PREVIOUS_CUTOFF:
            history[line["customer_id"]].append(line["is_late"])
    global_history = [
        is_late for customer_history in history.values() for is_late in customer_history
    ]
    post_cutoff_lines = [
        line for line in lines if line["posting_date"] >= PREVIOUS_CUTOFF
    ]
    held_out = [
        line
        for line in post_cutoff_lines
        if line["due_date"] < SAMPLE_SETTINGS.run_date
    ]
    labels = [line["is_late"] for line in held_out]
    risk_scores = {
        row[:-1]: row[-1]
        for row in collect_tuples(queries.late_payment_risk(spark, sample))
    }

    baseline_auc = compute_auc(
        [mean(history.get(line["customer_id"], global_history)) for line in held_out],
        labels,
    )
    assert len(held_out) >= 300
    assert (
        compute_auc([risk_scores[get_line_key(line)] for line in held_out], labels)
        > baseline_auc
    )


def test_post_cutoff_payment_outcomes_do_not_leak_into_risk_scores(spark, dirty):
    def train_and_score(df):
        return collect_tuples(
            payment_risk.score(
                df, payment_risk.train_model(df, PREVIOUS_CUTOFF), PREVIOUS_CUTOFF
            )
        )

    receivables_df = Silver.of_sample(spark, dirty).read(RECEIVABLE)
    is_post_cutoff = "greatest(posting_date, due_date) >= '2025-01-01'"
    flipped_df = receivables_df.selectExpr(
        "* EXCEPT (is_cleared, clearing_date)",
        f"is_cleared <> ({is_post_cutoff}) AS is_cleared",
        f"if({is_post_cutoff}, due_date, clearing_date) AS clearing_date",
    )
    assert train_and_score(flipped_df) == train_and_score(receivables_df)


def test_forecasts_six_months_for_every_part_with_demand(spark, folder):
    forecast = collect_tuples(queries.parts_demand_forecast(spark, folder))
    parts = sorted(compute_demand_and_means(folder)[1])
    assert [row[:2] for row in forecast] == [
        (part, month) for part in parts for month in FORECAST_MONTHS
    ]
    assert all(isfinite(quantity) and quantity >= 0 for *_, quantity in forecast)


def test_forecast_beats_mean_baseline_on_held_out_months(spark, data_dir):
    landing_dir = str(data_dir / "sf0.1")
    demand, means = compute_demand_and_means(landing_dir)
    forecast = collect_tuples(queries.parts_demand_forecast(spark, landing_dir))

    def compute_weighted_sse(rows):
        return sum(
            (value - demand.get((part, month), 0)) ** 2 / (1 + means[part])
            for part, month, value in rows
        )

    assert compute_weighted_sse(forecast) < compute_weighted_sse(
        (part, month, means[part]) for part, month, _ in forecast
    )


def test_post_cutoff_demand_does_not_leak_into_forecast(spark, sample):
    silver = Silver.of_sample(spark, sample)
    billing_df = silver.read(BILLING)
    full_data_forecast, pre_cutoff_forecast = (
        collect_tuples(
            forecast_parts(df, silver.read(MATERIAL), "ACME", PREVIOUS_CUTOFF)
        )
        for df in (billing_df, billing_df.where("billing_date < '2025-01-01'"))
    )
    assert full_data_forecast == pre_cutoff_forecast
