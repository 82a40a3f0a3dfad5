"""Scorecard model for the probability that a receivable line is paid late.

Each feature adds its weight of evidence to the baseline log-odds of late payment. The weights come from
exact counts, so training is deterministic and needs a single aggregation.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.functions.expressions import literal, alias_expressions
from dealerlake.functions.statuses import DEBIT_SIDE
from dealerlake.operators.joins import join_dimension
from dealerlake.session import materialize
from dealerlake.silver.entities import RECEIVABLE

# Features available at posting time: customer, payment terms and the amount's order of magnitude.
FEATURES = {
    "customer": "customer_id",
    "terms": "payment_terms",
    "size": "concat_ws(' ', currency, string(floor(log10(abs(amount) + 1))))",
}

# Smoothing pseudocounts per feature, which shrink rare values toward the overall late payment rate.
PRIOR_COUNTS = {"customer": 2, "terms": 30, "size": 100}

_OVERALL = "overall"
_IS_DATED_DEBIT = f"debit_credit = {literal(DEBIT_SIDE)} AND posting_date IS NOT NULL AND due_date IS NOT NULL"


def train_model(receivables: DataFrame, cutoff: date) -> DataFrame:
    """Train on debits posted and due before ``cutoff`` and return rows of ``trait``, ``value`` and ``weight``.

    A line is labelled late unless it was cleared by its due date.
    """
    stack_args = ", ".join(
        f"{literal(name)}, {expr}"
        for name, expr in (FEATURES | {_OVERALL: "''"}).items()
    )
    counts = materialize(
        receivables.where(
            f"{_IS_DATED_DEBIT} AND greatest(posting_date, due_date) < {literal(cutoff)}"
        )
        .selectExpr(
            "(is_cleared AND clearing_date <= due_date) IS NOT TRUE AS is_late",
            f"stack({len(FEATURES) + 1}, {stack_args}) AS (trait, value)",
        )
        .groupBy("trait", "value")
        .agg(
            F.expr("count_if(is_late) AS late"),
            F.expr("count_if(NOT is_late) AS punctual"),
        )
    )
    late_count, on_time_count = counts.where(F.col("trait") == _OVERALL).select(
        "late", "punctual"
    ).first() or (0, 0)
    late_rate = (late_count + 1) / (late_count + on_time_count + 2)
    base_log_odds = F.log(F.lit(late_rate / (1 - late_rate)))

    prior = F.create_map(
        *(F.lit(entry) for pair in PRIOR_COUNTS.items() for entry in pair)
    )[F.col("trait")]
    feature_log_odds = F.log(
        (F.col("late") + prior * late_rate)
        / (F.col("punctual") + prior * (1 - late_rate))
    )
    weight = F.when(F.col("trait") == _OVERALL, base_log_odds).otherwise(
        feature_log_odds - base_log_odds
    )
    return counts.select("trait", "value", weight.alias("weight"))


def score(receivables: DataFrame, model: DataFrame, since: date) -> DataFrame:
    """Predict the ``risk`` of each debit posted on or after ``since``. Unseen feature values get zero weight."""
    (base_log_odds,) = model.where(F.col("trait") == _OVERALL).select(
        "weight"
    ).first() or (0.0,)
    scored = receivables.where(
        f"{_IS_DATED_DEBIT} AND posting_date >= {literal(since)}"
    ).selectExpr(*RECEIVABLE.key, *alias_expressions(FEATURES))
    log_odds = F.lit(base_log_odds)
    for name in FEATURES:
        weights = model.where(F.col("trait") == name).selectExpr(
            f"value AS {name}", f"weight AS {name}_weight"
        )
        scored = join_dimension(scored, weights, [name])
        log_odds += F.expr(f"coalesce({name}_weight, 0)")
    return scored.select(*RECEIVABLE.key, (1 / (1 + F.exp(-log_odds))).alias("risk"))
