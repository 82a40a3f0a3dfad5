"""Accounts receivable aging and payment delay statistics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.functions.expressions import literal, decimal_sum
from dealerlake.functions.statuses import DEBIT_SIDE, signed_ledger_amount
from dealerlake.operators.joins import join_dimension

# Maps each aging bucket's column name to its predicate on days overdue.
AGE_BUCKETS = {
    "not_due": "age IS NULL OR age <= 0",
    "days_1_30": "age BETWEEN 1 AND 30",
    "days_31_60": "age BETWEEN 31 AND 60",
    "days_61_90": "age BETWEEN 61 AND 90",
    "days_over_90": "age > 90",
}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def receivable_aging(
    receivables: DataFrame, customers: DataFrame, run_date: date
) -> DataFrame:
    """Return open balances per company, customer and currency, split into aging buckets."""
    group_cols = ["company_code", "customer_id", "currency"]
    open_lines = receivables.where("NOT is_cleared").selectExpr(
        *group_cols,
        f"{signed_ledger_amount('amount', 'debit_credit')} AS value",
        f"datediff({literal(run_date)}, due_date) AS age",
    )
    balances = open_lines.groupBy(*group_cols).agg(
        F.count("*").alias("open_lines"),
        *(
            F.expr(decimal_sum(f"if({predicate}, value, 0)")).alias(name)
            for name, predicate in AGE_BUCKETS.items()
        ),
        F.expr(decimal_sum("value")).alias("balance"),
    )
    customer_names = customers.selectExpr("customer_id", "name AS customer_name")
    return join_dimension(balances, customer_names, ["customer_id"]).select(
        *group_cols, "customer_name", "open_lines", *AGE_BUCKETS, "balance"
    )


def payment_delays(receivables: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 payment delay in days, per company and payment terms."""
    cleared_debits = receivables.where(
        f"debit_credit = {literal(DEBIT_SIDE)} AND is_cleared"
    ).selectExpr(
        "company_code", "payment_terms", "datediff(clearing_date, due_date) AS delay"
    )
    return (
        cleared_debits.where("delay IS NOT NULL")
        .groupBy("company_code", "payment_terms")
        .agg(
            F.count("*").alias("line_count"),
            F.percentile_approx("delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "days"
            ),
        )
        .selectExpr(
            "* EXCEPT (days)", "days[0] AS p50", "days[1] AS p90", "days[2] AS p99"
        )
    )
