"""Monthly demand forecasting for spare parts.

Sales of most parts are too sparse to estimate per-part seasonality, but aggregate demand follows the farming year.
Each forecast is therefore the part's mean demand multiplied by a seasonal index pooled over all parts.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.functions.expressions import literal
from dealerlake.operators.brands import filter_by_brand
from dealerlake.session import materialize
from dealerlake.silver.shapes import IS_ACTIVE_INVOICE, deduplicate_materials

PARTS_CATEGORY = "PARTS"

# Additive smoothing pseudocount per calendar month, which keeps the index near 1 when history is sparse.
SEASON_PRIOR = 50


def forecast_parts(
    billing: DataFrame,
    materials: DataFrame,
    brand: str,
    start: date,
    horizon_months: int = 6,
    history_years: int = 2,
) -> DataFrame:
    """Return ``forecast_qty`` for ``horizon_months`` months, beginning with the month of ``start``.

    Uses only the ``history_years`` years before that month and covers the brand's spare parts invoiced in that period.
    """
    first_month = literal(start.replace(day=1))
    history_months = 12 * history_years
    parts = filter_by_brand(
        deduplicate_materials(materials, ["brand", "item_category"]), brand
    ).where(f"item_category = {literal(PARTS_CATEGORY)}")
    history = materialize(
        billing.where(f"{IS_ACTIVE_INVOICE} AND billed_qty > 0")
        .where(
            f"billing_date >= add_months({first_month}, -{history_months}) AND billing_date < {first_month}"
        )
        .groupBy("material_id")
        .agg(
            F.expr(f"double(sum(billed_qty)) / {history_months} AS mean_demand"),
            F.expr("collect_set(trunc(billing_date, 'month')) AS selling_months"),
        )
        .join(parts, "material_id", "left_semi")
    )
    seasonal_index = _compute_seasonal_index(history)
    factors = [
        seasonal_index[(start.month - 1 + offset) % 12]
        for offset in range(horizon_months)
    ]
    horizon = F.posexplode(F.lit(factors)).alias("ahead", "factor")
    return history.select("material_id", "mean_demand", horizon).selectExpr(
        "material_id",
        f"add_months({first_month}, ahead) AS forecast_month",
        "mean_demand * factor AS forecast_qty",
    )


def _compute_seasonal_index(history: DataFrame) -> list[float]:
    """Return January to December factors, counting parts rather than quantities so bulk orders cannot skew them."""
    months = history.selectExpr("explode(selling_months) AS month")
    part_counts = dict(months.groupBy(F.month("month")).count().collect())
    smoothed_counts = [
        part_counts.get(month, 0) + SEASON_PRIOR for month in range(1, 13)
    ]
    return [12 * count / sum(smoothed_counts) for count in smoothed_counts]
