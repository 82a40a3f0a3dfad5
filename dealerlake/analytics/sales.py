"""Revenue, seller, buyer and installed base reports. Currencies are never converted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.functions import statuses
from dealerlake.functions.expressions import literal, decimal_sum
from dealerlake.functions.sort_keys import id_sort_key
from dealerlake.operators.joins import join_dimension
from dealerlake.operators.ranking import rank_descending
from dealerlake.silver.shapes import IS_ACTIVE_INVOICE, deduplicate_materials

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error under 1%.
SKETCH_BITS = 14

_IS_CREDIT = f"invoice_type = {literal(statuses.CREDIT)}"

# Credits can have either sign in the source but always reduce revenue.
_NET_REVENUE = f"if({_IS_CREDIT}, -abs(net_value_item), net_value_item)"


def revenue_items(billing: DataFrame) -> DataFrame:
    """Return items with a billing date, excluding cancelled documents and their reversals."""
    return billing.where(
        f"invoice_status <> {literal(statuses.INVOICE_CANCELLED)} AND billing_date IS NOT NULL"
    )


def monthly_brand_revenue(billing: DataFrame, materials: DataFrame) -> DataFrame:
    """Aggregate item and customer counts, gross, credits and net by month, brand, category and currency.

    Unknown materials have a blank brand and category.
    """
    material_brands = deduplicate_materials(materials, ["brand", "item_category"])
    items = join_dimension(
        revenue_items(billing).drop("item_category"), material_brands, ["material_id"]
    )
    return (
        items.fillna("", ["brand", "item_category"])
        .groupBy(
            F.trunc("billing_date", "month").alias("billing_month"),
            "brand",
            "item_category",
            "currency",
        )
        .agg(
            F.expr("count(*) AS item_count"),
            F.expr("count(DISTINCT nullif(customer_id, '')) AS customers"),
            F.expr(decimal_sum(f"if({_IS_CREDIT}, 0, net_value_item)")).alias("gross"),
            F.expr(decimal_sum(f"if({_IS_CREDIT}, abs(net_value_item), 0)")).alias(
                "credits"
            ),
            F.expr(decimal_sum(_NET_REVENUE)).alias("net"),
        )
    )


def seller_ranking(billing: DataFrame, sellers: DataFrame) -> DataFrame:
    """Rank sellers by net revenue within each year and currency. Ties share a rank."""
    yearly_revenue = (
        revenue_items(billing)
        .where("seller_id <> ''")
        .groupBy(F.year("billing_date").alias("billing_year"), "currency", "seller_id")
        .agg(
            F.expr("count(DISTINCT billing_id) AS documents"),
            F.expr(f"{decimal_sum(_NET_REVENUE)} AS net"),
        )
    )
    ranked = rank_descending(
        yearly_revenue, ["billing_year", "currency"], "net", "seller_id", "seller_rank"
    )
    return join_dimension(
        ranked, sellers.selectExpr("seller_id", "name AS seller_name"), ["seller_id"]
    ).select(
        "billing_year",
        "currency",
        "seller_id",
        "seller_name",
        "documents",
        "net",
        "seller_rank",
    )


def brand_buyers(billing: DataFrame, materials: DataFrame) -> DataFrame:
    """Count invoiced items and approximate distinct buyers per brand for each month, each year and ``ALL``.

    HyperLogLog sketches are built once at monthly grain, then merged for the yearly and overall estimates.
    """
    sales = billing.where(
        f"{IS_ACTIVE_INVOICE} AND customer_id <> '' AND billing_date IS NOT NULL"
    )
    monthly_sketches = (
        join_dimension(
            sales, deduplicate_materials(materials, ["brand"]), ["material_id"], "inner"
        )
        .groupBy("brand", F.expr("left(string(billing_date), 7) AS month"))
        .agg(
            F.count("*").alias("items"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        monthly_sketches.selectExpr(
            "*", "explode(array(month, left(month, 4), 'ALL')) AS period"
        )
        .groupBy("brand", "period")
        .agg(
            F.expr("sum(items) AS item_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS buyers"),
        )
    )


def installed_base(equipment: DataFrame, billing: DataFrame) -> DataFrame:
    """Return each machine's sale count, latest buyer and latest sale date.

    The join key is batch, plant and material, so machines that share all three match the same sales.
    """
    join_keys = ["batch", "plant", "material_id"]
    sort_key = f"struct(billing_date, {id_sort_key('billing_id')}, {id_sort_key('billing_item')})"
    sales = (
        billing.where(
            " AND ".join([IS_ACTIVE_INVOICE, *(f"{key} <> ''" for key in join_keys)])
        )
        .groupBy(*join_keys)
        .agg(
            F.expr("count(*) AS sales"),
            F.expr(
                f"max_by(struct(customer_id, billing_id, billing_date), {sort_key}) AS latest"
            ),
        )
    )
    return join_dimension(equipment, sales, join_keys).selectExpr(
        "equipment_id",
        "serial_number",
        "coalesce(sales, 0) AS times_sold",
        "latest.customer_id AS owner_id",
        "latest.billing_id",
        "latest.billing_date AS sold_date",
    )
