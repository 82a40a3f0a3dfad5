"""Predefined business reports and models that run on a landing folder."""

from pyspark.sql import DataFrame, SparkSession

from dealerlake.analytics import customers, orders, payment_risk, receivables, sales
from dealerlake.analytics.brands import rule_change_impact
from dealerlake.analytics.demand_forecast import forecast_parts
from dealerlake.operators.brands import filter_by_brand
from dealerlake.settings import PREVIOUS_CUTOFF
from dealerlake.silver.entities import (
    BILLING,
    CUSTOMER,
    EQUIPMENT,
    MATERIAL,
    RECEIVABLE,
    SALES_ORDER,
    SELLER,
    Silver,
)
from dealerlake.silver.shapes import filter_by_language
from dealerlake.sources import catalog
from dealerlake.sources.lake import Lake
from dealerlake.sources.landing import Landing


def monthly_brand_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue, credits and distinct customer counts per brand, category and currency."""
    silver = Silver.of_sample(spark, folder)
    return sales.monthly_brand_revenue(silver.read(BILLING), silver.read(MATERIAL))


def seller_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank sellers by yearly net revenue in each currency."""
    silver = Silver.of_sample(spark, folder)
    return sales.seller_ranking(silver.read(BILLING), silver.read(SELLER))


def approx_brand_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct buyer counts for each brand per month, per year and overall."""
    silver = Silver.of_sample(spark, folder)
    return sales.brand_buyers(silver.read(BILLING), silver.read(MATERIAL))


def installed_base(spark: SparkSession, folder: str) -> DataFrame:
    """Return each machine's latest buyer, latest sale date and sale count."""
    silver = Silver.of_sample(spark, folder)
    return sales.installed_base(silver.read_own(EQUIPMENT), silver.read(BILLING))


def brand_onboarding_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare material and billing classification under the configured brand's rules and under all brands' rules."""
    silver = Silver.of_sample(spark, folder)
    rules = silver.raw.typed(catalog.BRAND_RULES)
    materials = filter_by_language(
        silver.raw.current(catalog.MATERIAL), silver.settings
    )
    return rule_change_impact(
        materials,
        filter_by_brand(rules, silver.settings.brand),
        rules,
        silver.read(BILLING),
    )


def order_fulfilment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order item's billed and open quantity, using the order references in billing."""
    silver = Silver.of_sample(spark, folder)
    return orders.order_fulfilment(silver.read_own(SALES_ORDER), silver.read(BILLING))


def order_to_cash(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days from each order to its first invoice and to full payment."""
    silver = Silver.of_sample(spark, folder)
    return orders.order_to_cash(
        silver.read_own(SALES_ORDER), silver.read(BILLING), silver.read(RECEIVABLE)
    )


def document_flow_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each document flow item to its originating quotation, order or sale."""
    return orders.document_origins(Landing(spark, folder).typed(catalog.DOC_FLOW))


def receivable_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's open receivables by aging bucket as of the run date."""
    silver = Silver.of_sample(spark, folder)
    return receivables.receivable_aging(
        silver.read(RECEIVABLE), silver.read(CUSTOMER), silver.settings.run_date
    )


def approx_payment_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate payment delay percentiles per company and payment terms."""
    return receivables.payment_delays(Silver.of_sample(spark, folder).read(RECEIVABLE))


def customer_field_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validity period of each logged customer field value."""
    return customers.field_history(Landing(spark, folder).current(catalog.CHANGE_LOG))


def duplicate_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer accounts that belong to the same business."""
    return customers.duplicate_groups(Silver.of_sample(spark, folder).read(CUSTOMER))


def late_payment_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the late payment model on data before the previous cutoff, then score lines posted since."""
    receivable_lines = Silver.of_sample(spark, folder).read(RECEIVABLE)
    model_table = Lake.scratch(spark).table("models", "late_payment_risk")
    model_table.replace(payment_risk.train_model(receivable_lines, PREVIOUS_CUTOFF))
    return payment_risk.score(receivable_lines, model_table.read(), PREVIOUS_CUTOFF)


def parts_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast demand for each of the brand's spare parts for six months from the previous cutoff."""
    silver = Silver.of_sample(spark, folder)
    return forecast_parts(
        silver.read(BILLING),
        silver.read(MATERIAL),
        silver.settings.brand,
        PREVIOUS_CUTOFF,
    )
