"""Predefined seller extracts. The ERP has no seller master, so sellers are derived from document partners."""

from pyspark.sql import DataFrame, SparkSession

from dealerlake.extraction import views
from dealerlake.sources.catalog import CUSTOMER, DOC_PARTNERS
from dealerlake.sources.landing import Landing


def extract_seller_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct partner numbers with the seller role."""
    return views.extract_sellers(Landing(spark, folder).typed(DOC_PARTNERS))


def extract_seller_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return sellers enriched with the tax ID, name and phone from their own customer account."""
    landing = Landing(spark, folder)
    accounts = landing.current(CUSTOMER).selectExpr(
        "customer_number AS customer_id",
        "name1",
        "stcd1 AS tax_number",
        "tel_number AS phone",
        "erdat AS created_date",
    )
    return views.extract_seller_details(landing.typed(DOC_PARTNERS), accounts)
