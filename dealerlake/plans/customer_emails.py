"""Enrich the customer feed with email addresses from the ERP's separate email table."""

from pyspark.sql import DataFrame

from dealerlake.extraction.landed_views import LandedViews
from dealerlake.extraction.views import extract_customers
from dealerlake.functions.parsing import parse_identifier
from dealerlake.gold import feeds
from dealerlake.plans.runs import Run
from dealerlake.silver import entities
from dealerlake.sources import catalog
from dealerlake.sources.lake import Lake


def publish_customer_emails(
    customer_master: DataFrame,
    emails: DataFrame | None,
    landing: LandedViews,
    lake: Lake,
) -> DataFrame:
    """Land the customer extract with emails and rebuild the bronze, silver and gold customer tables from it.

    Returns each customer's ``address_number``, the matching ``email`` and the ``feed_email`` published to the
    partner. If ``emails`` is None, all email addresses are blank.
    """
    extract = landing.land(
        catalog.CUSTOMER, extract_customers(customer_master, mailboxes=emails)
    )
    run = Run(landing, lake, landing.settings)
    run.bronze.load_snapshot(catalog.CUSTOMER)
    run.silver.rebuild(entities.CUSTOMER)
    run.publish([feeds.CUSTOMER])
    source_emails = extract.selectExpr(
        f"{parse_identifier('customer_id')} AS customer_id", "address_number", "email"
    )
    feed_emails = run.read(feeds.CUSTOMER).selectExpr(
        "id AS customer_id", "email AS feed_email"
    )
    return source_emails.join(feed_emails, "customer_id", "left").fillna("")
