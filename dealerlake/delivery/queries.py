"""Predefined delivery jobs that run without a connection to the partner."""

from pyspark.sql import DataFrame, SparkSession
from dealerlake.gold.feeds import INVOICE_ITEM
from dealerlake.gold.queries import gold_invoice_item
from dealerlake.sources.lake import Lake

# Invoice item fields to output for each deserialised record.
_OUTPUT_FIELDS = (
    "number",
    "id",
    "itemDescription",
    "itemTotalValue",
    "parentInvoiceId",
)
