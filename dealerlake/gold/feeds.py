"""Definitions of the ten feeds, which are built from silver and published as gold tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.functions.expressions import alias_expressions
from dealerlake.functions.formatting import non_null_text
from dealerlake.gold import fields, records
from dealerlake.gold.styles import STYLES, FeedStyle
from dealerlake.operators.metering import RowMetrics
from dealerlake.settings import RunSettings
from dealerlake.silver import entities
from dealerlake.silver.entities import Entity, Silver, Transform
from dealerlake.sources.checks import (
    LoadReport,
    build_non_null_string_checks,
    report_load,
)
from dealerlake.sources.lake import Lake
from dealerlake.sources.tables import Table


@dataclass(frozen=True)
class Feed:
    """Definition of a partner feed.

    Attributes:
        name: Table name in the gold layer.
        endpoint: Partner endpoint that receives the feed.
        key: Fields that the partner uses as the unique key.
        entity: Source silver entity.
        fields: Function that returns the field-to-expression mapping for a run.
        records: Optional transform that filters, aggregates or enriches the source rows.
    """

    name: str
    endpoint: str
    key: tuple[str, ...]
    entity: Entity
    fields: Callable[[RunSettings, FeedStyle], dict[str, str]]
    records: Transform | None = None

    @property
    def table_name(self) -> str:
        """The table name used in reports."""
        return f"gold_{self.name}"

    def table(self, lake: Lake) -> Table:
        """Return the feed's gold table."""
        return lake.table("gold", self.name)

    def build(
        self,
        silver: Silver,
        df: DataFrame | None = None,
        extra_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Build the feed from ``df`` (by default the full source entity), passing ``extra_cols`` through."""
        df = silver.read(self.entity) if df is None else df
        if self.records:
            df = self.records(df, silver)
        field_exprs = self.fields(silver.settings, STYLES[silver.settings.feed_style])
        return df.selectExpr(
            *alias_expressions(
                {name: non_null_text(expr) for name, expr in field_exprs.items()}
            ),
            *extra_cols,
        )

    def publish(
        self, silver: Silver, lake: Lake, keep_load_time: bool = False
    ) -> LoadReport:
        """Overwrite the gold table, provided that every field is a non-null string.

        If ``keep_load_time`` is set, reuse the load timestamp from the existing table.
        """
        source_metrics = RowMetrics(silver.read(self.entity))
        feed_df = self.build(silver, source_metrics.rows)
        if keep_load_time and fields.LOAD_TIME_FIELD in feed_df.columns:
            if (
                existing_row := self.table(lake)
                .read()
                .select(fields.LOAD_TIME_FIELD)
                .first()
            ):
                feed_df = feed_df.withColumn(
                    fields.LOAD_TIME_FIELD, F.lit(existing_row[0])
                )
        write_result = self.table(lake).replace(
            feed_df, build_non_null_string_checks(feed_df)
        )
        return report_load(self.table_name, source_metrics.count, write_result.count)


CUSTOMER = Feed("customer", "customer", ("id",), entities.CUSTOMER, fields.customer)
PROPERTY = Feed(
    "property", "property", ("id",), entities.CUSTOMER, fields.customer_property
)
ITEM = Feed(
    "item",
    "item",
    ("identification", "id"),
    entities.MATERIAL,
    fields.item,
    records.brand_items,
)
SELLER = Feed("seller", "seller", ("id",), entities.SELLER, fields.seller)
ORDER = Feed(
    "order", "order", ("id",), entities.SALES_ORDER, fields.order, records.orders
)
ORDER_ITEM = Feed(
    "order_item",
    "orderItem",
    ("id",),
    entities.SALES_ORDER,
    fields.order_item,
    records.with_customer,
)
INVOICE = Feed(
    "invoice", "invoice", ("id",), entities.BILLING, fields.invoice, records.invoices
)
INVOICE_ITEM = Feed(
    "invoice_item",
    "invoiceItem",
    ("id",),
    entities.BILLING,
    fields.invoice_item,
    records.invoice_items,
)
RECEIVABLE = Feed(
    "receivable",
    "accountReceivable",
    ("id",),
    entities.RECEIVABLE,
    fields.receivable,
    records.with_customer,
)
SALES_CENSUS = Feed(
    "sales_census",
    "salesCensus",
    ("billingDocument", "billingItem"),
    entities.BILLING,
    fields.sales_census,
    records.sales_census,
)

MASTER_FEEDS = (CUSTOMER, PROPERTY, ITEM, SELLER)
TRANSACTION_FEEDS = (ORDER, ORDER_ITEM, INVOICE, INVOICE_ITEM, RECEIVABLE, SALES_CENSUS)
ALL_FEEDS = (*MASTER_FEEDS, *TRANSACTION_FEEDS)
CONFIGURED_FEEDS = tuple(feed for feed in ALL_FEEDS if feed is not SELLER)
ENTITY_FEEDS = tuple(feed for feed in ALL_FEEDS if feed is not SALES_CENSUS)
