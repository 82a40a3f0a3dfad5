"""Order item status derived from two streams whose events may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.functions.expressions import is_in
from dealerlake.functions.statuses import order_status
from dealerlake.silver.shapes import ORDER_KEY, filter_invoice_links
from dealerlake.sources.catalog import DOC_FLOW, SALES_ORDER
from dealerlake.sources.tables import Table
from dealerlake.streaming.job import StreamJob


class OrderStatus(StreamJob):
    """Maintains one row per order item with its latest version and billing state.

    Either side may be missing, so an unmatched invoice link is retained in the table until its order arrives.
    """

    name = "order_status"
    sources = (SALES_ORDER, DOC_FLOW)

    def events(self, *streams: DataFrame) -> DataFrame:
        """Union order versions and invoice links into one event stream keyed by order item."""
        orders_df, doc_flow_df = streams
        versions_df = SALES_ORDER.typed(SALES_ORDER.keyed(orders_df)).selectExpr(
            "vbeln AS order_id",
            "posnr AS order_item",
            "seq",
            f"{SALES_ORDER.is_deletion} AS is_deleted",
            "abgru AS rejection_reason",
        )
        invoice_links_df = filter_invoice_links(DOC_FLOW.typed(doc_flow_df)).selectExpr(
            *ORDER_KEY, "true AS is_billed", "created_date AS first_billed"
        )
        return versions_df.unionByName(invoice_links_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame) -> None:
        """Merge the micro-batch into the stored order state."""
        self._table.merge(
            batch_df,
            lambda stored, new: _aggregate_order_state(new.unionByName(stored)),
        )

    def result(self) -> DataFrame:
        """Return the status and first billing date of each order item that has arrived and is not deleted."""
        is_lost_sale = is_in("rejection_reason", self.silver.settings.lost_sale_reasons)
        status = order_status("rejection_reason <> ''", "is_billed", is_lost_sale)
        return (
            self._table.read()
            .where("NOT is_deleted")
            .selectExpr(*ORDER_KEY, f"{status} AS status", "first_billed")
        )

    @property
    def _table(self) -> Table:
        return self.lake.table("streams", "order_status", "order_id")


def _aggregate_order_state(events_df: DataFrame) -> DataFrame:
    return events_df.groupBy(*ORDER_KEY).agg(
        F.expr("max(seq) AS seq"),
        F.expr("max_by(is_deleted, seq) AS is_deleted"),
        F.expr("max_by(rejection_reason, seq) AS rejection_reason"),
        F.expr("bool_or(is_billed) AS is_billed"),
        F.expr("min(first_billed) AS first_billed"),
    )
