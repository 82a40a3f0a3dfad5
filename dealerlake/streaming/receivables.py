"""Running totals of open, overdue and cleared receivables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.functions.expressions import decimal_sum
from dealerlake.functions.statuses import signed_ledger_amount
from dealerlake.operators.versions import replace_objects, upsert
from dealerlake.silver.entities import RECEIVABLE
from dealerlake.silver.shapes import VERSION_COLUMNS, with_receivable_status
from dealerlake.sources.tables import Table
from dealerlake.streaming.job import StreamJob


class ReceivableStatus(StreamJob):
    """Maintains the latest version of each ledger line, and totals per document number range.

    Each micro-batch recomputes the totals of the ranges it rewrote instead of incrementing them, so
    replays are idempotent. Totals are stored by due date so that lines become overdue as the run date
    advances, even if they receive no updates.
    """

    name = "receivable_status"
    sources = (RECEIVABLE.source,)

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert the micro-batch's ledger lines, then overwrite the totals of the affected ranges."""
        versions_df = self.silver.versions(RECEIVABLE, batch_df).selectExpr(
            *RECEIVABLE.key,
            "currency",
            "is_cleared",
            "if(is_cleared, NULL, due_date) AS due_date",
            f"{signed_ledger_amount('amount', 'debit_credit')} AS value",
            *VERSION_COLUMNS,
        )
        lines = self.lake.table("streams", "receivable_lines", RECEIVABLE.document)
        rewritten_df = lines.merge(
            versions_df,
            partial(upsert, key=RECEIVABLE.key),
            RECEIVABLE.documents_in(batch_df),
        ).rows
        document_range = F.expr(
            self.lake.layout.document_range(RECEIVABLE.document)
        ).alias("document_range")
        totals_df = rewritten_df.groupBy(
            document_range, "company_code", "currency", "is_cleared", "due_date"
        ).agg(
            F.expr("count_if(NOT _deleted) AS line_count"),
            F.expr(f"{decimal_sum('if(_deleted, 0, value)')} AS amount"),
        )
        affected_ranges_df = rewritten_df.select(document_range).distinct()
        self._totals.merge(
            totals_df,
            lambda stored, new: replace_objects(stored, affected_ranges_df, new),
        )

    def result(self) -> DataFrame:
        """Return the line count and signed amount by company, currency and status as of the run date."""
        return (
            with_receivable_status(
                self._totals.read().where("line_count > 0"), self.silver.settings
            )
            .groupBy("company_code", "currency", "status")
            .agg(
                F.expr("sum(line_count) AS line_count"),
                F.expr(f"{decimal_sum('amount')} AS amount"),
            )
        )

    @property
    def _totals(self) -> Table:
        return self.lake.table("streams", "receivable_totals")
