"""Change log activity metrics for each four-hour window."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.functions.parsing import parse_timestamp
from dealerlake.operators.versions import get_first_per_key
from dealerlake.sources.catalog import CHANGE_LOG
from dealerlake.sources.tables import Table
from dealerlake.streaming.job import StreamJob

PERIOD_SECONDS = 4 * 3600

_GROUP_KEY = ("period_start", "object_class")
_FOUR_WEEK_BUCKET = f"string(unix_seconds(period_start) DIV {28 * 24 * 3600})"


class ChangeSignals(StreamJob):
    """Aggregates changes by window and object class. Late changes count toward their event-time window.

    Exact distinct counts require the individual change events, so these are also stored, in four-week partitions.
    """

    name = "change_signals"
    sources = (CHANGE_LOG,)

    def events(self, *streams: DataFrame) -> DataFrame:
        """Return the change events that have a key and a date, each assigned to its window."""
        changes_df = CHANGE_LOG.typed(CHANGE_LOG.keyed(super().events(*streams))).where(
            "udate IS NOT NULL"
        )
        return (
            changes_df.selectExpr(
                "*", f"unix_seconds({parse_timestamp('udate', 'utime')}) AS changed_at"
            )
            .selectExpr(
                "*", f"changed_at - pmod(changed_at, {PERIOD_SECONDS}) AS period"
            )
            .selectExpr(
                "seq",
                "timestamp_seconds(period) AS period_start",
                "objectclas AS object_class",
                "objectid AS object_id",
                "chngind = 'D' AS is_delete",
                f"extracted_at > timestamp_seconds(period + {PERIOD_SECONDS}) AS is_late",
            )
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Merge and deduplicate the micro-batch, then recompute window counts for the rewritten partitions."""
        layout = replace(self.lake.layout, range_digits=0)
        changes_table = Table(
            self.lake.spark,
            self.lake.path("streams", "changes"),
            _FOUR_WEEK_BUCKET,
            layout,
        )
        rewritten_df = changes_table.merge(
            batch_df, lambda stored, new: new.unionByName(stored).distinct()
        ).rows
        counts_df = rewritten_df.groupBy(*_GROUP_KEY).agg(
            F.expr("count(*) AS field_changes"),
            F.expr("count(DISTINCT object_id) AS objects"),
            F.expr("count_if(is_delete) AS deletes"),
            F.expr("count_if(is_late) AS late_changes"),
        )
        # Changes are append-only, so the highest count for a window is the most recent.
        self._summary.merge(
            counts_df,
            lambda stored, new: get_first_per_key(
                new.unionByName(stored), _GROUP_KEY, ["field_changes DESC"]
            ),
        )

    def result(self) -> DataFrame:
        """Return counts of field changes, distinct objects, deletes and late changes by window and object class."""
        return self._summary.read()

    @property
    def _summary(self) -> Table:
        return self.lake.table("streams", "change_signals")
