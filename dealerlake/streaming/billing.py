"""Streaming jobs that maintain the silver billing table and the sales census from billing extracts."""

from functools import partial

from pyspark.sql import DataFrame

from dealerlake.gold.feeds import SALES_CENSUS
from dealerlake.operators.versions import upsert
from dealerlake.silver.entities import BILLING, filter_not_deleted
from dealerlake.silver.shapes import VERSION_COLUMNS
from dealerlake.sources.tables import Table
from dealerlake.streaming.job import StreamJob


class BillingUpsert(StreamJob):
    """Maintains the silver billing table, handling updates, deletes and late-arriving rows."""

    name = "billing_upsert"
    sources = (BILLING.source,)

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert the micro-batch by document and item."""
        self.silver.merge(BILLING, batch_df)

    def result(self) -> DataFrame:
        """Return the current billing items, including their ``seq``."""
        return self.silver.read_with_seq(BILLING)


class SalesCensus(StreamJob):
    """Maintains the sales census, enriching incoming items with silver master data."""

    name = "sales_census"
    sources = (BILLING.source,)

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert a census record for each qualifying item in the micro-batch, and a tombstone for the rest.

        Tombstones retain the version's ``seq``, so a late-arriving older version cannot restore the record.
        """
        partitioner = self._table.spread(BILLING.documents_in(batch_df))
        versions_df = self.silver.versions(
            BILLING, batch_df, self.silver.raw_spread(BILLING, partitioner)
        )
        census_df = SALES_CENSUS.build(
            self.silver,
            versions_df.where("NOT _deleted"),
            [*BILLING.key, *VERSION_COLUMNS],
        )
        tombstones_df = versions_df.selectExpr(*BILLING.key, "seq", "true AS _deleted")
        changes_df = census_df.unionByName(tombstones_df, allowMissingColumns=True)
        upsert_latest = partial(
            upsert, key=BILLING.key, then_by=["_deleted"], spread=partitioner
        )
        self._table.merge(changes_df, upsert_latest, partitioner)

    def result(self) -> DataFrame:
        """Return the current census records, excluding tombstones."""
        return filter_not_deleted(self._table.read()).drop(*BILLING.key, "seq")

    @property
    def _table(self) -> Table:
        return self.lake.table("streams", "sales_census", BILLING.document)
