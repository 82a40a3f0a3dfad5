"""Silver persistence: full refreshes for master data and incremental merges for transactions."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.operators.metering import RowMetrics
from dealerlake.operators.spreading import RangePartitioner
from dealerlake.operators.versions import replace_objects, upsert
from dealerlake.session import materialize
from dealerlake.settings import RunSettings
from dealerlake.silver.entities import Entity, Silver, filter_not_deleted
from dealerlake.sources.catalog import Source
from dealerlake.sources.checks import (
    Checks,
    LoadReport,
    WriteResult,
    build_key_checks,
    report_load,
)
from dealerlake.sources.documents import read_candidate_files, filter_by_object_ids
from dealerlake.sources.lake import Lake
from dealerlake.sources.landing import RawTables
from dealerlake.sources.tables import Table


class SilverStore(Silver):
    """Silver entities persisted as lake tables. Keys are validated before any table is published.

    Tables retain each row's ``seq`` and tombstones for deleted records, so merges are idempotent and
    increments may arrive out of order. ``read`` hides both ``seq`` and the tombstones.
    """

    def __init__(self, raw: RawTables, lake: Lake, settings: RunSettings) -> None:
        super().__init__(raw, settings)
        self.lake = lake

    def table(self, entity: Entity) -> Table:
        """Return the entity's lake table."""
        return self.lake.table("silver", entity.source.name, entity.document)

    def read(self, entity: Entity) -> DataFrame:
        """Read the entity's stored rows, falling back to a lazy plan over the raw tables if it has no table yet."""
        return (
            self.read_with_seq(entity).drop("seq")
            if self.table(entity).exists()
            else super().read(entity)
        )

    def read_own(self, entity: Entity) -> DataFrame:
        """Read the entity without lookups, preferring its stored table since that needs none either."""
        return (
            self.read(entity)
            if self.table(entity).exists()
            else super().read_own(entity)
        )

    def read_with_seq(self, entity: Entity) -> DataFrame:
        """Read the entity's stored rows, including the source sequence number ``seq``."""
        return filter_not_deleted(self.table(entity).read())

    def rebuild(self, entity: Entity) -> LoadReport:
        """Fully refresh the table from all raw rows."""
        return self._replace(entity, self.raw.read(entity.source))

    def merge(self, entity: Entity, raw_increment_df: DataFrame) -> LoadReport:
        """Upsert a raw increment into the table and refresh the status of all stored rows."""
        table = self.table(entity)
        if not table.exists():
            return self._replace(entity, raw_increment_df)
        raw_metrics = RowMetrics(raw_increment_df)
        increment = self.shaped(entity, raw_metrics.rows)
        if not entity.restate:
            spread = table.spread(entity.documents_in(raw_increment_df))
            upsert_increment = partial(
                upsert, increment=increment, key=entity.key, spread=spread
            )
            return _report_entity_load(
                entity,
                raw_metrics,
                table.rewrite(
                    spread,
                    upsert_increment,
                    _build_entity_checks(entity, shuffled_by_key=False),
                ),
            )
        status_updates_df = self._new_statuses(entity, increment)

        def upsert_with_statuses(stored_df: DataFrame) -> DataFrame:
            merged_df = upsert(stored_df, increment, entity.key)
            status_exprs = {
                name: F.expr(f"if(_new.seq <=> seq, _new.{name}, {name})")
                for name in entity.status_columns
            }
            return (
                merged_df.join(status_updates_df, list(entity.key), "left")
                .withColumns(status_exprs)
                .drop("_new")
            )

        return _report_entity_load(
            entity,
            raw_metrics,
            table.rewrite(
                status_updates_df,
                upsert_with_statuses,
                _build_entity_checks(entity, shuffled_by_key=True),
            ),
        )

    def reload_objects(self, entity: Entity, object_ids_df: DataFrame) -> LoadReport:
        """Reload the given objects and replace all their stored rows, removing any that are no longer in the source.

        An object, such as a whole document, is identified by the first key column. ``object_ids_df`` has one column.
        """
        source = entity.source
        changed_ids_df = object_ids_df.toDF(entity.key[0])
        raw_df = (
            read_candidate_files(self.raw, self.lake, source, object_ids_df)
            if source.document
            else self.raw.read(source)
        )
        raw_metrics = RowMetrics(raw_df)
        reloaded_df = self.versions(
            entity, filter_by_object_ids(raw_metrics.rows, source, object_ids_df)
        )
        write_result = self.table(entity).rewrite(
            changed_ids_df,
            lambda stored_df: replace_objects(stored_df, changed_ids_df, reloaded_df),
            _build_entity_checks(entity, shuffled_by_key=False),
        )
        return _report_entity_load(entity, raw_metrics, write_result)

    def recompute(self, entity: Entity, column: str, value_expr: str) -> LoadReport:
        """Set a column to an expression over the stored row, rewriting only the partitions in which it changes."""
        table = self.table(entity)
        scan_metrics = RowMetrics(
            table.read().selectExpr(
                entity.document, f"NOT ({column} <=> {value_expr}) AS is_outdated"
            )
        )
        outdated_df = scan_metrics.rows.where("is_outdated")
        write_result = table.rewrite(
            outdated_df,
            lambda df: df.withColumn(column, F.expr(value_expr)),
            row_by_row=True,
        )
        return _report_entity_load(entity, scan_metrics, write_result)

    def raw_spread(self, entity: Entity, spread: RangePartitioner) -> RangePartitioner:
        """Adapt a range partitioner to the entity's raw rows, where the document number column has another name."""
        return replace(
            spread, range_of=self.lake.layout.document_range(entity.source.document)
        )

    def _replace(self, entity: Entity, raw_df: DataFrame) -> LoadReport:
        table = self.table(entity)
        raw_metrics = RowMetrics(raw_df)
        has_no_joins = entity.own_columns is None
        is_deduplicated = self.raw.holds_one_version(entity.source)
        spread = None
        if entity.document and not is_deduplicated:
            spread = self.raw_spread(
                entity, table.spread(entity.documents_in(raw_df), replacing=True)
            )
        is_range_partitioned = is_deduplicated or spread is not None
        checks = _build_entity_checks(
            entity, shuffled_by_key=has_no_joins and not is_range_partitioned
        )
        versions_df = self.versions(entity, raw_metrics.rows, spread)
        return _report_entity_load(
            entity,
            raw_metrics,
            table.replace(
                versions_df, checks, clustered=has_no_joins and is_range_partitioned
            ),
        )

    def _new_statuses(self, entity: Entity, increment: DataFrame) -> DataFrame:
        """Return each key whose status is missing or stale, with its ``seq`` and status columns in a ``_new`` struct.

        This reads only a few columns and is materialized, so a merge reads the status's other inputs only once.
        """
        versions_df = (
            self.table(entity)
            .read()
            .unionByName(increment)
            .selectExpr("*", "status AS _known_status")
        )
        changed_df = entity.restate(versions_df, self).where(
            "NOT status <=> _known_status"
        )
        latest_status = F.max(F.struct("seq", *entity.status_columns)).alias("_new")
        return materialize(changed_df.groupBy(*entity.key).agg(latest_status))


def _build_entity_checks(entity: Entity, shuffled_by_key: bool) -> Checks:
    return build_key_checks(entity.key, entity.may_be_blank, shuffled_by_key)


def _report_entity_load(
    entity: Entity, input_metrics: RowMetrics, write_result: WriteResult
) -> LoadReport:
    return report_load(entity.table_name, input_metrics.count, write_result.count)
