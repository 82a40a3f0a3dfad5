"""Snapshot and watermark-based incremental loads from the landing folder into bronze."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from dealerlake.functions.expressions import literal
from dealerlake.operators.cleaning import add_audit_columns
from dealerlake.operators.metering import RowMetrics
from dealerlake.operators.versions import get_latest_per_key, upsert
from dealerlake.settings import RunSettings
from dealerlake.sources import catalog
from dealerlake.sources.catalog import Source
from dealerlake.sources.checks import (
    LoadReport,
    WriteResult,
    report_load,
    verify_row_count,
)
from dealerlake.sources.documents import read_candidate_files, filter_by_object_ids
from dealerlake.sources.lake import Lake
from dealerlake.sources.landing import RawTables
from dealerlake.sources.tables import Table


@dataclass(frozen=True)
class IncrementalLoadResult:
    """The result of an incremental merge or rebuild.

    Attributes:
        source: The source that was loaded.
        report: Row counts for the load.
        taken: Landing rows selected by the load, before deduplication by key.
        rows: Stored rows that the next layer must process.
        watermark: The watermark to commit once those rows have been processed.
        files: Maps each landing file to the ISO date from which its rows have been loaded; ``''`` if fully loaded.
    """

    source: Source
    report: LoadReport
    taken: DataFrame
    rows: DataFrame
    watermark: date | None
    files: Mapping[str, str]


def watermark_predicate(source: Source, watermark: date | None) -> str:
    """Return a SQL predicate matching raw rows dated on or after the watermark, or all rows if there is none.

    The bound is inclusive because more rows for the watermark date may have arrived since the last load.
    """
    return (
        f"({source.value(source.watermark_column)} >= {literal(watermark)}) IS TRUE"
        if watermark
        else "true"
    )


@dataclass(frozen=True)
class Bronze(RawTables):
    """Loads and reads a lake's bronze tables. Config comes from ``config`` if given, else from the landing folder."""

    landing: RawTables
    lake: Lake
    settings: RunSettings
    config: RawTables | None = None

    def table(self, source: Source) -> Table:
        """Return the source's bronze table."""
        return self.lake.table(
            "bronze", source.name, source.document and source.value(source.document)
        )

    def read(self, source: Source) -> DataFrame:
        """Read the source's bronze table. The document flow has none and is read from the landing folder."""
        return (
            self.landing.read(source)
            if source is catalog.DOC_FLOW
            else self.table(source).read()
        )

    def holds_one_version(self, source: Source) -> bool:
        """Return whether the table is deduplicated. Incremental tables are upserted by key; snapshots keep all rows."""
        return source in catalog.INCREMENTAL_SOURCES

    def load_snapshot(self, source: Source) -> LoadReport:
        """Overwrite a master or config table with its full extract. Materials are filtered to the run's language."""
        is_config = source in (
            *catalog.CONFIG_SOURCES,
            *catalog.OPTIONAL_CONFIG_SOURCES,
        )
        reader = self.config if self.config and is_config else self.landing
        metrics = RowMetrics(reader.read(source))
        df = metrics.rows
        if source is catalog.MATERIAL:
            df = df.where(
                f"{source.value('spras')} = {literal(self.settings.language)}"
            )
        write_result = self.table(source).replace(self._audited(source, df))
        return report_load(
            source.table_name, metrics.count, verify_row_count(write_result)
        )

    def load_increment(self, source: Source) -> LoadReport:
        """Upsert rows dated on or after the source's watermark, then advance the watermark."""
        result = self.merge_increment(source)
        self.commit([result])
        return result.report

    def merge_increment(
        self, source: Source, reload_ids: DataFrame | None = None
    ) -> IncrementalLoadResult:
        """Upsert rows dated on or after the watermark. The caller must ``commit`` the result.

        Deletes are kept as tombstones. The merge is idempotent until committed. ``reload_ids`` is a single column
        of document numbers whose older and undated rows are also loaded; those rows cannot advance the watermark.

        ERP dates are strings in two formats, which prevents predicate pushdown. A file is skipped only if a
        committed load has already ingested every row this load would select from it. Extraction time is ignored.
        """
        watermark = (
            None
            if self.settings.take_late_rows
            else self.lake.watermarks.get(source.landed_as)
        )
        start_date = watermark.isoformat() if watermark else ""
        predicate = watermark_predicate(source, watermark)
        file_checkpoints = self.lake.file_notes("bronze", source.name).read()
        loaded_files = {
            file: since
            for file, since in file_checkpoints.items()
            if since <= start_date
        }
        # List files before creating the scan, so a file that arrives in between is read twice rather than missed.
        files = {
            file: loaded_files.get(file, start_date)
            for file in self.landing.files(source)
        }
        incoming_df = (
            self.landing.read_files(source, skipping=loaded_files)
            .drop("_file")
            .where(predicate)
        )
        should_reload = watermark is not None and reload_ids is not None
        if should_reload:
            skipped_df = read_candidate_files(
                self.landing, self.lake, source, reload_ids
            ).where(f"NOT ({predicate})")
            incoming_df = incoming_df.unionByName(
                filter_by_object_ids(skipped_df, source, reload_ids)
            )

        table = self.table(source)
        layout = table.spread(source.keyed(incoming_df))
        merge = partial(
            table.merge,
            combine=partial(upsert, key=source.key_values, spread=layout),
            documents=layout,
        )
        result = self._load_keyed(source, incoming_df, merge, files)
        batch_df = result.rows.where(f"_loaded_at = {literal(self.settings.loaded_at)}")
        df = batch_df.where(predicate)
        if should_reload:
            df = df.unionByName(
                filter_by_object_ids(
                    batch_df.where(f"NOT ({predicate})"), source, reload_ids
                )
            )
        return replace(result, rows=df)

    def rebuild(self, source: Source) -> IncrementalLoadResult:
        """Overwrite the table with the latest landing row for each key, ignoring the watermark."""
        files = dict.fromkeys(self.landing.files(source), "")
        table = self.table(source)
        raw_df = self.landing.read(source)
        layout = table.spread(source.keyed(raw_df), replacing=True)

        def write_latest(df: DataFrame) -> WriteResult:
            return table.replace(
                get_latest_per_key(df, source.key_values, layout), clustered=True
            )

        return self._load_keyed(source, raw_df, write_latest, files)

    def commit(
        self, results: Sequence[IncrementalLoadResult], reset: bool = False
    ) -> None:
        """Update the watermarks together and record the loaded files. Watermarks only advance unless ``reset``."""
        update_watermarks = (
            self.lake.watermarks.reset if reset else self.lake.watermarks.advance
        )
        update_watermarks(
            {result.source.landed_as: result.watermark for result in results}
        )
        for result in results:
            self.lake.file_notes("bronze", result.source.name).replace(result.files)

    def _load_keyed(
        self,
        source: Source,
        raw_df: DataFrame,
        write: Callable[[DataFrame], WriteResult],
        files: Mapping[str, str],
    ) -> IncrementalLoadResult:
        keyed_df = source.keyed(raw_df)
        metrics = RowMetrics(
            keyed_df, latest=f"string(max({source.value(source.watermark_column)}))"
        )
        write_result = write(self._audited(source, metrics.rows.drop("extracted_at")))
        report = report_load(source.table_name, metrics.count, write_result.count)
        new_watermark = metrics["latest"] and date.fromisoformat(metrics["latest"])
        return IncrementalLoadResult(
            source, report, keyed_df, write_result.rows, new_watermark, files
        )

    def _audited(self, source: Source, df: DataFrame) -> DataFrame:
        return add_audit_columns(df, source.landed_as, self.settings.loaded_at)
