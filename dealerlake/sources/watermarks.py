"""The watermark table, which tracks the latest date loaded for each source."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dealerlake.session import create_small_df
from dealerlake.sources.journal import CommitLog


class WatermarkStore:
    """One watermark per source. Every change commits the whole table, so watermarks are updated atomically."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._journal = CommitLog(spark, folder)

    def get(self, source: str) -> date | None:
        """Return the source's watermark, or None if no dated row has been loaded."""
        return self._current()[1].get(source)

    def read(self) -> DataFrame:
        """Return all watermarks as a DataFrame."""
        return create_small_df(
            self._spark, self._current()[1].items(), "source STRING, watermark DATE"
        )

    def advance(self, loaded_dates: Mapping[str, date | None]) -> None:
        """Advance watermarks to the loaded dates, never moving them back. Call only after the load succeeds."""
        version, watermarks = self._current()
        updates = {
            source: max(day, watermarks.get(source, day))
            for source, day in loaded_dates.items()
            if day
        }
        self._publish(version + 1, watermarks | updates)

    def reset(self, loaded_dates: Mapping[str, date | None]) -> None:
        """Overwrite the given sources' watermarks after a rebuild. A value of None removes the watermark."""
        version, watermarks = self._current()
        self._publish(version + 1, {**watermarks, **loaded_dates})

    def _current(self) -> tuple[int, dict[str, date]]:
        version, records = self._journal.latest()
        return version, {
            record["source"]: date.fromisoformat(record["watermark"])
            for record in records
        }

    def _publish(self, version: int, watermarks: Mapping[str, date | None]) -> None:
        records = [
            {"source": source, "watermark": day.isoformat()}
            for source, day in watermarks.items()
            if day
        ]
        self._journal.publish(version, records)
