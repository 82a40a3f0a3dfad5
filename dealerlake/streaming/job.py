"""Base class for streaming jobs that read landing files in micro-batches and resume from a checkpoint."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dealerlake.settings import RunSettings
from dealerlake.silver.store import SilverStore
from dealerlake.sources.catalog import Source
from dealerlake.sources.lake import Lake
from dealerlake.sources.landing import Landing

MAX_FILES_PER_TRIGGER = 1000


class StreamJob(ABC):
    """Streams ``sources`` from a landing directory and incrementally updates lake tables."""

    name: ClassVar[str]
    sources: ClassVar[tuple[Source, ...]]

    def __init__(self, landing: Landing, lake: Lake, settings: RunSettings) -> None:
        self.landing = landing
        self.lake = lake
        self.silver = SilverStore(landing, lake, settings)

    def events(self, *streams: DataFrame) -> DataFrame:
        """Combine the raw ``sources`` streams into one. By default, expect a single stream and return it unchanged."""
        (stream_df,) = streams
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Merge one micro-batch of events. Must be idempotent, as Spark may replay a batch after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the latest micro-batch."""

    def start(
        self, every: str | None = None, files_per_portion: int = MAX_FILES_PER_TRIGGER
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the last checkpoint.

        If ``every`` is a trigger interval such as ``"4 hours"``, the query keeps polling. Otherwise it stops
        after processing all available data.
        """
        events_df = self.events(
            *(self.landing.stream(source, files_per_portion) for source in self.sources)
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            events_df.writeStream.foreachBatch(lambda batch_df, _: self.apply(batch_df))
            .option("checkpointLocation", self.lake.path("progress", self.name))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, files_per_portion: int = MAX_FILES_PER_TRIGGER) -> None:
        """Process all files that have landed since the last checkpoint, blocking until done."""
        self.start(files_per_portion=files_per_portion).awaitTermination()
