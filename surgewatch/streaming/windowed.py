"""Windowed streams whose results do not depend on micro-batch boundaries.

Spark advances its watermark only between micro-batches, so whether it keeps or drops a late event depends on
where the batch boundaries fall. A windowed stream therefore runs as two queries linked by a staging directory:

1. The ingest query drops exactly the events that are late in arrival order, prepares the rest, and appends them
   to the directory. It tags them with the event-time clock: the maximum event time seen so far, from any source.
2. The consumer query reads the directory with a watermark and Spark's own state store. That watermark follows the
   clock and is never ahead of the ingest query, so it closes windows without dropping any further events.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from surgewatch.operators.enrichment import filter_usable_events
from surgewatch.operators.lateness import WindowClosings
from surgewatch.settings import Settings
from surgewatch.sinks.folders import BatchFolder, format_batch_name
from surgewatch.streaming.ingest import REJECTED_RECORDS_SCHEMA, as_events
from surgewatch.streaming.replay import Feed, process_all_input, started


class WindowedStream(ABC):
    """The ingest and consumer queries of a windowed stream, with all checkpoints and output under `folder`.

    `source` is a stream in arrival order of either events (`schemas.EVENTS_SCHEMA`) or raw bus records
    (`schemas.BUS_RECORDS_SCHEMA`). Records are decoded, and rejected records are quarantined. Events without
    `arrived_at` and `seq_no` are treated as arriving together with the rest of their micro-batch.
    """

    def __init__(
        self, source: DataFrame, folder: str, settings: Settings, prepared_schema: str
    ) -> None:
        self.spark = source.sparkSession
        self.source = source
        self.folder = folder
        self.settings = settings
        self.quarantine = BatchFolder(
            self.spark, f"{folder}/quarantine", REJECTED_RECORDS_SCHEMA
        )
        self._admitted = BatchFolder(
            self.spark, f"{folder}/admitted", f"{prepared_schema}, clock_ms bigint"
        )
        self._clock_ms = 0
        self._consumer: StreamingQuery | None = None

    @abstractmethod
    def prepare(self, events: DataFrame) -> DataFrame:
        """Transform a micro-batch of on-time events into rows of the prepared schema."""

    @abstractmethod
    def consume(self, prepared: DataFrame) -> DataStreamWriter:
        """Build the consumer query over the prepared rows and their `clock_ms`.

        Every batch also has a heartbeat row with only `clock_ms` set, so that the watermark advances even when
        there are no prepared rows.
        """

    def run(self, feed: Feed = (), end_of_input: bool = True) -> None:
        """Process the available input and the input from `feed`, then stop; a later call resumes from the checkpoints.

        If `end_of_input` is true, all windows are closed. Otherwise open windows remain in the checkpointed state.
        """
        with self._running() as ingest_query:
            process_all_input(ingest_query, feed)
            if end_of_input:
                self._close_all_windows()
            self._consumer.processAllAvailable()

    def serve(self) -> None:
        """Run until either query fails or is stopped."""
        with self._running() as ingest_query:
            while not (
                ingest_query.awaitTermination(1) or self._consumer.awaitTermination(1)
            ):
                pass

    @contextmanager
    def _running(self) -> Iterator[StreamingQuery]:
        if batch_names := self._admitted.batches():
            self._clock_ms = _get_max_or_zero(
                self._admitted.read(batch_names[-1]), "clock_ms"
            )
        interval = f"{self.settings.trigger_ms} milliseconds"
        ingest_writer = self.source.writeStream.foreachBatch(self._take_in).trigger(
            processingTime=interval
        )
        with (
            started(
                self.consume(self._admitted.stream()),
                f"{self.folder}/checkpoints/consumer",
            ) as self._consumer,
            started(ingest_writer, f"{self.folder}/checkpoints/intake") as ingest_query,
        ):
            yield ingest_query

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_name = format_batch_name(batch_id)
        if not self._admitted.has(batch_name):
            with as_events(batch_df, self.quarantine, batch_name) as events:
                self._admit(filter_usable_events(events).drop("shard_id"), batch_name)

    def _admit(self, events: DataFrame, batch_name: str) -> None:
        on_time_events = events.filter(
            F.col("time_ms") >= self.settings.open_from(self._clock_ms)
        )
        if "arrived_at" in events.columns:
            on_time_events = WindowClosings(
                on_time_events, self.settings.window_ms
            ).on_time()
        clock_ms = max(self._clock_ms, _get_max_or_zero(events, "time_ms"))
        prepared = self.prepare(on_time_events).withColumn(
            "clock_ms", F.expr(f"{clock_ms}L")
        )
        # Backpressure: wait for the consumer so that the source's rate limit also bounds its micro-batch size.
        self._consumer.processAllAvailable()
        self._admitted.append(
            prepared.unionByName(self._clock_row(clock_ms), allowMissingColumns=True),
            batch_name,
        )
        self._clock_ms = clock_ms

    def _close_all_windows(self) -> None:
        batch_names = self._admitted.batches()
        if batch_names and not batch_names[-1].endswith("-end"):
            self._clock_ms += 2 * self.settings.window_ms
            self._admitted.append(
                self._clock_row(self._clock_ms), f"{batch_names[-1]}-end"
            )

    def _clock_row(self, clock_ms: int) -> DataFrame:
        return self.spark.sql(f"SELECT {clock_ms}L AS clock_ms")


def _get_max_or_zero(df: DataFrame, column: str) -> int:
    return df.agg(F.max(column)).collect()[0][0] or 0
