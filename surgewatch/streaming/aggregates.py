"""Windowed streams built on Spark's native aggregation: per-rule event counts and deduplication."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from surgewatch.operators.enrichment import with_rule
from surgewatch.operators.rules import RuleBook
from surgewatch.settings import Settings
from surgewatch.streaming.windowed import WindowedStream

WINDOW_COUNTS_SCHEMA = (
    "rule_id string, window_start_ms bigint, window_end_ms bigint, "
    "event_total bigint, first_ms bigint, last_ms bigint"
)
DISTINCT_EVENTS_SCHEMA = "eoi_id string, time_ms bigint, seq_no bigint"


class WindowCountStream(WindowedStream):
    """Writes each rule's event count once per window, when the window closes and its state is evicted."""

    def __init__(
        self,
        source: DataFrame,
        folder: str,
        rules: RuleBook,
        settings: Settings = Settings(),
    ) -> None:
        super().__init__(source, folder, settings, "rule_id string, time_ms bigint")
        self.rules = rules

    def prepare(self, events: DataFrame) -> DataFrame:
        return with_rule(events, self.rules).select("rule_id", "time_ms")

    def consume(self, prepared_df: DataFrame) -> DataStreamWriter:
        counts = (
            _group_by_window(prepared_df, self.settings, "rule_id")
            .agg(
                F.count("time_ms").alias("event_total"),
                F.min("time_ms").alias("first_ms"),
                F.max("time_ms").alias("last_ms"),
            )
            .filter("event_total > 0")
            .selectExpr(
                "* EXCEPT (window)",
                "unix_millis(window.start) AS window_start_ms",
                "unix_millis(window.end) AS window_end_ms",
            )
        )
        return counts.writeStream.format("parquet").option(
            "path", f"{self.folder}/counts"
        )

    def written(self) -> DataFrame:
        """Read the counts for all closed windows."""
        return self.spark.read.schema(WINDOW_COUNTS_SCHEMA).parquet(
            f"{self.folder}/counts"
        )


class DistinctEventStream(WindowedStream):
    """Deduplicates on (eoi_id, time_ms), writing each event with its first arrival's `seq_no` when its window closes.

    Uses an aggregation because `dropDuplicates` would keep an arbitrary duplicate within a micro-batch.
    """

    def __init__(
        self, source: DataFrame, folder: str, settings: Settings = Settings()
    ) -> None:
        super().__init__(
            source,
            folder,
            settings,
            f"{DISTINCT_EVENTS_SCHEMA}, arrived_at timestamp_ntz",
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return events

    def consume(self, prepared_df: DataFrame) -> DataStreamWriter:
        first_arrivals = (
            _group_by_window(prepared_df, self.settings, "eoi_id", "time_ms")
            .agg(F.expr("min_by(seq_no, (arrived_at, seq_no)) AS seq_no"))
            .filter("seq_no IS NOT NULL")
            .drop("window")
        )
        return first_arrivals.writeStream.format("parquet").option(
            "path", f"{self.folder}/events"
        )

    def written(self) -> DataFrame:
        """Read the deduplicated events for all closed windows."""
        return self.spark.read.schema(DISTINCT_EVENTS_SCHEMA).parquet(
            f"{self.folder}/events"
        )


def _group_by_window(
    prepared_df: DataFrame, settings: Settings, *keys: str
) -> GroupedData:
    """Apply a watermark and group rows by `keys` and tumbling event-time window.

    Clock rows, which advance the watermark, form their own groups and must be dropped by filtering on an aggregate.
    Spark would push any other filter below the watermark operator, removing them before they could advance it.
    """
    window_duration = f"{settings.window_ms} milliseconds"
    return (
        prepared_df.withColumn(
            "event_time", F.expr("timestamp_millis(coalesce(time_ms, clock_ms))")
        )
        .withWatermark("event_time", window_duration)
        .groupBy(*keys, F.window("event_time", window_duration))
    )
