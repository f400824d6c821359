"""Per-rule aggregations over tumbling event-time windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.functions.times import window_start
from surgewatch.settings import DEFAULT_WINDOW_MS


def window_counts(events: DataFrame, window_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Return the event count, distinct source count, and first and last event time per rule and non-empty window."""
    return (
        events.withColumn("window_start_ms", window_start("time_ms", window_ms))
        .groupBy("rule_id", "window_start_ms")
        .agg(
            F.expr(f"window_start_ms + {window_ms}").alias("window_end_ms"),
            F.count("*").alias("event_total"),
            F.min("time_ms").alias("first_ms"),
            F.max("time_ms").alias("last_ms"),
            F.count_distinct("eoi_id").alias("sources"),
        )
    )


def window_buffers(events: DataFrame, window_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Collect the events of each rule and non-empty window into the array `buffer`, sorted by time and source.

    Row size grows with the window's event count, so choose `window_ms` for the highest-volume rule. Detection
    does not use these arrays. Duplicate events are shuffled as one row with a count and only expanded at the end.
    """
    return (
        events.groupBy("rule_id", "time_ms", "eoi_id")
        .agg(F.count("*").alias("copies"))
        .groupBy("rule_id", window_start("time_ms", window_ms).alias("window_start_ms"))
        .agg(
            F.sum("copies").alias("event_total"),
            F.expr("""flatten(transform(
                    sort_array(collect_list(struct(time_ms, eoi_id, copies))),
                    e -> array_repeat(named_struct('time_ms', e.time_ms, 'eoi_id', e.eoi_id), int(e.copies))
                ))""").alias("buffer"),
        )
    )
