"""Level 0 analyses without detection windows or state: disjoint bursts, breach intervals and concurrent breaches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.functions.times import HOUR_MS
from surgewatch.operators.timeline import Timeline
from surgewatch.plans.chains import follow_dense_chain, follow_listed_chain
from surgewatch.plans.ranges import explode_range
from surgewatch.plans.workspace import checkpoint
from surgewatch.settings import DEFAULT_WINDOW_MS


def disjoint_bursts(timeline: Timeline) -> DataFrame:
    """Greedily select runs that meet level 0 and share no events, earliest first."""
    bursts = timeline.by_page_count(_select_disjoint_runs)
    return bursts.selectExpr(
        *timeline.keys, "step_no AS burst_no", "start_ms", "end_ms"
    )


def find_breach_intervals(timeline: Timeline) -> DataFrame:
    """Merge level 0 runs that overlap in time, endpoints included, into (start_ms, end_ms, event_total) rows.

    Runs are first merged within their start hour. Only an hour's first and last segments can continue into
    another hour, so at most two rows per hour are merged across the whole key.
    """
    keys = timeline.keys
    runs = _aggregate_spans(
        timeline.runs().withColumn("instant", F.col("start_ms")), [*keys, "instant"]
    )
    segments = _merge_overlapping_spans(
        runs.withColumn("hour", F.expr(f"start_ms div {HOUR_MS}")), [*keys, "hour"]
    )
    is_inner = (F.col("piece") > 0) & (
        F.col("piece") < F.max("piece").over(Window.partitionBy(*keys, "hour"))
    )
    merged = _merge_overlapping_spans(
        segments.withColumn("hour", F.when(is_inner, F.col("hour"))), [*keys, "hour"]
    )
    return merged.selectExpr(
        *keys, "start_ms", "end_ms", "end_rank - start_rank + 1 AS event_total"
    )


def count_concurrent_breaches(
    intervals: DataFrame, window_ms: int = DEFAULT_WINDOW_MS
) -> DataFrame:
    """Count the rules in breach, in total and at peak concurrency, for each window that overlaps an interval."""
    intervals = checkpoint(intervals)
    interval_windows = explode_range(
        intervals, f"start_ms div {window_ms}", f"end_ms div {window_ms}", "window_no"
    )
    window_totals = interval_windows.groupBy(
        F.expr(f"window_no * {window_ms} AS window_start_ms")
    ).agg(
        F.count_distinct("rule_id").alias("rule_total"),
        F.expr(f"count_if(start_ms div {window_ms} = window_no) AS started_total"),
    )
    # Sweep line: each interval, clipped to the window, contributes +1 at its start and -1 just after its end.
    deltas = (
        interval_windows.selectExpr(
            f"window_no * {window_ms} AS window_start_ms",
            f"stack(2, greatest(start_ms, window_no * {window_ms}), 1, end_ms + 1, -1) AS (time_ms, change)",
        )
        .filter(f"time_ms < window_start_ms + {window_ms}")
        .groupBy("window_start_ms", "time_ms")
        .agg(F.sum("change").alias("change"))
    )
    cumulative_window = Window.partitionBy("window_start_ms").orderBy("time_ms")
    peaks = (
        deltas.withColumn("rules", F.sum("change").over(cumulative_window))
        .groupBy("window_start_ms")
        .agg(
            F.expr("max(rules) AS peak_rules"),
            F.expr("max_by(time_ms, (rules, -time_ms)) AS peak_ms"),
        )
    )
    return window_totals.join(peaks, "window_start_ms")


def _select_disjoint_runs(timeline: Timeline) -> DataFrame:
    """Select each key's chain of disjoint runs. Single-page timelines are processed in place, without a checkpoint."""
    if timeline.has_later_pages:
        hops = timeline.runs().selectExpr(
            *timeline.keys,
            "start_rank AS position",
            "end_rank + 1 AS resume",
            "start_ms",
            "end_ms",
        )
        return follow_dense_chain(hops, timeline.keys)
    start = "index - levels[0].event_count + 1"
    span_ms = f"times[index] - get(times, {start})"
    end_indices = f"filter(sequence(0, size(times) - 1), index -> {span_ms} <= levels[0].duration_ms)"
    hop = f"bigint({start}) AS position, index + 1L AS resume, times[{start}] AS start_ms, times[index] AS end_ms"
    return follow_listed_chain(
        timeline.pages,
        timeline.keys,
        f"transform({end_indices}, index -> struct({hop}))",
    )


def _merge_overlapping_spans(spans: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge each group's overlapping spans into segments numbered from 0. End times must increase with start times."""
    start_window = Window.partitionBy(*group_cols).orderBy("start_ms")
    numbered = spans.withColumn(
        "apart", F.col("start_ms") > F.lag("end_ms").over(start_window)
    ).withColumn("piece", F.count_if("apart").over(start_window))
    return _aggregate_spans(numbered, [*group_cols, "piece"])


def _aggregate_spans(spans: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return spans.groupBy(*group_cols).agg(
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        F.min("start_rank").alias("start_rank"),
        F.max("end_rank").alias("end_rank"),
    )
