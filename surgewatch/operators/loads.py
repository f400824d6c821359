"""Sliding counts: how many events a rule sees within a level's duration, at each of its event times."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.functions.arrays import merged_positions
from surgewatch.functions.times import HOUR_MS, window_start
from surgewatch.operators.timeline import Timeline
from surgewatch.plans.quantiles import compute_percentiles
from surgewatch.plans.ranges import explode_range
from surgewatch.plans.running import MAX, with_running_aggregate


def compute_trailing_loads(
    timeline: Timeline, first_level_only: bool = False
) -> DataFrame:
    """Per key, level and distinct event time t: the `load`, the events from t minus the duration to t.

    Rows also have the level's `event_count`, and `seen`, the number of all events up to t. A load is `seen`
    minus the rank at which the duration begins, so long durations cost nothing extra. That rank is found in
    a base page: the last one that starts before the duration does.
    """
    keys, size = timeline.keys, timeline.page_size
    levels = "slice(levels, 1, 1)" if first_level_only else "levels"
    pages = timeline.pages.selectExpr(
        *keys, "page", "times", "next_ms", f"inline({levels})"
    )
    as_base = ("page AS base_page", "times AS base_times", "next_ms AS base_next_ms")
    paired = pages.filter("page = 0").selectExpr("*", *as_base)
    if timeline.has_later_pages:
        later = pages.filter("page > 0")
        bases = timeline.pages.filter("page > 0 OR next_ms IS NOT NULL").selectExpr(
            *keys, *as_base
        )
        paired = paired.unionByName(
            _base_pages(timeline, later)
            .join(later, [*keys, "page", "level_no"])
            .join(bases, [*keys, "base_page"])
        )
    # The arrays are computed in a step of their own, which leaves the work per event to generated code.
    return (
        paired.withColumn(
            "merged", merged_positions("base_times", "times", "-duration_ms")
        )
        .withColumn(
            "following", F.expr("array_append(slice(times, 2, size(times)), next_ms)")
        )
        .withColumn("base_first_ms", F.expr("base_times[0]"))
        .selectExpr(
            "*", "posexplode(arrays_zip(times, following, merged)) AS (index, event)"
        )
        .selectExpr(
            "*", "event.times AS time_ms", "event.times - duration_ms AS from_ms"
        )
        .filter(
            "(base_page = 0 OR base_first_ms < from_ms) AND from_ms <= coalesce(base_next_ms, from_ms)"
        )
        .filter("NOT time_ms <=> event.following")
        .withColumn("seen", F.expr(f"page * {size} + index + 1"))
        .withColumn(
            "load", F.expr(f"seen - (base_page * {size} + event.merged - index)")
        )
        .select(*keys, "level_no", "event_count", "time_ms", "seen", "load")
    )


def compute_headroom(timeline: Timeline, level_rows: DataFrame) -> DataFrame:
    """Each level's greatest load, the time of the first event of its earliest peak, and the room left."""
    timeline = timeline.saved()
    peaks = (
        compute_trailing_loads(timeline)
        .groupBy("rule_id", "level_no", "load")
        .agg(F.expr("min(seen) - load AS start_rank"))
        .groupBy("rule_id", "level_no")
        .agg(
            F.expr("max(load) AS peak_total"),
            F.expr("max_by(start_rank, load) AS start_rank"),
        )
    )
    return (
        level_rows.join(
            timeline.time_at(peaks, "start_rank", "peak_start_ms"),
            ["rule_id", "level_no"],
            "left",
        )
        .fillna({"peak_total": 0})
        .selectExpr(
            "rule_id",
            "level_no",
            "event_count",
            "peak_total",
            "peak_start_ms",
            "event_count - peak_total AS headroom",
        )
    )


def sweep_count_thresholds(
    timeline: Timeline, level_rows: DataFrame, scales_pct: Sequence[int]
) -> DataFrame:
    """When, and in how many windows, each rule would meet level 0 with its count scaled by each percentage."""

    def scaled(rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "scale_pct", F.explode(F.lit(sorted(set(scales_pct))))
        ).withColumn(
            "event_count", F.expr("int((bigint(event_count) * scale_pct + 99) div 100)")
        )

    hits = (
        scaled(compute_trailing_loads(timeline, first_level_only=True))
        .filter("load >= event_count")
        .groupBy("rule_id", "scale_pct")
        .agg(
            F.min("time_ms").alias("first_hit_ms"),
            F.count_distinct(window_start("time_ms", timeline.window_ms)).alias(
                "hit_windows"
            ),
        )
    )
    trials = scaled(level_rows.filter("level_no = 0")).select(
        "rule_id", "scale_pct", "event_count"
    )
    return trials.join(hits, ["rule_id", "scale_pct"], "left").fillna(
        {"hit_windows": 0}
    )


def load_percentiles(timeline: Timeline) -> DataFrame:
    """The median and the 99th percentile of each level's load over the rule's distinct times (`moments`).

    Loads repeat so much that their histogram is cheaper than a sketch would be, and it is exact.
    """
    level = ["rule_id", "level_no", "event_count"]
    measured = compute_percentiles(
        compute_trailing_loads(timeline),
        level,
        "load",
        {"p50_load": 50, "p99_load": 99},
    )
    return measured.withColumnRenamed("total", "moments")


def _base_pages(timeline: Timeline, pages: DataFrame) -> DataFrame:
    """Rows (keys, page, level_no, base_page), by an as-of join of each page's two ends with the page starts."""
    keys = timeline.keys
    starts = timeline.pages.filter("page > 0").selectExpr(
        *keys, "times[0] + 1 AS from_ms", "page AS started"
    )
    ends = pages.selectExpr(
        *keys,
        "page",
        "level_no",
        "stack(2, times[0] - duration_ms, element_at(times, -1) - duration_ms) AS from_ms",
    )
    located = with_running_aggregate(
        starts.unionByName(ends, allowMissingColumns=True),
        MAX,
        {"base_page": "started"},
        keys=keys,
        order=["from_ms"],
        block=F.expr(f"from_ms div {HOUR_MS}"),
    )
    spans = (
        located.filter("started IS NULL")
        .groupBy(*keys, "page", "level_no")
        .agg(
            F.expr("min(coalesce(base_page, 0)) AS low"),
            F.expr("max(coalesce(base_page, 0)) AS high"),
        )
    )
    return explode_range(spans, "low", "high", "base_page").drop("low", "high")
