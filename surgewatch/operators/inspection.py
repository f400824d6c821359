"""Breach diagnostics: progress towards each level, retained events and contributions by source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.functions.arrays import count_below
from surgewatch.functions.times import window_end
from surgewatch.operators.bundles import as_bundles
from surgewatch.operators.detection import find_first_runs
from surgewatch.operators.timeline import Timeline
from surgewatch.plans.lookup import Lookup
from surgewatch.plans.workspace import checkpoint


def anchored_levels(timeline: Timeline) -> DataFrame:
    """Evaluate every level above 0 from the breach start, independently of other levels and window boundaries."""
    return timeline.by_page_count(_measure_anchored_levels)


def _measure_anchored_levels(timeline: Timeline) -> DataFrame:
    """Count events per level. A single-page key's run already includes its page; other keys sum per-page counts."""
    keys = timeline.keys
    pages = (
        timeline.earliest_runs()
        .withColumnRenamed("start_ms", "breach_start")
        .drop("end_ms")
    )
    if timeline.has_later_pages:
        pages = Lookup(pages.select(*keys, "start_rank", "breach_start"), keys).join_to(
            timeline.pages
        )
    level_counts = (
        pages.selectExpr("*", "inline(levels)")
        .filter("level_no > 0")
        .withColumn("in_time", count_below("times", "breach_start + duration_ms + 1"))
    )
    if timeline.has_later_pages:
        per_level = level_counts.groupBy(
            *keys, "level_no", "breach_start", "event_count", "start_rank"
        )
        level_counts = per_level.agg(F.expr("sum(in_time) AS in_time"))
    observed_counts = level_counts.withColumn(
        "observed", F.expr("in_time - start_rank")
    )
    return timeline.time_at(
        observed_counts, "start_rank + event_count - 1", "end_ms"
    ).selectExpr(
        *keys,
        "level_no",
        "breach_start",
        "event_count",
        "observed",
        "observed >= event_count AS reached",
        "if(observed >= event_count, end_ms, NULL) AS end_ms",
    )


def retained_events(timeline: Timeline) -> DataFrame:
    """Summarise the events that each key retains after its last window is evaluated.

    A key in breach retains all events from the breach start on. Any other key retains the events that could still
    start a run ending in a later window.
    """
    timeline, keys = timeline.saved(), timeline.keys
    # The earliest run starts at the first of any tied times, so its rank is the number of events before the cutoff.
    return (
        timeline.by_page_count(_summarise_tails)
        .join(find_first_runs(timeline), keys, "left")
        .selectExpr(
            *keys,
            "start_ms IS NOT NULL AS breached",
            "coalesce(start_ms, horizon_ms) AS cutoff_ms",
            "coalesce(total - start_rank, tail_total) AS retained_total",
            "coalesce(start_ms, tail_ms) AS first_ms",
            "if(coalesce(start_ms, tail_ms) IS NULL, NULL, last_ms) AS last_ms",
        )
    )


def _summarise_tails(timeline: Timeline) -> DataFrame:
    """Return each key's `total` and `last_ms`, and the count and earliest time of its events from `horizon_ms` on."""
    keys = timeline.keys
    retention_cutoff = window_end("element_at(times, -1)", timeline.window_ms) - F.expr(
        "levels[0].duration_ms"
    )
    pages = timeline.pages.withColumn("horizon_ms", retention_cutoff)
    if timeline.has_later_pages:
        pages = Lookup(
            pages.groupBy(*keys).agg(F.max("horizon_ms").alias("horizon_ms")), keys
        ).join_to(timeline.pages)
    return (
        pages.withColumn("passed", count_below("times", "horizon_ms"))
        .groupBy(*keys, "horizon_ms")
        .agg(
            F.expr("sum(size(times)) AS total"),
            F.expr("max(element_at(times, -1)) AS last_ms"),
            F.expr("sum(size(times) - passed) AS tail_total"),
            F.expr("min(get(times, passed)) AS tail_ms"),
        )
    )


def compute_source_contributions(alerts: DataFrame, events: DataFrame) -> DataFrame:
    """Return each source's event count and share within each alert's time span, flagging the top contributor."""
    alert_key = ["rule_id", "level_no"]
    alert_spans = Lookup(alerts.select(*alert_key, "start_ms", "end_ms"), ["rule_id"])
    per_source = checkpoint(
        alert_spans.join_to(as_bundles(events), weight="size(times)")
        .withColumns(
            {
                "low": count_below("times", "start_ms"),
                "high": count_below("times", "end_ms + 1"),
            }
        )
        .filter("high > low")
        .groupBy(*alert_key, "eoi_id")
        .agg(
            F.expr("sum(high - low) AS event_total"),
            F.expr("min(times[low]) AS first_ms"),
        )
    )
    per_alert = per_source.groupBy(*alert_key).agg(
        F.expr("sum(event_total) AS alert_total"),
        F.expr("min_by(eoi_id, (-event_total, eoi_id)) AS top_id"),
    )
    return (
        Lookup(per_alert, alert_key)
        .join_to(per_source)
        .selectExpr(
            *alert_key,
            "eoi_id",
            "event_total",
            "event_total / alert_total AS share",
            "first_ms",
            "eoi_id = top_id AS is_top",
        )
    )
