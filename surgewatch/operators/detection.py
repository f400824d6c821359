"""Batch detection: when each rule reaches level 0, and which higher levels follow.

The semantics match the streaming detector. A rule's non-empty windows are evaluated in order:

* Level 0 fires on the earliest `event_count` consecutive events within its duration. The first event marks
  the breach start, and the breach opens in the window that contains the last one.
* A higher level fires if the rule's first `event_count` retained events fall within its duration. In the opening
  window the rule still retains events from before the breach start: those in that window, and earlier ones within
  level 0's duration of the previous evaluated window's end. Afterwards it retains events from the breach start on.
* A level can only fire above the highest one fired so far, so levels may be skipped.

The implementation does not iterate over windows. Each level has only two candidate runs, one from the first event
retained at the opening and one from the breach start, and each is checked with a rank lookup in the timeline.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.functions.times import window_end
from surgewatch.operators.timeline import ALL_TIME_MS, RUN_COLUMNS, Timeline
from surgewatch.plans.lookup import Lookup
from surgewatch.settings import DEFAULT_WINDOW_MS

FIRING_COLUMNS = (
    "level_no",
    "event_count",
    "start_ms",
    "end_ms",
    "breach_start",
    "detected_ms",
)


def detect_breaches(
    events: DataFrame,
    levels: Lookup,
    window_ms: int = DEFAULT_WINDOW_MS,
    keys: Sequence[str] = ("rule_id",),
) -> DataFrame:
    """Return one alert for each level that fires in each key's first breach. The breach never expires.

    Args:
        events: Rows with the key columns and `time_ms`, or bundles of such rows. Duplicates are counted.
        levels: The `levels` array for each key, or for a subset of the key columns such as the rule.
        window_ms: Size of the evaluation windows.
        keys: The grouping columns. Each group is evaluated independently.

    Returns:
        The keys and the columns of `schemas.ALERTS_SCHEMA`. `detected_ms` is the end of the window that fired.
    """
    timeline = Timeline.build(events, levels, window_ms, keys)
    return as_alerts(
        timeline.by_page_count(
            lambda part: find_fired_levels(part, find_breach_openings(part))
        ),
        keys,
    )


def find_first_runs(timeline: Timeline) -> DataFrame:
    """Return each key's earliest run that meets level 0, with the columns of `Timeline.runs`."""
    return timeline.by_page_count(Timeline.earliest_runs).select(
        *timeline.keys, *RUN_COLUMNS
    )


def find_breach_openings(timeline: Timeline, rearming: bool = False) -> DataFrame:
    """Return each key's state at the time its breach opens.

    Rows have the keys and `levels`; `start_rank` and `breach_start`; `held_rank` and `held_ms` of the first
    retained event; `opened_ms`, the end of the opening window; and `after_ms`, the first event time after it.

    With `rearming`, there is a row for every opening that could follow a reset of the key's state at some
    window. For a given reset, the earliest opening that retains no event from before that window applies.
    """
    period_ms = timeline.window_ms if rearming else ALL_TIME_MS
    opening_windows = timeline.window_around(
        timeline.earliest_runs(period_ms), "end_rank", "end_ms"
    ).withColumns(
        {
            "opened_ms": window_end("end_ms", timeline.window_ms),
            "previous_visit_ms": window_end("before_ms", timeline.window_ms),
        }
    )
    # Earlier windows carry over fewer events than level 0's count, otherwise it would already have fired.
    first_retained = timeline.first_events(
        opening_windows,
        first_rank="greatest(window_rank - levels[0].event_count + 1, 0)",
        last_rank="least(window_rank, start_rank)",
        from_ms="coalesce(previous_visit_ms - levels[0].duration_ms, 0)",
        period_ms=period_ms,
    ).withColumnsRenamed(
        {"rank": "held_rank", "time_ms": "held_ms", "start_ms": "breach_start"}
    )
    output_columns = (
        "start_rank",
        "breach_start",
        "held_rank",
        "held_ms",
        "opened_ms",
        "after_ms",
    )
    return timeline.earliest(first_retained, output_columns, "held_ms", period_ms)


def find_fired_levels(timeline: Timeline, openings: DataFrame) -> DataFrame:
    """Return the levels that fire after each opening. Within a key, `held_ms` and `breach_start` identify it."""
    candidate_runs = (
        openings.selectExpr("* EXCEPT (levels)", "inline(levels)")
        .selectExpr("*", "explode(array(true, false)) AS at_opening")
        .filter("at_opening OR (level_no > 0 AND after_ms IS NOT NULL)")
        .selectExpr(
            "*",
            "if(at_opening AND level_no > 0, held_rank, start_rank) + event_count - 1 AS end_rank",
            "if(at_opening AND level_no > 0, held_ms, breach_start) AS start_ms",
        )
    )
    trigger_time_sql = "if(at_opening, opened_ms - 1, greatest(end_ms, after_ms))"
    qualifying_runs = (
        timeline.time_at(candidate_runs, "end_rank", "end_ms")
        .filter(
            "end_ms - start_ms <= duration_ms AND (NOT at_opening OR end_ms < opened_ms)"
        )
        .withColumn("detected_ms", window_end(trigger_time_sql, timeline.window_ms))
    )
    preceding_rows = (
        Window.partitionBy(*timeline.keys, "held_ms", "breach_start")
        .orderBy("detected_ms", "level_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        qualifying_runs.withColumn("top_level", F.max("level_no").over(preceding_rows))
        .filter("level_no > coalesce(top_level, -1)")
        .select(*timeline.keys, "held_ms", *FIRING_COLUMNS)
    )


def as_alerts(
    fired_levels: DataFrame, keys: Sequence[str], episode_no: str = "1"
) -> DataFrame:
    """Project fired levels onto the alert schema."""
    return fired_levels.selectExpr(
        "true AS breached",
        *keys,
        f"int({episode_no}) AS episode_no",
        "level_no",
        "event_count",
        "start_ms",
        "end_ms",
        "end_ms - start_ms AS span_ms",
        "breach_start",
        "detected_ms",
    )
