"""Detection of breaches with a TTL, so that a rule can breach repeatedly over a long history.

An episode's start depends on when the previous one ended. To keep the expensive work parallel, a candidate episode
is first computed for every window at which the rule could be rearmed. The actual episodes are then selected by
traversing a chain of at most one row per window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.functions.times import DAY_MS, HOUR_MS, as_utc, next_reload, window_end
from surgewatch.operators.closures import with_next_closure
from surgewatch.operators.detection import (
    FIRING_COLUMNS,
    as_alerts,
    find_fired_levels,
    find_breach_openings,
)
from surgewatch.operators.timeline import Timeline
from surgewatch.plans.chains import follow_chain
from surgewatch.plans.lookup import Lookup
from surgewatch.plans.workspace import checkpoint
from surgewatch.settings import DEFAULT_WINDOW_MS

# Each candidate episode processes a copy of its page, so pages are smaller than in single-breach detection.
EPISODE_PAGE_SIZE = 4096


def detect_episodes(
    events: DataFrame,
    levels: Lookup,
    window_ms: int = DEFAULT_WINDOW_MS,
    ttl_ms: int = DAY_MS,
    keys: Sequence[str] = ("rule_id",),
) -> DataFrame:
    """Like `detect_breaches`, but reset a key's state at its first evaluation `ttl_ms` or more after the last alert."""
    episodes = follow_chain(
        _build_candidate_episodes(events, levels, window_ms, ttl_ms, keys), keys
    )
    return as_alerts(episodes.selectExpr("*", "inline(fired)"), keys, "step_no")


def replay_lifecycle(
    events: DataFrame,
    levels: Lookup,
    open_controls: DataFrame,
    closures: DataFrame,
    window_ms: int = DEFAULT_WINDOW_MS,
    ttl_ms: int = DAY_MS,
    refresh_ms: int = HOUR_MS,
) -> DataFrame:
    """Like `detect_episodes`, but an expired breach suppresses its rule until an operator closes it.

    A closure takes effect at the next reload, and reloads occur at multiples of `refresh_ms`. The
    rules in `open_controls` (rule_id, created_at) are suppressed from the start.
    """
    candidates = _build_candidate_episodes(
        events, levels, window_ms, ttl_ms, ["rule_id"]
    )
    # Model an already open control as an episode with no alerts that precedes all others.
    initial_episodes = open_controls.selectExpr(
        "rule_id", "created_at", "0L AS position", "1L AS resume"
    )
    breaches = checkpoint(
        candidates.withColumn(
            "created_at", as_utc("timestamp_millis(opened_ms)")
        ).unionByName(initial_episodes, allowMissingColumns=True)
    )
    edges = (
        with_next_closure(breaches, closures, "position")
        .withColumn("freed_ms", next_reload("closure.closed_at", refresh_ms))
        .selectExpr(
            "rule_id",
            "position",
            "if(freed_ms IS NULL, NULL, greatest(resume, freed_ms)) AS resume",
            "fired",
        )
    )
    episodes = (
        follow_chain(edges, ["rule_id"])
        .filter("fired IS NOT NULL")
        .withColumn(
            "step_no",
            F.row_number().over(Window.partitionBy("rule_id").orderBy("position")),
        )
    )
    return as_alerts(episodes.selectExpr("*", "inline(fired)"), ["rule_id"], "step_no")


def _build_candidate_episodes(
    events: DataFrame, levels: Lookup, window_ms: int, ttl_ms: int, keys: Sequence[str]
) -> DataFrame:
    """Return edges from the window that rearms a key (`position`) to the resulting episode's expiry (`resume`)."""
    timeline = Timeline.build(events, levels, window_ms, keys, EPISODE_PAGE_SIZE)
    fired = timeline.by_page_count(
        lambda part: find_fired_levels(part, find_breach_openings(part, rearming=True))
    )
    by_position = Window.partitionBy(*keys, "position")
    by_detection_time = by_position.orderBy("detected_ms", "level_no")
    return (
        fired.withColumn("position", window_end("held_ms", window_ms))
        .withColumn("first_start", F.min("breach_start").over(by_position))
        .filter("breach_start = first_start")
        .withColumn(
            "pause_ms",
            F.col("detected_ms") - F.lag("detected_ms").over(by_detection_time),
        )
        .withColumn("longest_pause_ms", F.max("pause_ms").over(by_detection_time))
        .filter(f"coalesce(longest_pause_ms, 0) < {ttl_ms}")
        .groupBy(*keys, "position")
        .agg(
            F.expr(f"max(detected_ms) + {ttl_ms} AS resume"),
            F.expr("min(detected_ms) AS opened_ms"),
            F.collect_list(F.struct(*FIRING_COLUMNS)).alias("fired"),
        )
    )
