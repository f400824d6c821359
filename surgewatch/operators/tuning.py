"""Find the most sensitive level 0 count that keeps a rule within a burst budget.

The events within one duration of an event time form a range of ranks, and any subrange is a valid run. The
ranges are therefore computed once, and evaluating a candidate count only requires aggregating them. The number
of bursts never increases with the count, so all rules can narrow their search bounds in parallel, testing many
candidates per iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.operators.bursts import disjoint_bursts
from surgewatch.operators.loads import compute_trailing_loads
from surgewatch.operators.timeline import Timeline
from surgewatch.plans.lookup import Lookup
from surgewatch.plans.workspace import checkpoint

COUNTS_PER_STEP = 24


def tune_counts(timeline: Timeline, max_bursts: int) -> DataFrame:
    """For each rule with events, return its current count and the lowest with at most `max_bursts` disjoint bursts."""
    timeline = timeline.saved()
    loads = compute_trailing_loads(timeline, first_level_only=True)
    rank_ranges = checkpoint(
        loads.selectExpr("rule_id", "seen - load AS low", "seen AS high")
    )
    # The largest range sets both initial bounds: it alone exceeds the budget for small counts, and no run is longer.
    bounds = checkpoint(
        rank_ranges.groupBy("rule_id").agg(
            F.expr(f"max(high - low) div {max_bursts + 1} AS too_low"),
            F.expr("max(high - low) + 1 AS tuned_count"),
            F.expr("0L AS tuned_bursts"),
        )
    )
    while not (trials := Lookup(_next_trials(bounds), ["rule_id"])).is_empty:
        trial_results = _count_bursts(rank_ranges, trials, max_bursts + 1).selectExpr(
            "rule_id",
            f"if(bursts > {max_bursts}, trial, NULL) AS too_low",
            f"if(bursts > {max_bursts}, NULL, trial) AS tuned_count",
            "bursts AS tuned_bursts",
        )
        bounds = checkpoint(
            bounds.unionByName(trial_results)
            .groupBy("rule_id")
            .agg(
                F.expr("max(too_low) AS too_low"),
                F.expr("min(tuned_count) AS tuned_count"),
                F.expr("min_by(tuned_bursts, tuned_count) AS tuned_bursts"),
            )
        )

    current_bursts = (
        disjoint_bursts(timeline)
        .groupBy("rule_id")
        .agg(F.count("*").alias("current_bursts"))
    )
    return (
        timeline.pages.filter("page = 0")
        .selectExpr("rule_id", "levels[0].event_count AS current_count")
        .join(current_bursts, "rule_id", "left")
        .fillna({"current_bursts": 0})
        .join(bounds.drop("too_low"), "rule_id")
    )


def _next_trials(bounds: DataFrame) -> DataFrame:
    """Generate evenly spaced candidate counts within each unconverged search interval, with all ranks available."""
    spacing = f"(tuned_count - too_low + {COUNTS_PER_STEP}) div {COUNTS_PER_STEP + 1}"
    return bounds.filter("tuned_count - too_low > 1").selectExpr(
        "rule_id",
        f"explode(sequence(too_low + {spacing}, tuned_count - 1, {spacing})) AS trial",
        "0L AS bursts",
        "0L AS free_low",
        "CAST(NULL AS bigint) AS free_high",
    )


def _count_bursts(rank_ranges: DataFrame, trials: Lookup, limit: int) -> DataFrame:
    """Count each trial's disjoint runs up to `limit`, consuming the first and last remaining run on each pass."""
    outer_bounds = (
        trials.join_to(rank_ranges)
        .selectExpr(
            "rule_id",
            "trial",
            "greatest(low, free_low) AS low",
            "least(high, free_high) AS high",
        )
        .filter("high - low >= trial")
        .groupBy("rule_id", "trial")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )
    updated_trials = trials.rows.join(
        outer_bounds, ["rule_id", "trial"], "left"
    ).selectExpr(
        "rule_id",
        "trial",
        "bursts + least(coalesce(high - low, 0) div trial, 2) AS bursts",
        "coalesce(low + trial, 0) AS free_low",
        "coalesce(high - trial, 0) AS free_high",
    )
    return (
        updated_trials
        if limit <= 2
        else _count_bursts(rank_ranges, Lookup(updated_trials, ["rule_id"]), limit - 2)
    )
