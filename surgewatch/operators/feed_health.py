"""Health metrics for the event feed: shard lag, arrival delays, active sources and heavy hitters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.functions.times import (
    DAY_MS,
    HOUR_MS,
    epoch_millis,
    utc_day,
    window_end,
    window_start,
)
from surgewatch.operators.rules import RuleBook
from surgewatch.plans.lookup import Lookup
from surgewatch.plans.ranges import explode_range
from surgewatch.plans.running import SUM, with_running_aggregate
from surgewatch.plans.workspace import checkpoint
from surgewatch.settings import DEFAULT_WINDOW_MS

# Distinct counts are exact up to 2 ** 14 sources and have a standard error of 0.8% beyond.
SKETCH_LOG_ENTRIES = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
DELAY_ACCURACY = 10_000


def shard_lag(events: DataFrame, slot_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Return the record count, event-time clock and lag per arrival time slot, for every shard seen so far."""
    shard_activity = checkpoint(
        events.withColumn("arrived_ms", epoch_millis("arrived_at"))
        .groupBy("shard_id", window_end("arrived_ms", slot_ms).alias("slot_end_ms"))
        .agg(F.count("*").alias("records"), F.max("time_ms").alias("latest_ms"))
    )
    # Number the slots in descending time order, so that a shard's last forward-fill range always ends at slot 1.
    slots = Lookup(
        with_running_aggregate(
            shard_activity.select("slot_end_ms", F.lit(1).alias("one")).distinct(),
            SUM,
            {"slot_no": "one"},
            order=[F.desc("slot_end_ms")],
            block=F.expr(f"-slot_end_ms div {DAY_MS}"),
        ).drop("one"),
        ["slot_end_ms"],
    )
    by_shard = Window.partitionBy("shard_id").orderBy("slot_end_ms")
    slot_ranges = slots.join_to(shard_activity).select(
        "shard_id",
        "records",
        F.max("latest_ms").over(by_shard).alias("clock_ms"),
        F.col("slot_no").alias("active_no"),
        F.lead("slot_no", default=0).over(by_shard).alias("next_active_no"),
    )
    shard_clocks = explode_range(
        slot_ranges, "next_active_no + 1", "active_no", "slot_no"
    )
    min_clocks = (
        shard_clocks.groupBy("slot_no")
        .agg(F.min("clock_ms").alias("slowest_ms"))
        .join(slots.rows, "slot_no")
    )
    return (
        Lookup(min_clocks, ["slot_no"])
        .join_to(shard_clocks)
        .selectExpr(
            "slot_end_ms",
            "shard_id",
            "if(slot_no = active_no, records, 0) AS record_total",
            "clock_ms",
            "slot_end_ms - clock_ms AS lag_ms",
            "clock_ms = slowest_ms AS is_slowest",
        )
    )


def estimate_active_sources(events: DataFrame, rules: RuleBook) -> DataFrame:
    """Estimate daily and cumulative distinct source counts by UTC day, for mapped and unmapped sources."""
    daily_sketches = (
        rules.owners.join_to(events, "left")
        .groupBy(
            utc_day("time_ms").alias("event_day"),
            F.expr("rule_id IS NOT NULL AS mapped"),
        )
        .agg(
            F.count("*").alias("event_total"),
            # Hash the IDs because the sketch ignores empty strings.
            F.theta_sketch_agg(F.xxhash64("eoi_id"), SKETCH_LOG_ENTRIES).alias(
                "sketch"
            ),
        )
    )
    cumulative = F.theta_union_agg("sketch", SKETCH_LOG_ENTRIES).over(
        Window.partitionBy("mapped").orderBy("event_day")
    )
    return daily_sketches.select(
        "event_day",
        "mapped",
        "event_total",
        F.theta_sketch_estimate("sketch").alias("day_sources"),
        F.theta_sketch_estimate(cumulative).alias("sources_to_date"),
    )


def delay_quantiles(events: DataFrame) -> DataFrame:
    """Return approximate quantiles and the maximum of the delay from event time to arrival, per arrival hour."""
    return (
        events.withColumn("arrived_ms", epoch_millis("arrived_at"))
        .withColumn("delay_ms", F.expr("arrived_ms - time_ms"))
        .groupBy(window_start("arrived_ms", HOUR_MS).alias("hour_start_ms"))
        .agg(
            F.count("*").alias("event_total"),
            F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], DELAY_ACCURACY).alias(
                "quantiles"
            ),
            F.max("delay_ms").alias("max_delay_ms"),
        )
        .selectExpr(
            "hour_start_ms",
            "event_total",
            "quantiles[0] AS p50_ms",
            "quantiles[1] AS p95_ms",
            "quantiles[2] AS p99_ms",
            "max_delay_ms",
        )
    )


def find_heavy_hitters(events: DataFrame, min_share: float) -> DataFrame:
    """Return every source with at least `min_share` of an arrival day's events, and none below half that share.

    Runs in a single pass with a frequent-items sketch, sized to keep its error under a fifth of `min_share`.
    """
    top_k = round(2 / min_share)
    max_tracked = round(20 / min_share)
    return (
        events.filter("eoi_id IS NOT NULL")
        .groupBy(F.expr("CAST(arrived_at AS date) AS arrival_day"))
        .agg(
            F.count("*").alias("day_total"),
            F.expr(f"approx_top_k(eoi_id, {top_k}, {max_tracked}) AS top"),
        )
        .selectExpr("arrival_day", "inline(top) AS (eoi_id, approx_total)", "day_total")
        .filter(f"approx_total >= {0.75 * min_share} * day_total")
    )
