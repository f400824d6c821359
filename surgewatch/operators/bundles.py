"""Event bundles: rows that store many event times from one source in the sorted array `times`.

Operators scan their events several times. With one row per event, every scan repeats the rule lookup join,
which shuffles all events once there are too many sources to broadcast. Bundles are joined once and checkpointed,
after which they take little more than eight bytes per event.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.plans.lookup import Lookup
from surgewatch.plans.workspace import checkpoint

BUNDLE_SIZE = 65_536


def bundle_events(
    events: DataFrame, routes: Lookup, size: int = BUNDLE_SIZE
) -> DataFrame:
    """Bundle valid events, join them to `routes` by source and checkpoint them. Unmatched sources are dropped."""
    return checkpoint(routes.join_bundled(events, "time_ms", "times", size))


def is_bundled(events: DataFrame) -> bool:
    """Return whether the rows are bundles rather than individual events."""
    return "time_ms" not in events.columns


def as_bundles(events: DataFrame) -> DataFrame:
    """Wrap each event in a single-element bundle. Bundled input is returned unchanged."""
    return (
        events
        if is_bundled(events)
        else events.withColumn("times", F.array("time_ms")).drop("time_ms")
    )


def unbundle_events(events: DataFrame) -> DataFrame:
    """Explode bundles into one row per event, with a `time_ms` column."""
    return (
        events.withColumn("time_ms", F.explode("times")).drop("times")
        if is_bundled(events)
        else events
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate times per source into (rule_id, eoi_id, times) bundles. Single-bundle sources are not regrouped."""
    keys = ["rule_id", "eoi_id"]
    bundles = as_bundles(events).select(*keys, "times")
    multi_bundle_sources = Lookup(
        bundles.groupBy(*keys).count().filter("count > 1").select(*keys), keys
    )
    single, multi = (
        multi_bundle_sources.join_to(bundles, how, spread_by="times")
        for how in ("left_anti", "left_semi")
    )
    merged = (
        unbundle_events(multi)
        .groupBy(*keys, F.expr(f"time_ms div {BUNDLE_SIZE}"))
        .agg(F.expr("sort_array(collect_set(time_ms)) AS times"))
        .select(*keys, "times")
    )
    return single.withColumn("times", F.array_distinct("times")).unionByName(
        checkpoint(merged)
    )
