"""What-if analyses: evaluate the same event history under two scenarios and compare the alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.operators.bundles import bundle_events, deduplicate_events
from surgewatch.operators.detection import detect_breaches
from surgewatch.operators.episodes import detect_episodes
from surgewatch.operators.rules import RuleBook
from surgewatch.plans.lookup import Lookup

# Scenarios with different routes are evaluated in a single pass, with the scenario (`side`) as part of the key.
_SIDE_KEYS = ("side", "rule_id")


def compare_sides(alerts: DataFrame, first: str, second: str) -> DataFrame:
    """Return one row per rule and level with each `side`'s times and a verdict: <side>_only, same or moved."""
    time_cols = [
        F.expr(f"max(if(side = '{side}', {column}, NULL)) AS {side}_{column}")
        for side in (first, second)
        for column in ("start_ms", "end_ms")
    ]
    verdict = f"""CASE
        WHEN {second}_start_ms IS NULL THEN '{first}_only'
        WHEN {first}_start_ms IS NULL THEN '{second}_only'
        WHEN {first}_start_ms = {second}_start_ms AND {first}_end_ms = {second}_end_ms THEN 'same'
        ELSE 'moved' END AS verdict"""
    pivoted = alerts.groupBy("rule_id", "level_no").agg(*time_cols)
    return pivoted.selectExpr(
        "rule_id", "level_no", verdict, "* EXCEPT (rule_id, level_no)"
    )


def duplicate_impact(events: DataFrame, levels: Lookup) -> DataFrame:
    """Compare alerts before (raw) and after (clean) deduplicating events by source and time."""
    raw, clean = (
        detect_breaches(side_events, levels)
        for side_events in (events, deduplicate_events(events))
    )
    return compare_sides(_union_sides(raw=raw, clean=clean), "raw", "clean")


def window_size_impact(
    events: DataFrame, levels: Lookup, wide_ms: int, narrow_ms: int
) -> DataFrame:
    """Compare the alerts produced by a wide and a narrow detection window."""
    wide, narrow = (
        detect_breaches(events, levels, window_ms) for window_ms in (wide_ms, narrow_ms)
    )
    return compare_sides(_union_sides(wide=wide, narrow=narrow), "wide", "narrow")


def shadowed_alerts(events: DataFrame, rules: RuleBook) -> DataFrame:
    """Return alerts that differ when a source is routed to all rules that map it (shared) instead of one (sole)."""
    owners = rules.owners.rows
    # Skip rules that own all their sources, since they receive the same events in both scenarios.
    shadowed_rules = (
        rules.claims()
        .join(owners, ["eoi_id", "rule_id"], "left_anti")
        .select("rule_id")
        .distinct()
    )
    routes = Lookup(shadowed_rules, ["rule_id"]).join_to(
        _union_sides(sole=owners, shared=rules.claims()), "left_semi"
    )
    alerts = detect_breaches(
        bundle_events(events, Lookup(routes, ["eoi_id"])), rules.levels, keys=_SIDE_KEYS
    )
    return compare_sides(alerts, "sole", "shared").filter("verdict <> 'same'")


def backtest(events: DataFrame, old_rules: RuleBook, new_rules: RuleBook) -> DataFrame:
    """Compare each rule's episode count, alert count, highest level and first breach start under two rule sets."""
    routes = Lookup(
        _union_sides(old=old_rules.ownership(), new=new_rules.ownership()).drop(
            "claimants"
        ),
        ["eoi_id"],
    )
    levels = Lookup(
        _union_sides(old=old_rules.levels.rows, new=new_rules.levels.rows), _SIDE_KEYS
    )
    alerts = detect_episodes(bundle_events(events, routes), levels, keys=_SIDE_KEYS)
    metrics = {
        "episodes": "count_if({on_side} AND level_no = 0)",
        "alerts": "count_if({on_side})",
        "top_level": "max(if({on_side}, level_no, -1))",
        "first_ms": "min(if({on_side}, breach_start, NULL))",
    }
    return alerts.groupBy("rule_id").agg(
        *(
            F.expr(template.format(on_side=f"side = '{side}'")).alias(f"{side}_{name}")
            for name, template in metrics.items()
            for side in ("old", "new")
        )
    )


def _union_sides(**dfs_by_side: DataFrame) -> DataFrame:
    first, second = (
        df.withColumn("side", F.lit(side)) for side, df in dfs_by_side.items()
    )
    return first.unionByName(second)
