"""Backfill the alert table from archived events and repair it when late events arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.operators.bundles import bundle_events
from surgewatch.operators.controls import control_records
from surgewatch.operators.detection import detect_breaches
from surgewatch.operators.rules import RuleBook
from surgewatch.plans.lookup import Lookup
from surgewatch.plans.workspace import checkpoint
from surgewatch.settings import DEFAULT_WINDOW_MS
from surgewatch.sinks.folders import SnapshotTable
from surgewatch.sinks.reports import report_invalid_rules


def store_alerts(alerts: DataFrame, output_dir: str) -> DataFrame:
    """Publish `<output>/alerts` and one control record per alert in `<output>/control_records`.

    Returns the alerts as read back. Storing the same alerts again leaves both tables as they are.
    """
    table = SnapshotTable(alerts.sparkSession, f"{output_dir}/alerts")
    table.publish(alerts)
    stored_alerts = table.read()
    SnapshotTable(alerts.sparkSession, f"{output_dir}/control_records").publish(
        control_records(stored_alerts)
    )
    return stored_alerts


def backfill(
    events: DataFrame,
    rules: RuleBook,
    output_dir: str,
    window_ms: int = DEFAULT_WINDOW_MS,
) -> DataFrame:
    """Detect each rule's first breach and its escalations in valid `events`, and store the alerts."""
    report_invalid_rules(rules, output_dir)
    return store_alerts(
        detect_breaches(bundle_events(events, rules.owners), rules.levels, window_ms),
        output_dir,
    )


def repair_alerts(
    events: DataFrame,
    late_events: DataFrame,
    rules: RuleBook,
    output_dir: str,
    window_ms: int = DEFAULT_WINDOW_MS,
) -> DataFrame:
    """Repair the alerts in `output_dir`, which were computed without `late_events`, a subset of `events`.

    Only rules affected by a late event are re-evaluated. Their alerts are inserted, updated or deleted.

    Returns:
        One row per alert present before or after the repair, with the `action` and the old and current times.
    """
    old_alerts = SnapshotTable(events.sparkSession, f"{output_dir}/alerts").read()
    late_sources = rules.owners.join_evenly(late_events.select("eoi_id").distinct())
    affected_rules = Lookup(late_sources.select("rule_id").distinct(), ["rule_id"])
    routes = Lookup(affected_rules.join_to(rules.owners.rows, "left_semi"), ["eoi_id"])
    recomputed = detect_breaches(bundle_events(events, routes), rules.levels, window_ms)
    new_alerts = store_alerts(
        affected_rules.join_to(old_alerts, "left_anti").unionByName(
            checkpoint(recomputed)
        ),
        output_dir,
    )

    action = F.expr(
        """CASE WHEN old_start_ms IS NULL THEN 'inserted' WHEN start_ms IS NULL THEN 'deleted'
        WHEN old_start_ms = start_ms AND old_end_ms = end_ms THEN 'unchanged' ELSE 'updated' END AS action"""
    )
    return (
        old_alerts.selectExpr(
            "rule_id", "level_no", "start_ms AS old_start_ms", "end_ms AS old_end_ms"
        )
        .join(new_alerts, ["rule_id", "level_no"], "full")
        .select(
            "rule_id",
            "level_no",
            action,
            "old_start_ms",
            "old_end_ms",
            "start_ms",
            "end_ms",
        )
    )
