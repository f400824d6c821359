"""Breach queries over the archived events: alerts, episodes, bursts and diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from surgewatch.functions.times import HOUR_MS
from surgewatch.jobs.backfill import backfill
from surgewatch.operators import bursts, inspection, lateness
from surgewatch.operators.bundles import bundle_events
from surgewatch.operators.controls import mark_suppressed
from surgewatch.operators.detection import detect_breaches, find_first_runs
from surgewatch.operators.enrichment import filter_usable_events, with_rule
from surgewatch.operators.episodes import detect_episodes
from surgewatch.operators.rules import Rule, RuleBook
from surgewatch.plans.workspace import create_temp_path
from surgewatch.schemas import ALERT_COLUMNS, EPISODE_COLUMNS
from surgewatch.sinks.alerts import alert_messages
from surgewatch.sinks.folders import format_batch_name
from surgewatch.sinks.messages import decode_alerts
from surgewatch.sources.tables import table_to_events
from surgewatch.sources.warehouse import Warehouse

SITE_RULES = (
    Rule("errors", ["error"], [(3, HOUR_MS), (6, 4 * HOUR_MS), (10, 12 * HOUR_MS)]),
    Rule(
        "traffic",
        ["click", "view"],
        [(4, HOUR_MS), (8, 2 * HOUR_MS), (12, 24 * HOUR_MS)],
    ),
)


def breach_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each rule's first breach and its escalations, and store the alerts and their control records."""
    warehouse = Warehouse(spark, data_dir)
    alerts = backfill(
        warehouse.events(), warehouse.rules, create_temp_path(spark, "backfill")
    )
    return alerts.select(*ALERT_COLUMNS)


def first_level_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first time each rule reached its level 0 event count within that level's duration."""
    return find_first_runs(Warehouse(spark, data_dir).timeline()).selectExpr(
        "rule_id",
        "int(end_rank - start_rank + 1) AS event_count",
        "start_ms",
        "end_ms",
        "end_ms - start_ms AS span_ms",
    )


def anchored_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every higher level from the breach start, including levels that were not reached."""
    return inspection.anchored_levels(Warehouse(spark, data_dir).timeline())


def retained_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events retained per rule at the end of the input, to estimate detection state size."""
    return inspection.retained_events(Warehouse(spark, data_dir).timeline())


def control_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the control log: one record per fired level, with its breach start time."""
    return _detect_alerts(Warehouse(spark, data_dir)).selectExpr(
        "rule_id",
        "level_no AS breach_level",
        "breach_start",
        "level_no = 0 AS is_first",
        "detected_ms",
    )


def suppressed_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each alert would be emitted or suppressed by a breach that is still open."""
    warehouse = Warehouse(spark, data_dir)
    return mark_suppressed(_detect_alerts(warehouse), warehouse.active_controls())


def encode_breach_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the alerts in the JSON format that bus consumers expect, and return the written messages."""
    sink = alert_messages(spark, create_temp_path(spark, "messages"))
    sink(_detect_alerts(Warehouse(spark, data_dir)), format_batch_name(0))
    return decode_alerts(sink.folder.read()).selectExpr(
        "rule_id", "level_no", "key AS partition_key", "string(value) AS message"
    )


def source_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sources whose events alone breach their rule."""
    warehouse = Warehouse(spark, data_dir)
    alerts = detect_breaches(
        warehouse.bundled_events(), warehouse.rules.levels, keys=["rule_id", "eoi_id"]
    )
    return alerts.select("eoi_id", *ALERT_COLUMNS)


def breach_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's contribution to each alert."""
    warehouse = Warehouse(spark, data_dir)
    events = warehouse.bundled_events()
    return inspection.compute_source_contributions(
        detect_breaches(events, warehouse.rules.levels), events
    )


def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency from each live alert's last event to the earliest time it could be emitted."""
    warehouse = Warehouse(spark, data_dir)
    closings = lateness.WindowClosings(warehouse.events())
    live_alerts = detect_breaches(
        bundle_events(closings.on_time(), warehouse.rules.owners),
        warehouse.rules.levels,
    )
    return lateness.alert_latency(live_alerts, closings)


def breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every breach episode, re-arming each rule one day after its last alert."""
    warehouse = Warehouse(spark, data_dir)
    return detect_episodes(warehouse.bundled_events(), warehouse.rules.levels).select(
        *EPISODE_COLUMNS
    )


def table_source_breaches(
    spark: SparkSession,
    data_dir: str,
    table: str = "events",
    source_column: str = "event_type",
    time_column: str = "ts",
    rules: tuple[Rule, ...] = SITE_RULES,
) -> DataFrame:
    """Detect episodes in any timestamped table using the given rules. Defaults to a site's event log."""
    source_df = spark.read.parquet(Warehouse(spark, data_dir).path(table))
    rule_book = RuleBook.from_rules(spark, rules)
    events = with_rule(
        filter_usable_events(table_to_events(source_df, source_column, time_column)),
        rule_book,
    )
    return detect_episodes(events, rule_book.levels).select(*EPISODE_COLUMNS)


def disjoint_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-overlapping bursts that meet a rule's level 0 threshold, as if the rule had no cooldown."""
    return bursts.disjoint_bursts(Warehouse(spark, data_dir).timeline())


def breach_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the continuous intervals during which each rule's traffic was at or above its level 0 threshold."""
    return bursts.find_breach_intervals(Warehouse(spark, data_dir).timeline())


def alert_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rules in breach per ten-minute window, both in total and concurrently."""
    return bursts.count_concurrent_breaches(breach_intervals(spark, data_dir))


def _detect_alerts(warehouse: Warehouse) -> DataFrame:
    return detect_breaches(warehouse.bundled_events(), warehouse.rules.levels)
