"""Streaming jobs that replay the archived tables as a series of micro-batches."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.functions.times import DAY_MS, HOUR_MS, epoch_millis, midnight_ms
from surgewatch.operators.enrichment import filter_usable_events
from surgewatch.operators.rules import RuleBook
from surgewatch.plans.workspace import create_temp_path
from surgewatch.schemas import (
    ALERT_COLUMNS,
    EPISODE_COLUMNS,
    EVENTS_SCHEMA,
    TABLE_SCHEMAS,
)
from surgewatch.settings import Settings
from surgewatch.sinks.alerts import alert_table, control_table
from surgewatch.sinks.folders import BatchFolder
from surgewatch.sinks.reports import report_invalid_rules
from surgewatch.sources.warehouse import Warehouse
from surgewatch.streaming.aggregates import DistinctEventStream, WindowCountStream
from surgewatch.streaming.detector import (
    BACKFILL,
    BreachStream,
    LoadedRules,
    make_static_rule_loader,
)
from surgewatch.streaming.ingest import ingest_records
from surgewatch.streaming.latest_controls import track_latest_controls
from surgewatch.streaming.replay import Feed, replay_in_chunks
from surgewatch.streaming.routing import (
    count_stale_routes,
    make_arrival_time_rule_loader,
)
from surgewatch.streaming.rule_state import LIVE_ALERTS_SCHEMA


def stream_bus_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the bus stream into event and quarantine tables, and summarize the records by shard and outcome."""
    folder = create_temp_path(spark, "bus-ingest")
    records, feed = _replay_table(Warehouse(spark, data_dir), "bus_records", folder)
    landing = ingest_records(records, folder, feed)
    accepted = landing.events.read().withColumn("outcome", F.lit("ok"))
    return (
        accepted.unionByName(landing.quarantine.read(), allowMissingColumns=True)
        .groupBy("shard_id", "outcome")
        .agg(
            F.count("*").alias("record_total"),
            F.max("record_no").alias("last_record_no"),
            F.min("time_ms").alias("first_ms"),
            F.max("time_ms").alias("last_ms"),
        )
    )


def stream_tumbling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit event counts per rule as each ten-minute tumbling window closes, dropping late events."""
    warehouse = Warehouse(spark, data_dir)
    folder = create_temp_path(spark, "window-counts")
    events, feed = _replay_table(warehouse, "in_events", folder)
    stream = WindowCountStream(events, folder, warehouse.rules)
    stream.run(feed)
    return stream.written()


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the bus stream so that producer retries do not inflate event rates."""
    folder = create_temp_path(spark, "distinct-events")
    records, feed = _replay_table(Warehouse(spark, data_dir), "bus_records", folder)
    stream = DistinctEventStream(records, folder)
    stream.run(feed)
    return stream.written().withColumnRenamed("seq_no", "record_no")


def stream_breach_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay history through the streaming detector in event-time order, reproducing the batch job's alerts."""
    warehouse = Warehouse(spark, data_dir)
    folder = create_temp_path(spark, "history-replay")
    events, feed = _replay_table(
        warehouse, "in_events", folder, F.expr("coalesce(time_ms, 0)")
    )
    alert_sink = alert_table(spark, f"{folder}/alerts")
    # Drop the arrival order so that no event can cause another in the same micro-batch to be treated as late.
    unordered_events = events.drop("arrived_at", "seq_no")
    BreachStream(
        unordered_events, folder, make_static_rule_loader(warehouse.rules), [alert_sink]
    ).run(feed)
    return alert_sink.folder.read().select(*ALERT_COLUMNS)


def stream_control_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write to an alert sink and a control sink from one detector, suppressing rules with an open breach."""
    warehouse = Warehouse(spark, data_dir)
    folder = create_temp_path(spark, "two-sinks")
    events, feed = _replay_table(warehouse, "in_events", folder)
    alert_sink = alert_table(spark, f"{folder}/alerts")
    control_sink = control_table(spark, f"{folder}/controls")
    load_rules = make_static_rule_loader(warehouse.rules, warehouse.active_controls())
    BreachStream(events, folder, load_rules, [alert_sink, control_sink]).run(feed)
    starts = alert_sink.folder.read().selectExpr(
        "rule_id", "level_no AS breach_level", "start_ms AS alert_start_ms"
    )
    return control_sink.folder.read().join(starts, ["rule_id", "breach_level"], "left")


def stream_breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect breaches on a stream with a one-day state TTL, after which a rule can fire again."""
    warehouse = Warehouse(spark, data_dir)
    folder = create_temp_path(spark, "episodes")
    events, feed = _replay_table(warehouse, "in_events", folder)
    alert_sink = alert_table(spark, f"{folder}/alerts")
    load_rules = make_static_rule_loader(warehouse.rules)
    BreachStream(events, folder, load_rules, [alert_sink], Settings(ttl_ms=DAY_MS)).run(
        feed
    )
    return alert_sink.folder.read().select(*EPISODE_COLUMNS)


def breach_job_restart(
    spark: SparkSession, data_dir: str, restart_day: date = date(2025, 3, 4)
) -> DataFrame:
    """Stop the streaming detector at the start of `restart_day`, with open windows and breaches, then resume it."""
    warehouse = Warehouse(spark, data_dir)
    folder = create_temp_path(spark, "restart")
    source = BatchFolder(spark, f"{folder}/inbox", EVENTS_SCHEMA)
    alert_sink = alert_table(spark, f"{folder}/alerts")
    control_sink = control_table(spark, f"{folder}/controls")
    arrived_ms = epoch_millis("arrived_at")

    def run_detector(
        arrival_filter: Column, min_chunks: int, end_of_input: bool
    ) -> None:
        feed = replay_in_chunks(
            warehouse.table("in_events").filter(arrival_filter),
            source,
            arrived_ms,
            min_chunks,
        )
        load_rules = make_static_rule_loader(warehouse.rules)
        BreachStream(
            source.stream(), folder, load_rules, [alert_sink, control_sink]
        ).run(feed, end_of_input)

    run_detector(
        arrived_ms < midnight_ms(restart_day), min_chunks=1, end_of_input=False
    )
    run_detector(
        arrived_ms >= midnight_ms(restart_day), min_chunks=2, end_of_input=True
    )
    return alert_sink.folder.read().select(*ALERT_COLUMNS)


def stream_refreshed_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route a stream using a lookup table refreshed hourly, and count the events routed by a stale version."""
    warehouse = Warehouse(spark, data_dir)
    folder = create_temp_path(spark, "routing")
    events, feed = _replay_table(warehouse, "in_events", folder)
    return count_stale_routes(
        filter_usable_events(events), warehouse.rule_tables, folder, feed
    )


def stream_rule_reload_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect breaches while new rules and mappings are added to the store, taking effect on the hour."""
    warehouse = Warehouse(spark, data_dir)
    folder = create_temp_path(spark, "rule-reload")
    events, feed = _replay_table(warehouse, "in_events", folder)
    alert_sink = alert_table(spark, f"{folder}/alerts")
    # The store is reloaded every micro-batch; each row's timestamp determines the hour it takes effect.
    load_rules = make_arrival_time_rule_loader(warehouse.rule_tables)
    BreachStream(events, folder, load_rules, [alert_sink], Settings(refresh_ms=0)).run(
        feed
    )
    return alert_sink.folder.read().select(*ALERT_COLUMNS)


def stream_rule_edit_breaches(
    spark: SparkSession,
    data_dir: str,
    draft_day: date = date(2025, 3, 4),
    stored_day: date = date(2025, 3, 7),
) -> DataFrame:
    """Detect breaches while the entire rule set is replaced twice, including during open breaches.

    The job starts with a pilot rule set containing only level 0 of the stored rules. It switches to the draft
    files at noon on `draft_day`, then to the full stored rules at noon on `stored_day`.
    """
    warehouse = Warehouse(spark, data_dir)
    folder = create_temp_path(spark, "rule-edits")
    draft_ms, stored_ms = (
        midnight_ms(day) + 12 * HOUR_MS for day in (draft_day, stored_day)
    )

    def load_rules(arrived_ms: int) -> LoadedRules:
        rules = (
            warehouse.draft_rules()
            if draft_ms <= arrived_ms < stored_ms
            else warehouse.rules
        )
        report_invalid_rules(rules, folder)
        if arrived_ms < draft_ms:
            pilot_rules = RuleBook(
                rules.mappings,
                rules.levels.rows.withColumn("levels", F.slice("levels", 1, 1)),
            )
            return LoadedRules.of(pilot_rules, name="pilot", valid_until_ms=draft_ms)
        if arrived_ms < stored_ms:
            return LoadedRules.of(rules, name="draft", valid_until_ms=stored_ms)
        return LoadedRules.of(rules, name="stored")

    events, feed = _replay_table(warehouse, "in_events", folder)
    alert_sink = alert_table(spark, f"{folder}/alerts", LIVE_ALERTS_SCHEMA)
    BreachStream(events, folder, load_rules, [alert_sink]).run(feed)
    return alert_sink.folder.read().select(*ALERT_COLUMNS, "rule_set")


def backfill_handover_job(
    spark: SparkSession, data_dir: str, go_live: date = date(2025, 3, 5)
) -> DataFrame:
    """Backfill events that arrived before `go_live` in batch, then start streaming from the saved state."""
    warehouse = Warehouse(spark, data_dir)
    folder = create_temp_path(spark, "handover")
    source = BatchFolder(spark, f"{folder}/inbox", EVENTS_SCHEMA)
    alert_sink = alert_table(spark, f"{folder}/alerts", LIVE_ALERTS_SCHEMA)
    control_sink = control_table(spark, f"{folder}/controls")
    events = warehouse.table("in_events")
    arrived_ms = epoch_millis("arrived_at")

    def build_detector() -> BreachStream:
        return BreachStream(
            source.stream(),
            folder,
            make_static_rule_loader(warehouse.rules),
            [alert_sink, control_sink],
        )

    build_detector().backfill(events.filter(arrived_ms < midnight_ms(go_live)))
    build_detector().run(
        replay_in_chunks(
            events.filter(arrived_ms >= midnight_ms(go_live)),
            source,
            arrived_ms,
            min_pieces=2,
        )
    )
    phase = F.when(F.col("input_batch") == BACKFILL, "backfill").otherwise("live")
    return alert_sink.folder.read().select(*ALERT_COLUMNS, phase.alias("phase"))


def stream_latest_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each rule's latest breach and highest level from the control log."""
    folder = create_temp_path(spark, "latest-controls")
    records, feed = _replay_table(
        Warehouse(spark, data_dir),
        "control_records",
        folder,
        epoch_millis("emitted_at"),
    )
    return track_latest_controls(records, folder, feed).read()


def _replay_table(
    warehouse: Warehouse, table: str, folder: str, order: Column | None = None
) -> tuple[DataFrame, Feed]:
    """Return a streaming DataFrame for `table` and the feed that populates it, in arrival order by default."""
    source = BatchFolder(warehouse.spark, f"{folder}/inbox", TABLE_SCHEMAS[table])
    order = epoch_millis("arrived_at") if order is None else order
    return source.stream(), replay_in_chunks(warehouse.table(table), source, order)
