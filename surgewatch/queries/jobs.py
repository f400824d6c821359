"""End-to-end jobs, run over the archived inputs from source to sinks."""

from collections.abc import Mapping
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.functions.times import epoch_millis, midnight_ms
from surgewatch.jobs.backfill import backfill, repair_alerts, store_alerts
from surgewatch.jobs.control_log import get_open_levels
from surgewatch.jobs.daily import DailyDetection, filter_events_by_day
from surgewatch.jobs.database import close_older_breaches, build_database_job
from surgewatch.jobs.detection import DetectionJob
from surgewatch.jobs.profiles import load_profile
from surgewatch.operators.enrichment import with_rule
from surgewatch.operators.episodes import replay_lifecycle
from surgewatch.operators.lateness import WindowClosings
from surgewatch.plans.workspace import checkpoint, create_temp_path
from surgewatch.schemas import ALERT_COLUMNS, BUS_RECORDS_SCHEMA, EPISODE_COLUMNS
from surgewatch.sinks.folders import BatchFolder
from surgewatch.sinks.messages import decode_alerts
from surgewatch.sinks.reports import write_report
from surgewatch.sources.archive import restore_documents, restore_line_files
from surgewatch.sources.warehouse import Warehouse
from surgewatch.streaming.replay import replay_in_chunks
from surgewatch.streaming.rule_state import LIVE_ALERTS_SCHEMA


def bus_breach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the stream of raw bus records, publishing alerts and storing controls."""
    warehouse = Warehouse(spark, data_dir)
    job = _run_bus_replay(warehouse, "bus")
    # State never expires in this job, so a rule has at most one new control.
    controls = (
        job.sinks["controls"]
        .store.read()
        .join(warehouse.table("stored_controls"), "control_id", "left_anti")
    )
    alerts = decode_alerts(job.sinks["alerts"].folder.read())
    return alerts.join(controls, "rule_id", "left").select(
        *ALERT_COLUMNS, "breach_start"
    )


def live_breach_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived bus records through the long-running service, and return its alerts and their controls.

    The replay runs on arrival time, so it covers reloads, expirations, closures and repeat episodes. The service
    is then stopped with its last windows still open, so it can resume.
    """
    warehouse = Warehouse(spark, data_dir)
    job = _run_bus_replay(warehouse, "live", end_of_input=False, logged=True)
    return _join_logged_alerts_with_controls(job, warehouse).select(
        *EPISODE_COLUMNS, "control_status"
    )


def stream_breach_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live service to the end of its input, and return when each level fired and its breach was closed."""
    warehouse = Warehouse(spark, data_dir)
    alerts = _join_logged_alerts_with_controls(
        _run_bus_replay(warehouse, "live", logged=True), warehouse
    )
    columns = (
        "rule_id",
        "episode_no",
        "level_no",
        "start_ms",
        "end_ms",
        "breach_start",
        "fired_ms",
    )
    return alerts.select(*columns, epoch_millis("closed_at").alias("closed_ms"))


def slowest_shard_breach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bus job with windows that wait for the slowest shard, and count the events that still arrive late."""
    warehouse = Warehouse(spark, data_dir)
    # Shards normally come from the topic configuration; for an archive, infer them from the records.
    shards = sorted(
        row.shard_id
        for row in warehouse.table("bus_records")
        .select("shard_id")
        .distinct()
        .collect()
    )
    job = _run_bus_replay(warehouse, "bus", logged=True, shards=shards)
    late_df = job.stream().late_events.read()
    write_report(
        late_df.groupBy("shard_id").agg(F.count("*").alias("late_total")),
        job.output,
        "late_events_by_shard",
    )
    late_totals = with_rule(late_df, warehouse.rules).groupBy("rule_id").count()
    alerts = job.sinks["log"].folder.read().join(late_totals, "rule_id", "left")
    columns = ("rule_id", "level_no", "start_ms", "end_ms")
    return alerts.selectExpr(
        *columns,
        "closing_seq_no AS closing_record_no",
        "coalesce(count, 0) AS late_total",
    )


def database_breach_job(
    spark: SparkSession,
    data_dir: str,
    jdbc_options: Mapping[str, str] | None = None,
    cut: date = date(2025, 3, 6),
) -> DataFrame:
    """Process the events before and after `cut` in two runs on one control store, applying closures in between.

    Returns every level of every control, with the run that added it. Without `jdbc_options`, copies of the
    warehouse's control tables are used instead of a database.
    """
    warehouse = Warehouse(spark, data_dir)
    output = create_temp_path(spark, "database-job")
    cut_ms = midnight_ms(cut)
    first_job = build_database_job(warehouse, output, jdbc_options, until_ms=cut_ms)
    store = first_job.sinks["controls"].store
    level_keys = ["control_id", "breach_level"]
    stored_ids = checkpoint(
        store.read().selectExpr("control_id", "control_id AS stored_id")
    )

    def snapshot_levels(run_no: int) -> DataFrame:
        return checkpoint(
            store.levels.read().select(*level_keys, F.lit(run_no).alias("run_no"))
        )

    snapshots = snapshot_levels(0)
    first_job.run()
    snapshots = snapshots.union(snapshot_levels(1))
    close_older_breaches(
        store,
        warehouse.table("breach_closures").filter(epoch_millis("closed_at") < cut_ms),
    )
    build_database_job(warehouse, output, jdbc_options, from_ms=cut_ms).run()
    levels = (
        snapshots.union(snapshot_levels(2))
        .groupBy(*level_keys)
        .agg(F.min("run_no").alias("run_no"))
    )
    controls = (
        store.read().join(stored_ids, "control_id", "left").fillna({"stored_id": -1})
    )
    return levels.join(controls, "control_id").select(
        "rule_id",
        "breach_start",
        "stored_id",
        "breach_level",
        "control_status",
        "run_no",
    )


def file_breach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate event files against rule and control files, writing alerts and control records as JSON Lines."""
    warehouse = Warehouse(spark, data_dir)
    temp_dir = create_temp_path(spark, "file-job")
    job = DetectionJob.from_profile(
        spark,
        "files",
        events=restore_line_files(warehouse.table("event_lines"), f"{temp_dir}/events"),
        rules=restore_documents(
            warehouse.table("definition_files"), f"{temp_dir}/rules"
        ),
        controls=restore_documents(
            warehouse.table("control_files"), f"{temp_dir}/controls"
        ),
        output=f"{temp_dir}/output",
    )
    job.run()
    alerts = job.sinks["alerts"].folder.read().toDF(*ALERT_COLUMNS)
    control_records = (
        job.sinks["controls"].folder.read().toDF("rule_id", "breach_start", "level_no")
    )
    return alerts.join(control_records, ["rule_id", "level_no"], "left").select(
        *ALERT_COLUMNS, "breach_start"
    )


def file_to_store_breach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate event files against the stored rules, then return the levels of the open controls."""
    warehouse = Warehouse(spark, data_dir)
    temp_dir = create_temp_path(spark, "file-to-store-job")
    events_path = restore_line_files(
        warehouse.table("event_lines"), f"{temp_dir}/events"
    )
    job = DetectionJob.from_profile(
        spark,
        "files_to_store",
        events=events_path,
        store=warehouse.folder,
        output=f"{temp_dir}/output",
    )
    job.run()
    return get_open_levels(job.sinks["controls"].store, *warehouse.control_tables())


def incremental_breach_job(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 3),
    last_day: date = date(2025, 3, 9),
) -> DataFrame:
    """Run detection in daily increments; the first run includes all earlier events, and the last all later ones."""
    warehouse = Warehouse(spark, data_dir)
    job = DailyDetection(spark, create_temp_path(spark, "daily"), warehouse.rules)
    for offset in range((last_day - first_day).days + 1):
        day = first_day + timedelta(days=offset)
        job.run(
            day,
            filter_events_by_day(
                warehouse.table("in_events"), day, day == first_day, day == last_day
            ),
        )
    return job.alerts.read().select(*ALERT_COLUMNS, "run_day")


def breach_lifecycle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the breach lifecycle: open, escalate, expire, suppress alerts until closed, and re-arm."""
    warehouse = Warehouse(spark, data_dir)
    open_controls = warehouse.active_controls().filter("breached")
    closures = warehouse.table("breach_closures")
    alerts = replay_lifecycle(
        warehouse.bundled_events(), warehouse.rules.levels, open_controls, closures
    )
    return store_alerts(alerts, create_temp_path(spark, "lifecycle")).select(
        *EPISODE_COLUMNS
    )


def late_event_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the alerts that the live job would emit, then correct them using late-arriving events."""
    warehouse = Warehouse(spark, data_dir)
    temp_dir = create_temp_path(spark, "repair")
    closings = WindowClosings(warehouse.events())
    backfill(closings.on_time(), warehouse.rules, temp_dir)
    return repair_alerts(warehouse.events(), closings.late(), warehouse.rules, temp_dir)


def _run_bus_replay(
    warehouse: Warehouse,
    name: str,
    *,
    end_of_input: bool = True,
    logged: bool = False,
    **settings: Any,
) -> DetectionJob:
    """Run a bus profile over the archived records; if `logged`, add a `log` sink with each alert's trigger details."""
    spark = warehouse.spark
    temp_dir = create_temp_path(warehouse.spark, f"{name}-job")
    bus = BatchFolder(spark, f"{temp_dir}/bus", BUS_RECORDS_SCHEMA)
    profile = load_profile(
        name,
        {
            "events": bus.create(),
            "store": warehouse.folder,
            "output": f"{temp_dir}/output",
        },
    )
    profile["settings"] |= settings
    if logged:
        profile["sinks"]["log"] = {"kind": "alert_table", "schema": LIVE_ALERTS_SCHEMA}
    job = DetectionJob(spark, profile)
    job.run(
        replay_in_chunks(
            warehouse.table("bus_records"), bus, epoch_millis("arrived_at")
        ),
        end_of_input,
    )
    return job


def _join_logged_alerts_with_controls(
    job: DetectionJob, warehouse: Warehouse
) -> DataFrame:
    """Left-join each logged alert to the control that the job stored for its breach."""
    controls = (
        job.sinks["controls"]
        .store.read()
        .join(warehouse.table("stored_controls"), "control_id", "left_anti")
    )
    return (
        job.sinks["log"]
        .folder.read()
        .join(controls, ["rule_id", "breach_start"], "left")
    )
