"""Batch detection runs that share rules and controls through a SQL database."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.functions.times import epoch_millis
from surgewatch.jobs.detection import DetectionJob
from surgewatch.schemas import STATUS_OPEN
from surgewatch.sinks.control_store import ControlStore
from surgewatch.sources.warehouse import Warehouse


def build_database_job(
    warehouse: Warehouse,
    output_dir: str,
    jdbc_options: Mapping[str, str] | None = None,
    **time_range_ms: int
) -> DetectionJob:
    """Build a job over the archived events in [`from_ms`, `until_ms`) that accounts for breaches from earlier runs.

    The database must contain the warehouse's four `stored_*` tables and generate control ids. Without
    `jdbc_options`, rules are read from the warehouse and writes go to copies of its control tables in `output_dir`.
    """

    def build_table_config(name: str) -> dict:
        if jdbc_options is None:
            return {"path": warehouse.path(name)}
        return {"format": "jdbc", "options": {**jdbc_options, "dbtable": name}}

    control_tables = {
        "controls": build_table_config("stored_controls"),
        "levels": build_table_config("stored_control_levels"),
    }
    store_config = {"kind": "control_store", "copy_of": control_tables}
    if jdbc_options is not None:
        store_config = {
            "kind": "control_database",
            "generated_ids": True,
            **control_tables,
        }
    events_config = {
        "table": {"path": warehouse.path("in_events")},
        "source_column": "eoi_id",
        "time_column": "time_ms",
    }
    profile = {
        "output": output_dir,
        "events": {"kind": "table", **events_config, **time_range_ms},
        "rules": {
            "kind": "tables",
            "mappings": build_table_config("stored_mappings"),
            "levels": build_table_config("stored_levels"),
        },
        "controls": {"kind": "sink", "name": "controls"},
        "sinks": {"alerts": {"kind": "alert_table"}, "controls": store_config},
    }
    return DetectionJob(warehouse.spark, profile)


def close_older_breaches(store: ControlStore, closures: DataFrame) -> None:
    """Close each open control whose breach started at or before its rule's latest closure request.

    Intended for runs over historical events, where controls are inserted long after operators resolved the breach.
    """
    requests = closures.dropna(subset=["closed_at"])
    latest_requests = requests.groupBy("rule_id").agg(
        F.max(F.struct("closed_at", "closure_id")).alias("request")
    )
    controls_to_close = (
        store.read()
        .filter(F.col("control_status") == STATUS_OPEN)
        .join(latest_requests, "rule_id")
    )
    controls_to_close = controls_to_close.filter(
        epoch_millis("request.closed_at") >= F.col("breach_start")
    )
    store.close_by_id(controls_to_close.select("control_id", "request.*"))
