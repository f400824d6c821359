"""Apply another detector's control log to the control tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.plans.lookup import Lookup
from surgewatch.schemas import STATUS_OPEN, TABLE_SCHEMAS
from surgewatch.sinks.control_store import ControlStore
from surgewatch.sinks.folders import BatchFolder


def apply_control_log(
    control_log: DataFrame, known_rules: DataFrame, store: ControlStore, output_dir: str
) -> None:
    """Apply a full or incremental control log, ordered by (emitted_at, log_no).

    Records whose rule is not in `known_rules` are written to `<output_dir>/quarantine` instead.
    """
    rule_lookup = Lookup(known_rules.select("rule_id"), ["rule_id"])
    quarantine = BatchFolder(
        control_log.sparkSession,
        f"{output_dir}/quarantine",
        TABLE_SCHEMAS["control_records"],
    )
    quarantine.append_new(rule_lookup.join_to(control_log, "left_anti"), ["log_no"])
    store.apply(
        rule_lookup.join_to(control_log, "left_semi").withColumn(
            "position", F.struct("emitted_at", "log_no")
        )
    )


def get_open_levels(
    store: ControlStore, old_controls: DataFrame, old_levels: DataFrame
) -> DataFrame:
    """Return the level rows of the store's open controls, compared against an earlier snapshot of its tables.

    `stored_id` is the control id if the control is in the snapshot, otherwise -1. `is_new` flags rows added since.
    """
    open_controls = (
        store.read()
        .filter(F.col("control_status") == STATUS_OPEN)
        .join(
            old_controls.selectExpr("control_id", "control_id AS stored_id"),
            "control_id",
            "left",
        )
        .selectExpr(
            "control_id",
            "rule_id",
            "breach_start",
            "coalesce(stored_id, -1) AS stored_id",
        )
    )
    old_level_keys = old_levels.selectExpr(
        "control_id", "breach_level", "true AS is_old"
    )
    return (
        Lookup(open_controls, ["control_id"])
        .join_to(store.levels.read())
        .join(old_level_keys, ["control_id", "breach_level"], "left")
        .selectExpr(
            "rule_id",
            "breach_start",
            "stored_id",
            "breach_level",
            "is_old IS NULL AS is_new",
        )
    )
