"""Controls: the records that track a rule's open breach and the levels it has reached."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.operators.rules import RuleBook
from surgewatch.schemas import STATUS_OPEN


def with_control_flags(controls: DataFrame) -> DataFrame:
    """Add `breached` and `is_first`; a `breach_level` of -1 means that the rule is not in breach."""
    return controls.selectExpr(
        "*", "breach_level > -1 AS breached", "breach_level = 0 AS is_first"
    )


def active_controls(controls: DataFrame, control_levels: DataFrame) -> DataFrame:
    """Return each rule's latest open control that has reached a level, with its highest level and control flags."""
    max_levels = control_levels.groupBy("control_id").agg(
        F.max("breach_level").alias("breach_level")
    )
    latest_open = (
        controls.filter(F.col("control_status") == STATUS_OPEN)
        .join(max_levels, "control_id")
        .groupBy("rule_id")
        .agg(
            F.expr(
                "max(struct(control_id, breach_start, breach_level, created_at)) AS control"
            )
        )
    )
    return with_control_flags(latest_open.select("rule_id", "control.*"))


def control_records(alerts: DataFrame) -> DataFrame:
    """Convert each alert to a control record (rule_id, breach_start, breach_level)."""
    return alerts.selectExpr("rule_id", "breach_start", "level_no AS breach_level")


def remaining_levels(rules: RuleBook, open_controls: DataFrame) -> DataFrame:
    """Return the levels above each rule's `open_level`, flagging the lowest as `is_next`."""
    min_level = F.min("level_no").over(Window.partitionBy("rule_id"))
    return (
        rules.level_rows()
        .join(
            open_controls.selectExpr("rule_id", "breach_level AS open_level"),
            "rule_id",
            "left",
        )
        .fillna({"open_level": -1})
        .filter("level_no > open_level")
        .withColumn("is_next", F.col("level_no") == min_level)
    )


def mark_suppressed(alerts: DataFrame, open_controls: DataFrame) -> DataFrame:
    """Flag whether each alert is suppressed by an open breach, and whether that hides an escalation."""
    open_breaches = open_controls.filter("breached").selectExpr(
        "rule_id", "control_id", "breach_level AS open_level"
    )
    return alerts.join(open_breaches, "rule_id", "left").selectExpr(
        "rule_id",
        "level_no",
        "start_ms",
        "end_ms",
        "control_id IS NOT NULL AS suppressed",
        "control_id",
        "open_level",
        "coalesce(level_no > open_level, false) AS hides_escalation",
    )


def latest_states(states: DataFrame) -> DataFrame:
    """Aggregate (rule_id, breach_start, breach_level, since_ms) rows to the latest state of each rule.

    The latest state is the highest level of the latest breach, with the time it was first reported. The aggregation
    is idempotent and order-independent, so it can be applied incrementally to its own result plus new rows.
    """
    return (
        states.groupBy("rule_id")
        .agg(
            F.expr(
                "max(struct(breach_start, breach_level, -since_ms AS earliness)) AS state"
            )
        )
        .selectExpr(
            "rule_id",
            "state.breach_start",
            "state.breach_level",
            "-state.earliness AS since_ms",
        )
    )
