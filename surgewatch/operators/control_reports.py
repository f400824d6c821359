"""Reports on the control tables: data quality issues, escalation and the most frequently breached rules."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.functions.times import millis_between
from surgewatch.plans.lookup import Lookup
from surgewatch.plans.quantiles import compute_percentiles
from surgewatch.plans.workspace import checkpoint
from surgewatch.schemas import STATUS_CLOSED, STATUS_OPEN

FINDINGS = {
    "no_levels": "has_level_zero IS NULL",
    "no_level_zero": "NOT has_level_zero",
    "unknown_level": "has_unknown_level",
    "duplicate": "control_id > first_copy_id",
    "superseded": f"control_status = '{STATUS_OPEN}' AND control_id < newest_open_id",
    "odd_status": f"control_status NOT IN ('{STATUS_OPEN}', '{STATUS_CLOSED}')",
}


def audit_controls(
    controls: DataFrame, control_levels: DataFrame, level_rows: DataFrame
) -> DataFrame:
    """Return (control_id, finding, rule_id) rows for data quality issues caused by replays and manual edits."""
    known_levels = level_rows.selectExpr(
        "rule_id", "level_no AS breach_level", "true AS known"
    )
    reached_levels = Lookup(
        controls.select("control_id", "rule_id"), ["control_id"]
    ).join_to(control_levels)
    level_checks = (
        Lookup(known_levels, ["rule_id", "breach_level"])
        .join_to(reached_levels, "left")
        .groupBy("control_id")
        .agg(
            F.expr("bool_or(breach_level = 0) AS has_level_zero"),
            F.expr("bool_or(known IS NULL) AS has_unknown_level"),
        )
    )
    duplicates = (
        controls.groupBy("rule_id", "breach_start")
        .agg(F.min("control_id").alias("first_copy_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    latest_open = (
        controls.filter(F.col("control_status") == STATUS_OPEN)
        .groupBy("rule_id")
        .agg(F.max("control_id").alias("newest_open_id"))
    )
    enriched = Lookup(duplicates, ["rule_id", "breach_start"]).join_to(controls, "left")
    enriched = (
        Lookup(latest_open, ["rule_id"])
        .join_to(enriched, "left")
        .join(level_checks, "control_id", "left")
    )
    findings_sql = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in FINDINGS.items()
    )
    return enriched.selectExpr(
        "control_id",
        f"explode(array_compact(array({findings_sql}))) AS finding",
        "rule_id",
    )


def escalation_funnel(controls: DataFrame, control_levels: DataFrame) -> DataFrame:
    """Count the controls that reached, stopped at or skipped to each level per month, with the median wait time."""
    group_keys = ["month_start", "breach_level"]
    max_levels = control_levels.groupBy("control_id").agg(
        F.max("breach_level").alias("top_level")
    )
    openings = controls.select(
        "control_id", _month_start(), F.col("created_at").alias("opened_at")
    )
    next_levels = control_levels.selectExpr(
        "control_id", "breach_level + 1L AS breach_level", "true AS stepped"
    )
    reached = Lookup(openings.join(max_levels, "control_id"), ["control_id"]).join_to(
        control_levels.join(next_levels, ["control_id", "breach_level"], "left")
    )
    reached = checkpoint(
        reached.withColumn("wait_ms", millis_between("opened_at", "created_at"))
    )
    totals = reached.groupBy(*group_keys).agg(
        F.expr("count(*) AS reached"),
        F.expr("count_if(breach_level = top_level) AS stopped"),
        F.expr("count_if(breach_level > 0 AND stepped IS NULL) AS jumped"),
    )
    return totals.join(
        compute_percentiles(
            reached, group_keys, "wait_ms", {"median_wait_ms": 50}
        ).drop("total"),
        group_keys,
    )


def top_rules_by_breaches(
    controls: DataFrame, control_levels: DataFrame, rules_df: DataFrame, top_n: int
) -> DataFrame:
    """Return each month's `top_n` rules, ranked by distinct breaches and then by escalated breaches."""
    escalated = (
        control_levels.filter("breach_level > 0")
        .selectExpr("control_id", "true AS escalated")
        .distinct()
    )
    rank_window = Window.partitionBy("month_start").orderBy(
        F.desc("breaches"), F.desc("escalated"), "rule_id"
    )
    # Spark optimises the row_number filter into a per-task top-k, which avoids a full sort of each month.
    return (
        controls.join(escalated, "control_id", "left")
        .groupBy(_month_start(), "rule_id", "breach_start")
        .agg(F.bool_or("escalated").alias("escalated"))
        .groupBy("month_start", "rule_id")
        .agg(F.count("*").alias("breaches"), F.count_if("escalated").alias("escalated"))
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(f"rank_no <= {top_n}")
        .join(rules_df, "rule_id", "left")
        .select(
            "month_start", "rank_no", "rule_id", "rule_desc", "breaches", "escalated"
        )
    )


def _month_start() -> Column:
    return F.expr("trunc(CAST(created_at AS date), 'month') AS month_start")
