"""Enrich events with their rule, and diagnose unmapped sources."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.operators.rules import RuleBook
from surgewatch.plans.lookup import Lookup
from surgewatch.schemas import MAX_TIME_MS, UNDEFINED_RULE_ID

IS_USABLE = f"eoi_id IS NOT NULL AND time_ms BETWEEN 1 AND {MAX_TIME_MS}"


def filter_usable_events(events: DataFrame) -> DataFrame:
    """Return the events with a non-null source ID and an event time in the valid range."""
    return events.filter(IS_USABLE)


def with_rule(events: DataFrame, rules: RuleBook) -> DataFrame:
    """Add each event's `rule_id`, and drop events that are not mapped to a valid rule."""
    return rules.owners.join_to(events, spread_by="time_ms").select(
        *events.columns, "rule_id"
    )


def enrich(events: DataFrame, rules: RuleBook, open_controls: DataFrame) -> DataFrame:
    """Add each event's rule, levels and open breach, filling missing values with defaults."""
    # Build a single per-source lookup first, so that the events are joined only once.
    per_rule = rules.levels.rows.join(
        open_controls.select("rule_id", "breach_start", "breach_level"),
        "rule_id",
        "left",
    )
    per_source = Lookup(per_rule, ["rule_id"]).join_to(
        rules.ownership().drop("claimants"), spread_by="eoi_id"
    )
    source_lookup = Lookup(per_source, ["eoi_id"])
    return source_lookup.join_to(events, "left", spread_by="time_ms").selectExpr(
        *events.columns,
        f"coalesce(rule_id, '{UNDEFINED_RULE_ID}') AS rule_id",
        "coalesce(levels, array()) AS levels",
        "coalesce(breach_start, -1) AS breach_start",
        "coalesce(breach_level, -1) AS breach_level",
        "coalesce(breach_level, -1) > -1 AS breached",
    )


def find_unmapped_sources(events: DataFrame, rules: RuleBook) -> DataFrame:
    """Return the sources not mapped to a valid rule, with their event count, time range and likely `reason`."""
    # Case-fold ASCII letters only: upper() would also match IDs that differ in non-ASCII letters.
    normalised_id = F.translate(
        F.trim("eoi_id"), string.ascii_lowercase, string.ascii_uppercase
    ).alias("folded_id")
    mapped_ids = rules.mappings.select("eoi_id").distinct()
    similar_ids = Lookup(
        mapped_ids.select(normalised_id, F.lit(True).alias("similar")).distinct(),
        ["folded_id"],
    )
    unmapped = (
        events.groupBy("eoi_id")
        .agg(
            F.count("*").alias("event_total"),
            F.min("time_ms").alias("first_ms"),
            F.max("time_ms").alias("last_ms"),
        )
        .join(rules.ownership(), "eoi_id", "left_anti")
        .join(mapped_ids.withColumn("listed", F.lit(True)), "eoi_id", "left")
        .select("*", normalised_id)
    )
    return similar_ids.join_to(unmapped, "left", costly=True).selectExpr(
        "eoi_id",
        "event_total",
        "first_ms",
        "last_ms",
        "CASE WHEN listed THEN 'invalid_rule' WHEN similar THEN 'misspelt' ELSE 'unknown' END AS reason",
    )
