"""Route streaming events to rules, picking up rule changes without a restart."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.functions.times import HOUR_MS
from surgewatch.operators.rule_history import route_as_of_arrival
from surgewatch.operators.rules import RuleBook, is_valid
from surgewatch.plans.lookup import Lookup
from surgewatch.schemas import UNDEFINED_RULE_ID
from surgewatch.sinks.folders import BatchFolder
from surgewatch.streaming.detector import LoadedRules, RuleLoader
from surgewatch.streaming.replay import Feed, for_each_batch

ROUTING_COUNTS_SCHEMA = (
    "refresh_ms bigint, rule_id string, event_total bigint, stale_total bigint"
)

# Reads the current mappings and levels from the rule store, including their `created_at`.
StoreReader = Callable[[], tuple[DataFrame, DataFrame]]


def make_arrival_time_rule_loader(
    read_store: StoreReader, refresh_ms: int = HOUR_MS
) -> RuleLoader:
    """Return a rule loader for the detector that routes each event as of its arrival time."""

    def load_rules(arrived_ms: int) -> LoadedRules:
        mappings, level_rows = read_store()
        rule_book = RuleBook.from_tables(mappings, level_rows)
        # A rule that was valid when an event arrived may since have become invalid. Invalid rules are far fewer
        # than valid ones, so an anti join against them rarely needs a shuffle.
        invalid_rules = Lookup(
            rule_book.rule_levels.filter(~is_valid()).select("rule_id"), ["rule_id"]
        )

        def route_events(events: DataFrame) -> DataFrame:
            routed = route_as_of_arrival(events, mappings, level_rows, refresh_ms)
            return invalid_rules.join_to(
                routed.filter(F.col("rule_id") != UNDEFINED_RULE_ID),
                "left_anti",
                spread_by="time_ms",
            )

        return replace(LoadedRules.of(rule_book), route=route_events)

    return load_rules


def count_stale_routes(
    events: DataFrame,
    read_store: StoreReader,
    folder: str,
    feed: Feed = (),
    refresh_ms: int = HOUR_MS,
) -> DataFrame:
    """Count routed events per reload and rule, and how many of them the current store would route differently.

    The store is reread for every micro-batch. Each batch appends partial counts, which are summed in the result.
    """
    counts = BatchFolder(
        events.sparkSession, f"{folder}/routing_counts", ROUTING_COUNTS_SCHEMA
    )

    def count_batch(batch_df: DataFrame, batch_name: str) -> None:
        mappings, level_rows = read_store()
        routed = route_as_of_arrival(batch_df, mappings, level_rows, refresh_ms)
        with_current_rule = RuleBook.from_tables(mappings, level_rows).owners.join_to(
            routed.withColumnRenamed("rule_id", "routed_id"), "left"
        )
        totals = with_current_rule.groupBy("refresh_ms", "routed_id").agg(
            F.count("*").alias("event_total"),
            F.expr(
                f"count_if(routed_id <> coalesce(rule_id, '{UNDEFINED_RULE_ID}')) AS stale_total"
            ),
        )
        counts.append(totals.withColumnRenamed("routed_id", "rule_id"), batch_name)

    for_each_batch(events, count_batch, f"{folder}/checkpoint", feed)
    return (
        counts.read()
        .groupBy("refresh_ms", "rule_id")
        .agg(
            F.sum("event_total").alias("event_total"),
            F.sum("stale_total").alias("stale_total"),
        )
    )
