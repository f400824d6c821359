"""Route events using a point-in-time view of the rule store, as of the last reload before each event arrived."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.functions.times import HOUR_MS, epoch_millis, next_reload, window_start
from surgewatch.operators.rules import is_valid
from surgewatch.plans.lookup import Lookup
from surgewatch.schemas import UNDEFINED_RULE_ID


def route_as_of_arrival(
    events: DataFrame,
    mappings: DataFrame,
    level_rows: DataFrame,
    refresh_ms: int = HOUR_MS,
) -> DataFrame:
    """Add `refresh_ms`, the last reload before `arrived_at`, and the `rule_id` in effect as of that reload.

    The rules visible at each reload are derived from the store's `created_at` columns, so the result is
    independent of processing time and batch boundaries.
    """
    arrivals = events.withColumn("arrived_ms", epoch_millis("arrived_at"))
    with_refresh = arrivals.select(
        *events.columns, window_start("arrived_ms", refresh_ms).alias("refresh_ms")
    )
    first_ms, last_ms = (
        with_refresh.agg(F.min("refresh_ms"), F.max("refresh_ms"))
        .fillna(0)
        .collect()[0]
    )
    valid_intervals = Lookup(_valid_spans(level_rows, refresh_ms), ["rule_id"])
    # Clip the intervals to these events' reload range, so a source's older mappings aggregate into one row.
    mapping_history = (
        valid_intervals.join_to(
            mappings.withColumn("mapped_ms", next_reload("created_at", refresh_ms))
        )
        .selectExpr(
            "eoi_id",
            "rule_id",
            f"greatest(from_ms, mapped_ms, {first_ms}) AS from_ms",
            f"least(until_ms, {last_ms + 1}) AS until_ms",
        )
        .filter("from_ms < until_ms")
        .groupBy("eoi_id", "from_ms", "until_ms")
        .agg(F.max("rule_id").alias("rule_id"))
        .groupBy("eoi_id")
        .agg(F.expr("collect_list(struct(from_ms, until_ms, rule_id)) AS claims"))
    )
    as_of = "if({0}.from_ms <= refresh_ms AND refresh_ms < {0}.until_ms, {0}.rule_id, NULL)".format
    # Fast path: most sources have a single mapping, which can be checked without allocating an array per event.
    rule_id_expr = f"if(size(claims) = 1, {as_of('get(claims, 0)')}, array_max(transform(claims, c -> {as_of('c')})))"
    return (
        Lookup(mapping_history, ["eoi_id"])
        .join_to(with_refresh, "left")
        .selectExpr(
            *with_refresh.columns,
            f"coalesce({rule_id_expr}, '{UNDEFINED_RULE_ID}') AS rule_id",
        )
    )


def _valid_spans(level_rows: DataFrame, refresh_ms: int) -> DataFrame:
    """Return the intervals (rule_id, from_ms, until_ms) in which the levels stored so far formed a valid rule."""
    return (
        level_rows.withColumn("seen_ms", next_reload("created_at", refresh_ms))
        .groupBy("rule_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(level_no, event_count, duration_ms, seen_ms))) AS stored"
            )
        )
        .withColumn("changes", F.expr("sort_array(array_distinct(stored.seen_ms))"))
        .selectExpr("*", "posexplode(changes) AS (index, from_ms)")
        .withColumn(
            "levels", F.expr("filter(stored, level -> level.seen_ms <= from_ms)")
        )
        .filter(is_valid())
        .selectExpr("rule_id", "from_ms", "get(changes, index + 1) AS until_ms")
    )
