"""Forecast each rule's hourly event counts from its daily seasonality.

A forecast is the rule's mean rate times an hour-of-day factor. A single rule's hourly counts are dominated by
one-off bursts, so its factors are shrunk towards the global seasonal profile. Their weight depends on how far
their deviation from that profile exceeds the rule's day-to-day noise.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.functions.times import DAY_MS, HOUR_MS, midnight_ms
from surgewatch.plans.lookup import Lookup
from surgewatch.plans.workspace import checkpoint

# Reserve some weight for the global seasonal profile so that no forecast is 0.
MAX_OWN_WEIGHT = 0.95


def forecast_day(events: DataFrame, day: date, training_days: int) -> DataFrame:
    """Forecast the 24 UTC hours of `day` for every rule with events in the preceding `training_days`.

    Returns:
        Rows (rule_id, hour_start_ms, actual_total, forecast, mean_rate). Events on `day` itself are used
        only for `actual_total`.
    """
    if training_days < 2:
        raise ValueError("telling rhythm from noise takes at least two training days")
    training_start_ms = midnight_ms(day - timedelta(days=training_days))
    day_start_ms = midnight_ms(day)
    hourly_totals = (
        events.filter(
            f"time_ms >= {training_start_ms} AND time_ms < {day_start_ms + DAY_MS}"
        )
        .groupBy("rule_id", F.expr(f"time_ms div {HOUR_MS} AS hour_no"))
        .count()
        .selectExpr(
            "rule_id",
            "int(hour_no % 24) AS hour",
            f"if(hour_no < {day_start_ms // HOUR_MS}, double(count), 0) AS seen",
            f"if(hour_no < {day_start_ms // HOUR_MS}, 0, count) AS actual_total",
        )
        .groupBy("rule_id", "hour")
        .agg(
            F.expr(
                "struct(sum(seen) AS seen, sum(seen * seen) AS squares, sum(actual_total) AS actual) AS sums"
            )
        )
    )
    hourly_stats = checkpoint(
        hourly_totals.groupBy("rule_id")
        .agg(
            F.expr("map_from_entries(collect_list(struct(hour, sums))) AS by_hour"),
            F.expr(f"sum(sums.seen) / {24 * training_days} AS mean_rate"),
        )
        .filter("mean_rate > 0")
        .selectExpr("*", "explode(sequence(0, 23)) AS hour")
        .selectExpr(
            "rule_id",
            "hour",
            "mean_rate",
            f"coalesce(by_hour[hour].seen, 0) / {training_days} AS own_rate",
            f"coalesce(by_hour[hour].squares, 0) / {training_days} AS mean_square",
            "coalesce(by_hour[hour].actual, 0) AS actual_total",
        )
    )
    # Rules are weighted equally in the global profile. Additive smoothing keeps hours with no events above 0.
    seasonality = hourly_stats.groupBy("hour").agg(
        F.expr("(sum(own_rate / mean_rate) + 1) / (count(*) + 1) AS factor")
    )
    rule_window = Window.partitionBy("rule_id")
    noise = F.sum(
        F.expr(f"(mean_square - own_rate * own_rate) / {training_days - 1}")
    ).over(rule_window)
    deviation = F.sum(F.expr("pow(own_rate - shared_rate, 2)")).over(rule_window)
    return (
        Lookup(seasonality, ["hour"])
        .join_to(hourly_stats)
        .withColumn("shared_rate", F.expr("mean_rate * factor"))
        .withColumn(
            "weight",
            F.least(
                F.greatest(1 - F.try_divide(noise, deviation), F.lit(0)),
                F.lit(MAX_OWN_WEIGHT),
            ),
        )
        .selectExpr(
            "rule_id",
            f"{day_start_ms}L + hour * {HOUR_MS} AS hour_start_ms",
            "actual_total",
            # Casting to single precision removes floating-point differences caused by summation order.
            "double(float(weight * own_rate + (1 - weight) * shared_rate)) AS forecast",
            "mean_rate",
        )
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute the Poisson deviance of the forecasts and of a per-rule mean rate baseline, and their ratio."""

    def build_deviance_sql(expected_col: str) -> str:
        log_term = (
            f"if(actual_total > 0, actual_total * ln(actual_total / {expected_col}), 0)"
        )
        return f"2 * sum({log_term} - actual_total + {expected_col})"

    return forecasts.selectExpr(
        "count(*) AS forecasts",
        f"{build_deviance_sql('forecast')} AS deviance",
        f"{build_deviance_sql('mean_rate')} AS flat_deviance",
    ).withColumn("deviance_ratio", F.try_divide("deviance", "flat_deviance"))
