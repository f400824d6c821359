"""Queries for tuning rules and settings: what-if comparisons, headroom, calibration and ML models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.functions.times import midnight_ms
from surgewatch.models import escalation, forecast
from surgewatch.operators import comparison, loads
from surgewatch.operators.tuning import tune_counts
from surgewatch.plans.workspace import create_temp_path
from surgewatch.settings import DEFAULT_WINDOW_MS
from surgewatch.sinks.reports import write_report
from surgewatch.sources.warehouse import Warehouse

NARROW_WINDOW_MS = 3_000
COUNT_SCALES_PCT = (50, 100, 150, 200, 400)
BURST_BUDGET = 3


def duplicate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the alerts that are caused, shifted or suppressed by duplicate events."""
    warehouse = Warehouse(spark, data_dir)
    return comparison.duplicate_impact(
        warehouse.bundled_events(), warehouse.rules.levels
    )


def window_size_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the alerts that differ between ten-minute and three-second windows."""
    warehouse = Warehouse(spark, data_dir)
    events = warehouse.bundled_events()
    levels = warehouse.rules.levels
    return comparison.window_size_impact(
        events, levels, DEFAULT_WINDOW_MS, NARROW_WINDOW_MS
    )


def shadowed_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the alerts that differ because a rule's source mappings are shadowed by another rule."""
    warehouse = Warehouse(spark, data_dir)
    return comparison.shadowed_alerts(warehouse.events(), warehouse.rules)


def rule_change_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the draft rule files, comparing alert volume per rule against the stored rules."""
    warehouse = Warehouse(spark, data_dir)
    return comparison.backtest(
        warehouse.events(), warehouse.rules, warehouse.draft_rules()
    )


def sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rule and event time, count the events in a trailing window of the level 0 duration."""
    trailing_loads = loads.compute_trailing_loads(
        Warehouse(spark, data_dir).timeline(), first_level_only=True
    )
    return trailing_loads.selectExpr(
        "rule_id",
        "time_ms",
        "load AS trailing_total",
        "load >= event_count AS over_limit",
    )


def level_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how close each level of each rule came to its threshold."""
    warehouse = Warehouse(spark, data_dir)
    return loads.compute_headroom(warehouse.timeline(), warehouse.rules.level_rows())


def level_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each rule would be in breach with a lower or higher level 0 count threshold."""
    warehouse = Warehouse(spark, data_dir)
    return loads.sweep_count_thresholds(
        warehouse.timeline(), warehouse.rules.level_rows(), COUNT_SCALES_PCT
    )


def approx_level_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each level's load percentiles, for calibrating its count threshold."""
    return loads.load_percentiles(Warehouse(spark, data_dir).timeline())


def alert_budget_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each rule's most sensitive level 0 count threshold that produces at most three bursts."""
    return tune_counts(Warehouse(spark, data_dir).timeline(), BURST_BUDGET)


def escalation_prediction(
    spark: SparkSession, data_dir: str, held_out_from: date = date(2025, 3, 8)
) -> DataFrame:
    """Train a breach escalation model on episodes before `held_out_from`, and score the rest as a holdout set."""
    warehouse = Warehouse(spark, data_dir)
    folder = create_temp_path(spark, "escalation")
    features = escalation.build_episode_features(
        warehouse.bundled_events(), warehouse.rules.levels
    )
    is_held_out = F.col("moment_ms") >= midnight_ms(held_out_from)
    model_path = f"{folder}/model"
    trained = escalation.train(features.filter(~is_held_out), model_path)
    predictions = escalation.score(
        features.filter(is_held_out), model_path if trained else None
    )
    write_report(escalation.evaluate_predictions(predictions), folder, "quality")
    return predictions.select(
        "rule_id", "episode_no", "breach_start", "escalated", "probability"
    )


def rule_rate_forecast(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2025, 3, 9),
    training_days: int = 6,
) -> DataFrame:
    """Forecast each rule's hourly event counts for `day` from the preceding days, and include the actual counts."""
    forecasts = forecast.forecast_day(
        Warehouse(spark, data_dir).mapped_events(), day, training_days
    )
    write_report(
        forecast.evaluate_forecasts(forecasts),
        create_temp_path(spark, "forecast"),
        "quality",
    )
    return forecasts.drop("mean_rate")
