"""Compare sketch estimates with exact values and evaluate the ML models on held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from surgewatch.functions.times import DAY_MS, HOUR_MS, midnight_ms
from surgewatch.models import escalation, forecast
from surgewatch.queries import traffic, tuning
from surgewatch.sources.warehouse import Warehouse
from tests import expected
from tests.expected import (
    InMemoryWarehouse,
    group_by_key,
    to_epoch_micros,
    group_times_by_rule,
)
from tests.helpers import assert_same_rows

HELD_OUT_MS = midnight_ms(date(2025, 3, 8))
FORECAST_DAY = date(2025, 3, 9)


def assert_quantile(value, sorted_values, quantile, tolerance):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    rank_tolerance = tolerance * len(sorted_values) + 1
    assert min_rank <= max_rank, "the value does not occur"
    assert (
        min_rank - rank_tolerance
        <= quantile * len(sorted_values)
        <= max_rank + rank_tolerance
    )


def check_active_sources(spark, folder):
    inputs = InMemoryWarehouse(folder)
    mapped_sources = {
        source for sources, _ in inputs.rules.values() for source in sources
    }
    daily_sources = group_by_key(
        (
            (
                date(1970, 1, 1) + timedelta(days=time // DAY_MS),
                source in mapped_sources,
            ),
            source,
        )
        for *_, source, time in inputs.events
    )
    rows = sorted(traffic.approx_active_sources(spark, folder).collect())
    assert [row[:2] for row in rows] == sorted(daily_sources)
    cumulative_sources = {True: set(), False: set()}
    for row in rows:
        sources = daily_sources[row.event_day, row.mapped]
        cumulative_sources[row.mapped].update(sources)
        assert row.event_total == len(sources)
        assert row.day_sources == pytest.approx(len(set(sources)), rel=0.05, abs=2)
        assert row.sources_to_date == pytest.approx(
            len(cumulative_sources[row.mapped]), rel=0.05, abs=2
        )


def check_delay_quantiles(spark, folder):
    arrivals = (
        (to_epoch_micros(arrived_at) // 1000, time)
        for arrived_at, _, _, time in InMemoryWarehouse(folder).events
    )
    hourly_delays = group_by_key(
        sorted(
            (arrival_ms // HOUR_MS * HOUR_MS, arrival_ms - time)
            for arrival_ms, time in arrivals
        )
    )
    rows = traffic.approx_delay_quantiles(spark, folder).collect()
    assert sorted(row.hour_start_ms for row in rows) == list(hourly_delays)
    for row in rows:
        delays = hourly_delays[row.hour_start_ms]
        assert (row.event_total, row.max_delay_ms) == (len(delays), delays[-1])
        for value, quantile in (
            (row.p50_ms, 0.5),
            (row.p95_ms, 0.95),
            (row.p99_ms, 0.99),
        ):
            assert_quantile(value, delays, quantile, 0.002)


def check_heavy_sources(spark, folder):
    rows = InMemoryWarehouse(folder).table("in_events")
    daily_sources = group_by_key(
        (row.arrived_at.date(), row.eoi_id) for row in rows if row.eoi_id is not None
    )
    reported = group_by_key(
        (row.arrival_day, row)
        for row in traffic.approx_heavy_sources(spark, folder).collect()
    )
    assert reported.keys() <= daily_sources.keys()
    for day, sources in daily_sources.items():
        totals = Counter(sources)
        heavy_hitters = {
            source for source, total in totals.items() if total >= 0.002 * len(sources)
        }
        assert heavy_hitters <= {row.eoi_id for row in reported[day]}
        for row in reported[day]:
            assert row.day_total == len(sources)
            assert totals[row.eoi_id] >= 0.001 * len(sources)
            assert abs(row.approx_total - totals[row.eoi_id]) <= 0.001 * len(sources)


def check_level_calibration(spark, folder):
    inputs = InMemoryWarehouse(folder)
    loads = {
        (rule_id, level_no, count): sorted(
            bisect_right(times, time) - bisect_left(times, time - duration)
            for time in set(times)
        )
        for rule_id, times in group_times_by_rule(inputs.events, inputs.rules).items()
        for level_no, count, duration in inputs.rules[rule_id][1]
    }
    rows = tuning.approx_level_calibration(spark, folder).collect()
    assert sorted(row[:3] for row in rows) == sorted(loads)
    for row in rows:
        assert row.moments == len(loads[row[:3]])
        assert_quantile(row.p50_load, loads[row[:3]], 0.5, 0.005)
        assert_quantile(row.p99_load, loads[row[:3]], 0.99, 0.005)


def check_escalation_prediction(spark, folder):
    """Validate the held-out predictions and return the area under the ROC curve."""
    inputs = InMemoryWarehouse(folder)
    episodes = group_by_key(
        (alert[:2], alert) for alert in expected.breach_episodes(inputs)
    )
    rows = tuning.escalation_prediction(spark, folder).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [
            (*key, alerts[0][-1], len(alerts) > 1)
            for key, alerts in episodes.items()
            if alerts[0][5] >= HELD_OUT_MS and len(inputs.rules[key[0]][1]) > 1
        ],
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    scores = group_by_key(sorted((row.escalated, row.probability) for row in rows))
    concordance_sum = sum(
        bisect_left(scores[False], score) + bisect_right(scores[False], score)
        for score in scores[True]
    )
    return concordance_sum / max(2 * len(scores[True]) * len(scores[False]), 1)


def check_rate_forecast(spark, folder):
    """Validate the forecast rows and return their Poisson deviance relative to a constant-rate baseline."""
    inputs = InMemoryWarehouse(folder)
    day_ms = midnight_ms(FORECAST_DAY)
    events = [
        (key, time)
        for key, times in group_times_by_rule(inputs.events, inputs.rules).items()
        for time in times
    ]
    training_counts = Counter(
        rule_id for rule_id, time in events if day_ms - 6 * DAY_MS <= time < day_ms
    )
    hourly_counts = Counter(
        (rule_id, time // HOUR_MS * HOUR_MS) for rule_id, time in events
    )
    hours = range(day_ms, day_ms + DAY_MS, HOUR_MS)
    rows = tuning.rule_rate_forecast(spark, folder).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (key, hour, hourly_counts[key, hour])
            for key in training_counts
            for hour in hours
        ],
    )
    assert all(0 < row.forecast < math.inf for row in rows)

    def deviance(actual, predicted):
        return (
            (actual * math.log(actual / predicted) if actual else 0)
            - actual
            + predicted
        )

    baseline_deviance = sum(
        deviance(row.actual_total, training_counts[row.rule_id] / 144) for row in rows
    )
    return sum(deviance(row.actual_total, row.forecast) for row in rows) / (
        baseline_deviance or 1
    )


SKETCH_CHECKS = [
    check_active_sources,
    check_delay_quantiles,
    check_heavy_sources,
    check_level_calibration,
]


@pytest.mark.parametrize("check", SKETCH_CHECKS)
def test_sketches_stay_within_error_bounds(spark, odd_dir, larger_dir, check):
    check(spark, odd_dir)
    check(spark, larger_dir)


def test_models_handle_edge_case_rows(spark, odd_dir, tiny_pages):
    check_escalation_prediction(spark, odd_dir)
    check_rate_forecast(spark, odd_dir)


def test_escalation_model_meets_min_auc_on_held_out_episodes(spark, larger_dir):
    assert check_escalation_prediction(spark, larger_dir) >= 0.63


def test_forecast_beats_constant_rate_baseline_on_held_out_day(spark, larger_dir):
    assert check_rate_forecast(spark, larger_dir) <= 0.95


def test_escalation_features_do_not_leak_future_events(spark, odd_dir):
    warehouse = Warehouse(spark, odd_dir)

    def collect_features(events):
        examples = escalation.build_episode_features(events, warehouse.rules.levels)
        return [
            (row.rule_id, row.moment_ms, list(row.features))
            for row in examples.collect()
        ]

    all_features = collect_features(warehouse.mapped_events())
    cutoff_ms = sorted(example[1] for example in all_features)[len(all_features) // 2]
    features_at_cutoff = collect_features(
        warehouse.mapped_events().filter(F.col("time_ms") <= cutoff_ms)
    )
    assert_same_rows(
        features_at_cutoff,
        [example for example in all_features if example[1] <= cutoff_ms],
    )


def test_escalation_probability_defaults_to_half_without_training_data(spark, odd_dir):
    rows = tuning.escalation_prediction(
        spark, odd_dir, held_out_from=date(1970, 1, 1)
    ).collect()
    assert {row.probability for row in rows} == {0.5}


def test_forecast_ignores_events_outside_training_window(spark, odd_dir):
    events = Warehouse(spark, odd_dir).mapped_events()
    day_ms = midnight_ms(FORECAST_DAY)
    training_events = events.filter(
        F.col("time_ms").between(day_ms - 3 * DAY_MS, day_ms - 1)
    ).repartition(3)
    assert_same_rows(
        *(
            forecast.forecast_day(df, FORECAST_DAY, 3).drop("actual_total")
            for df in (events, training_events)
        )
    )
