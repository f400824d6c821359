"""Test the batch detectors against the acceptance scenarios and a brute-force Python reference implementation."""

import random

import pytest
from pyspark.sql import functions as F

from surgewatch.operators.bursts import find_breach_intervals, disjoint_bursts
from surgewatch.operators.detection import detect_breaches
from surgewatch.operators.enrichment import with_rule
from surgewatch.operators.episodes import detect_episodes
from surgewatch.operators.loads import compute_trailing_loads
from surgewatch.operators.rules import Rule, RuleBook
from surgewatch.operators.timeline import DEFAULT_PAGE_SIZE, PAGE_SIZE_SETTING, Timeline
from surgewatch.operators.tuning import tune_counts
from surgewatch.schemas import ALERT_COLUMNS
from tests import brute_force, scenarios
from tests.helpers import assert_same_rows, session_settings


def generate_random_histories(spark, seed, rules=400):
    """Generate short, dense rule histories and return {rule_id: (times, levels)} plus event and level DataFrames."""
    rng = random.Random(seed)
    cases = {}
    for number in range(rules):
        burst_starts = [rng.randrange(1, 400) for _ in range(rng.randint(1, 12))]
        times = sorted(
            rng.choice(burst_starts) + rng.randrange(rng.choice([1, 8, 40]))
            for _ in range(rng.randint(1, 70))
        )
        levels = [
            (rng.randint(1, 6 + 5 * i), rng.randrange(25 + 60 * i))
            for i in range(rng.randint(1, 5))
        ]
        cases[f"R{number}"] = times, levels
    rows = [(rule_id, time) for rule_id, (times, _) in cases.items() for time in times]
    events = spark.createDataFrame(
        rng.sample(rows, len(rows)), "rule_id string, time_ms bigint"
    )
    rule_book = RuleBook.from_rules(
        spark, [Rule(rule_id, [], levels) for rule_id, (_, levels) in cases.items()]
    )
    return cases, events, rule_book.levels


@pytest.mark.parametrize("window_ms", [3_000, 600_000])
def test_scenarios(spark, window_ms):
    rules = RuleBook.from_rules(spark, scenarios.RULES)
    rows = [
        (name, *event)
        for name in scenarios.SCENARIOS
        for event in scenarios.get_scenario_events(name)
    ]
    events = with_rule(
        spark.createDataFrame(rows, "scenario string, eoi_id string, time_ms bigint"),
        rules,
    )
    alerts = detect_breaches(
        events, rules.levels, window_ms, keys=["scenario", "rule_id"]
    )
    assert_same_rows(
        alerts.select("scenario", *ALERT_COLUMNS),
        [
            (name, *alert)
            for name in scenarios.SCENARIOS
            for alert in scenarios.get_scenario_alerts(name)
        ],
    )


def test_first_breach_window_counts_from_earliest_retained_event(spark):
    levels = [(2, 1), (3, 50), (3, 5)]
    histories = {
        "visited again": [10, 40, 41, 42, 950],
        "never visited again": [10, 40, 41, 42],
    }
    rule_book = RuleBook.from_rules(
        spark, [Rule(rule_id, [], levels) for rule_id in histories]
    )
    rows = [(rule_id, time) for rule_id, times in histories.items() for time in times]
    alerts = detect_breaches(
        spark.createDataFrame(rows, "rule_id string, time_ms bigint"),
        rule_book.levels,
        100,
    )
    assert_same_rows(
        alerts.select(
            "rule_id", "level_no", "start_ms", "end_ms", "breach_start", "detected_ms"
        ),
        [
            *((rule_id, 0, 40, 41, 40, 100) for rule_id in histories),
            *((rule_id, 1, 10, 41, 40, 100) for rule_id in histories),
            ("visited again", 2, 40, 42, 40, 1000),
        ],
    )


@pytest.mark.parametrize(
    ("page_size", "window_ms", "ttl_ms"),
    [
        (99, 10, None),
        (1, 10, None),
        (4, 50, None),
        (99, 10, 60),
        (40, 3, 20),
        (3, 10, 30),
        (5, 3, 20),
        (4, 40, 40),
    ],
)
def test_random_histories_match_brute_force(spark, page_size, window_ms, ttl_ms):
    cases, events, levels = generate_random_histories(spark, seed=page_size + window_ms)
    with session_settings(spark, {PAGE_SIZE_SETTING: str(page_size)}):
        if ttl_ms is None:
            alerts = detect_breaches(events, levels, window_ms)
        else:
            alerts = detect_episodes(events, levels, window_ms, ttl_ms)
    expected = [
        (key, *alert)
        for key, case in cases.items()
        for alert in brute_force.judge(*case, window_ms, ttl_ms)
    ]
    assert_same_rows(alerts.drop("breached"), expected)


def test_trailing_loads_across_page_boundaries(spark, tiny_pages):
    cases, events, levels = generate_random_histories(spark, seed=1, rules=100)
    assert_same_rows(
        compute_trailing_loads(Timeline.build(events, levels)).select(
            "rule_id", "level_no", "time_ms", "load"
        ),
        [
            (
                rule_id,
                level_no,
                time,
                sum(time - duration <= other <= time for other in times),
            )
            for rule_id, (times, rule_levels) in cases.items()
            for level_no, (_, duration) in enumerate(rule_levels)
            for time in set(times)
        ],
    )


@pytest.mark.parametrize("budget", [0, 2, 5])
def test_tuning_finds_min_count_within_budget(spark, budget):
    cases, events, levels = generate_random_histories(spark, seed=budget, rules=100)
    expected = []
    for rule_id, (times, [(_, duration), *_]) in cases.items():
        count = brute_force.find_min_count_within_budget(times, duration, budget)
        expected.append(
            (
                rule_id,
                count,
                len(brute_force.find_disjoint_runs(times, count, duration)),
            )
        )
    tuned = tune_counts(Timeline.build(events, levels), budget)
    assert_same_rows(tuned.select("rule_id", "tuned_count", "tuned_bursts"), expected)


def test_heavily_duplicated_timestamp_is_split_across_pages(spark):
    events = spark.range(300_000).selectExpr(
        "'HOT' AS rule_id", "if(id < 200000, 250000, id) AS time_ms"
    )
    levels = RuleBook.from_rules(
        spark, [Rule("HOT", [], [(30_000, 0), (220_000, 100_000)])]
    ).levels
    timeline = Timeline.build(events, levels, window_ms=10_000)
    assert timeline.pages.agg(F.count("*"), F.max(F.size("times"))).first() == (
        5,
        DEFAULT_PAGE_SIZE,
    )
    assert_same_rows(
        find_breach_intervals(timeline), [("HOT", 250_000, 250_000, 200_001)]
    )
    assert_same_rows(
        disjoint_bursts(timeline),
        [("HOT", burst_no, 250_000, 250_000) for burst_no in range(1, 7)],
    )
    assert_same_rows(
        detect_breaches(events, levels, 10_000).select(
            "level_no", "start_ms", "end_ms"
        ),
        [(0, 250_000, 250_000), (1, 250_000, 269_999)],
    )
