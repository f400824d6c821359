"""Test that batch detection's shuffle volume is proportional to its input when rule tables exceed the broadcast threshold."""

import random
from collections import Counter

import pytest

from surgewatch.operators.bursts import disjoint_bursts
from surgewatch.operators.detection import detect_breaches, find_first_runs
from surgewatch.operators.rules import Rule, RuleBook
from surgewatch.operators.timeline import PAGE_SIZE_SETTING, Timeline
from surgewatch.plans.workspace import checkpoint
from tests.helpers import assert_same_rows, session_settings

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
NUM_RULES = 2000


@pytest.fixture(autouse=True)
def small_broadcasts(spark):
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "2k"}):
        yield


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Accumulate the `rows` and uncompressed `bytes` shuffled to compute each checkpoint."""
    dataframe_cls = type(spark.range(0))
    totals = Counter()
    original_checkpoint = dataframe_cls.checkpoint

    def collect_shuffle_metrics(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            collect_shuffle_metrics(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            collect_shuffle_metrics(node.plan())
        elif node.nodeName() == "Exchange":
            totals["rows"] += node.metrics().apply("shuffleRecordsWritten").value()
            totals["bytes"] += node.metrics().apply("dataSize").value()
        for index in range(node.children().size()):
            collect_shuffle_metrics(node.children().apply(index))

    def checkpoint_with_metrics(df):
        checkpointed_df = original_checkpoint(df)
        collect_shuffle_metrics(df._jdf.queryExecution().executedPlan())
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_metrics)
    return totals


def make_rules(spark, event_count=3):
    """Build rules with a threshold of `event_count` events in 100 ms, each mapped to the source with the same ID."""
    rules = spark.range(NUM_RULES).selectExpr(
        "string(id) AS rule_id", "string(id) AS eoi_id"
    )
    levels = rules.selectExpr(
        "rule_id",
        "0 AS level_no",
        f"{event_count} AS event_count",
        "100 AS duration_ms",
    )
    return RuleBook.from_tables(rules, levels)


def test_skewed_rule_does_not_replicate_levels_of_all_rules(spark, shuffled):
    # Compute the rule ID, because Spark would push a literal down as a filter on the levels.
    events = spark.range(1, 51).selectExpr(
        "string(7 + id div 100) AS rule_id", "id AS time_ms"
    )
    levels = make_rules(spark).levels
    shuffled.clear()
    runs = checkpoint(find_first_runs(Timeline.build(events, levels, page_size=10)))
    assert_same_rows(runs, [("7", 0, 2, 1, 3)])
    assert 0 < shuffled["rows"] < 2 * NUM_RULES


@pytest.mark.parametrize(("limit", "most_rows"), [("2k", 3 * NUM_RULES), ("64k", 0)])
def test_mapping_join_does_not_replicate_valid_rules(spark, shuffled, limit, most_rows):
    valid_rules = make_rules(spark)
    orphan_mappings = spark.createDataFrame(
        [("no levels", "1"), (None, "2")], "rule_id string, eoi_id string"
    )
    rules = RuleBook(
        valid_rules.mappings.unionByName(orphan_mappings),
        checkpoint(valid_rules.rule_levels),
    )
    shuffled.clear()
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        assert_same_rows(checkpoint(rules.claims()), valid_rules.mappings)
    assert shuffled["rows"] <= most_rows


def test_short_runs_shuffle_only_tail_of_previous_page(spark, shuffled):
    events = spark.range(1, 20_001).selectExpr("'7' AS rule_id", "id AS time_ms")
    timeline = Timeline.build(events, make_rules(spark).levels, page_size=1000)
    shuffled.clear()
    assert checkpoint(timeline.runs()).count() == 19_998
    assert shuffled["bytes"] < 1.5 * 8 * 20_000


def test_runs_of_any_length_span_page_boundaries(spark):
    times = sorted(random.Random(1).choices(range(1, 90), k=30))
    rules = RuleBook.from_rules(
        spark,
        [Rule(str(count), [], [(count, 3 * count - 3)]) for count in range(1, 15)],
    )
    rows = [(str(count), time) for count in range(1, 15) for time in times]
    events = spark.createDataFrame(rows, "rule_id string, time_ms bigint")
    assert_same_rows(
        Timeline.build(events, rules.levels, page_size=4).runs(),
        [
            (str(count), rank, rank + count - 1, start, end)
            for count in range(1, 15)
            for rank, (start, end) in enumerate(zip(times, times[count - 1 :]))
            if end - start <= 3 * count - 3
        ],
    )


def make_evenly_spaced_events(spark, gap_ms):
    """Generate 12 events per rule (60 for rule 7), spaced `gap_ms` apart."""
    rule_id_expr = f"string(if(id < {12 * NUM_RULES}, id div 12, 7)) AS rule_id"
    rank_expr = f"if(id < {12 * NUM_RULES}, id % 12, id - {12 * NUM_RULES} + 12)"
    return spark.range(12 * NUM_RULES + 48).selectExpr(
        rule_id_expr, f"1 + {rank_expr} * {gap_ms} AS time_ms"
    )


def test_skewed_rule_does_not_force_shuffle_of_other_alerts(spark, shuffled):
    levels = make_rules(spark).levels
    shuffle_counts = []
    for gap_ms, expected_count in [(1000, 0), (1, NUM_RULES)]:
        shuffled.clear()
        with session_settings(spark, {PAGE_SIZE_SETTING: "20"}):
            assert (
                checkpoint(
                    detect_breaches(make_evenly_spaced_events(spark, gap_ms), levels)
                ).count()
                == expected_count
            )
        shuffle_counts.append(shuffled["rows"])
    assert shuffle_counts[1] - shuffle_counts[0] < NUM_RULES / 10


def test_burst_detection_does_not_shuffle_runs_of_non_skewed_rules(spark, shuffled):
    timeline = Timeline.build(
        make_evenly_spaced_events(spark, 1), make_rules(spark, event_count=5).levels
    ).saved()
    shuffled.clear()
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        bursts = checkpoint(disjoint_bursts(timeline))
    assert_same_rows(
        bursts,
        [
            (str(rule), n, 5 * n - 4, 5 * n)
            for rule in range(NUM_RULES)
            for n in range(1, 13 if rule == 7 else 3)
        ],
    )
    assert shuffled["rows"] == 0
