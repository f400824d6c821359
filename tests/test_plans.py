"""Test that skew-safe operations match their naive equivalents and distribute rows across partitions."""

import random
import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from surgewatch.functions.times import midnight_ms
from surgewatch.jobs.daily import filter_events_by_day
from surgewatch.plans.chains import follow_chain, follow_dense_chain
from surgewatch.plans.components import connected_components
from surgewatch.plans.lookup import Lookup, get_broadcast_threshold
from surgewatch.plans.quantiles import compute_percentiles
from surgewatch.plans.ranges import explode_range
from surgewatch.plans.running import MAX, MIN, SUM, with_running_aggregate
from surgewatch.plans.workspace import create_temp_path
from surgewatch.queries import breaches, traffic, tuning
from surgewatch.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows, session_settings

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def skewed_facts(spark):
    """Return a fact table in which half of the rows are exact duplicates and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 10 > 1 THEN id % 999 END AS key"
    return spark.range(0, 40_000, 1, 32).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("spread_by", [None, "key"])
def test_salted_join_matches_plain_join(spark, no_broadcast, how, spread_by):
    facts = skewed_facts(spark)
    lookup_df = spark.range(700).selectExpr("int(id % 500) AS key", "id AS value")
    assert_same_rows(
        Lookup(lookup_df, ["key"]).join_to(facts, how, spread_by=spread_by),
        facts.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("spread_by", [None, "id"])
def test_salted_join_distributes_hot_key_from_single_partition(
    spark, no_broadcast, spread_by
):
    facts = spark.range(0, 40_000, 1, 1).selectExpr(
        "if(id < 20000, 7, id % 999) AS key", "id"
    )
    joined_df = Lookup(spark.range(999).toDF("key"), ["key"]).join_to(
        facts, spread_by=spread_by
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        max_partition_rows = (
            joined_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
    assert max_partition_rows < 40_000 * 0.3


def test_day_filter_is_pushed_down_through_shuffle_join(
    spark, sample_dir, no_broadcast, plan_of
):
    day = date(2025, 3, 5)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(
            filter_events_by_day(
                Warehouse(spark, sample_dir).mapped_events(), day
            ).select("rule_id")
        )
    assert "SortMergeJoin" in plan and plan.count("in_events.parquet") == 1
    assert f"GreaterThanOrEqual(time_ms,{midnight_ms(day)})" in plan
    assert "ReadSchema: struct<eoi_id:string,time_ms:bigint>" in plan


def test_salted_join_distributes_duplicate_rows(spark, no_broadcast):
    joined_df = Lookup(spark.range(999).toDF("key"), ["key"]).join_to(
        skewed_facts(spark), "left"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        max_partition_rows = (
            joined_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
    assert max_partition_rows < 40_000 * 0.3


def test_lookup_is_broadcast_only_within_threshold(spark, plan_of):
    small_lookup, large_lookup = (
        Lookup(spark.range(size).toDF("key"), ["key"]) for size in (10, 1000)
    )
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "1k"}):
        assert "SortMergeJoin" not in plan_of(small_lookup.join_to(skewed_facts(spark)))
        assert "SortMergeJoin" in plan_of(large_lookup.join_to(skewed_facts(spark)))


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("-1", -1), ("512", 512), ("10MB", 10 << 20), ("1g", 1 << 30)],
)
def test_broadcast_threshold_parses_size_units(spark, setting, limit):
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: setting}):
        assert get_broadcast_threshold(spark) == limit


@pytest.mark.parametrize("aggregate", [SUM, MIN, MAX])
@pytest.mark.parametrize("block", ["-place div 10", None])
def test_running_aggregate_matches_window_function(spark, aggregate, block):
    df = spark.range(900).selectExpr(
        "id % 3 AS key", "hash(id) % 150 AS place", "nullif(hash(-id) % 4, 0) AS value"
    )
    order = [F.desc("place")]
    assert_same_rows(
        with_running_aggregate(
            df,
            aggregate,
            {"result": "value"},
            keys=["key"],
            order=order,
            block=block and F.expr(block),
        ),
        df.withColumn(
            "result",
            aggregate.over("value").over(Window.partitionBy("key").orderBy(*order)),
        ),
    )


def test_dense_chain_matches_sequential_traversal(spark):
    rng, hops, expected = random.Random(3), [], []
    for key in range(40):
        length = rng.choice([1, 2, 3, 7, 20, 90])
        resume_position = 0
        steps = 0
        for position in sorted(rng.sample(range(300), rng.choice([1, 10, 150, 300]))):
            hops.append((key, position, position + length))
            if position >= resume_position:
                resume_position = position + length
                steps = steps + 1
                expected.append((*hops[-1], steps))
    hops_df = spark.createDataFrame(hops, "key int, position bigint, resume bigint")
    assert_same_rows(
        follow_dense_chain(hops_df, ["key"], block_positions=8, fan_in=4), expected
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        assert_same_rows(follow_chain(hops_df, ["key"]), expected)


def test_chain_ends_at_null_resume_position(spark):
    hops_df = spark.createDataFrame(
        [(1, 0, 2), (1, 2, None), (1, 9, 10)], "key int, position bigint, resume bigint"
    )
    assert_same_rows(follow_chain(hops_df, ["key"]), [(1, 0, 2, 1), (1, 2, None, 2)])


def test_connected_components_on_path_and_star_graphs(spark):
    path_nodes = random.Random(5).sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (3000, 3000),
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "node int, other int")),
        [(node, 0) for node in range(1, 300)]
        + [(node, 1000) for node in [*range(1001, 1500), 2000]],
    )


def test_percentiles_use_lower_value_without_interpolation(spark):
    df = spark.range(-99, 101).selectExpr("'wide' AS key", "id * 400000 AS value")
    result_df = compute_percentiles(df, ["key"], "value", {"median": 50, "p99": 99})
    assert_same_rows(result_df, [("wide", 200, 0, 98 * 400_000)])


def test_explode_range_returns_every_value_of_large_range(spark):
    numbers = explode_range(spark.range(1), "id - 5", "id + 200000", "number")
    assert numbers.agg(
        F.count("*"), F.count_distinct("number"), F.min("number")
    ).first() == (200_006, 200_006, -5)


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = create_temp_path(spark, "job")
    second_path = create_temp_path(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://https://cluster", "local-cluster[2,1,1024]"]
)
def test_temp_path_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_temp_path(SimpleNamespace(sparkContext=spark_context, conf={}), "job")


def test_event_scan_uses_column_pruning_and_predicate_pushdown(
    spark, sample_dir, plan_of
):
    plan = plan_of(traffic.tumbling_counts(spark, sample_dir))
    assert "ReadSchema: struct<eoi_id:string,time_ms:bigint>" in plan
    assert "GreaterThanOrEqual(time_ms,1)" in plan


def test_detection_uses_only_jvm_operators_and_equi_joins(
    spark, sample_dir, tiny_pages, plan_of
):
    plan = plan_of(breaches.control_updates(spark, sample_dir))
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "Cartesian", "NestedLoop", "SinglePartition")
        if keyword in plan
    ]


def test_non_skewed_rules_are_evaluated_with_single_shuffle(spark, sample_dir, plan_of):
    assert plan_of(breaches.control_updates(spark, sample_dir)).count(") Exchange") == 1


@pytest.mark.parametrize("query", [breaches.breach_intervals, tuning.sliding_counts])
def test_page_arrays_are_pruned_from_exploded_rows(spark, sample_dir, plan_of, query):
    generators = re.findall(
        r"\) Generate\nInput .*\nArguments: .*, \[(.*)\], false",
        plan_of(query(spark, sample_dir)),
    )
    assert "times" not in generators[-1] and "starts" not in generators[-1]
