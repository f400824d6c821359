"""Test that micro-batch routing avoids unnecessary shuffling when the rule tables are too large to broadcast."""

from surgewatch.sources.warehouse import Warehouse
from surgewatch.streaming.detector import LoadedRules
from surgewatch.streaming.routing import make_arrival_time_rule_loader
from tests.helpers import assert_same_rows, session_settings


def test_only_hot_source_keys_are_replicated(spark, odd_dir, no_broadcast, capsys):
    warehouse = Warehouse(spark, odd_dir)
    routed_df = LoadedRules.of(warehouse.rules).route(warehouse.events())
    mapped_df = warehouse.mapped_events()

    def replicates_all_keys(df):
        df.explain()
        return any(
            "Generate" in line and "_salts" not in line
            for line in capsys.readouterr().out.splitlines()
        )

    assert replicates_all_keys(mapped_df)
    assert not replicates_all_keys(routed_df)
    assert_same_rows(routed_df.select(*mapped_df.columns), mapped_df)


def test_filters_invalid_rules_without_shuffling_events_by_rule_id(
    spark, odd_dir, capsys
):
    warehouse = Warehouse(spark, odd_dir)
    valid_levels = warehouse.rules.levels
    with session_settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": str(valid_levels.size_bytes - 1)},
    ):
        routed_df = make_arrival_time_rule_loader(warehouse.rule_tables)(0).route(
            warehouse.events()
        )
        routed_df.explain()
        assert "hashpartitioning(rule_id" not in capsys.readouterr().out
        assert (
            0
            < routed_df.count()
            == routed_df.join(valid_levels.rows, "rule_id").count()
        )
