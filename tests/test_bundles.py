"""Test that bundling preserves all events and avoids rejoining the archive to the rules on every pass."""

import pytest
from pyspark.sql import functions as F

from surgewatch.jobs.database import build_database_job
from surgewatch.jobs.detection import DetectionJob
from surgewatch.operators.bundles import (
    bundle_events,
    unbundle_events,
    deduplicate_events,
)
from surgewatch.plans.lookup import Lookup
from surgewatch.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows
from tests.test_queries import QUERIES, check_result

# Bundling scans the events twice: once to count and once to shuffle. Late-event handling needs additional scans.
MAX_PASSES = {
    "breach_evidence": 2,
    "late_event_repair": 7,
    "duplicate_impact": 2,
    "window_size_comparison": 2,
    "source_breaches": 2,
    "retained_events": 2,
    "rule_activity": 2,
    "first_level_breach": 2,
    "control_updates": 2,
    "suppressed_breaches": 2,
    "alert_latency": 4,
    "encode_breach_messages": 2,
    "anchored_levels": 2,
    "breach_events": 2,
    "disjoint_bursts": 2,
}


@pytest.fixture
def passes_over(spark, monkeypatch):
    """Instrument a method that returns an events DataFrame and report the maximum scan count across instances."""

    def track_scans(cls, method_name):
        original, counters = getattr(cls, method_name), {}

        def instrumented(self):
            events = original(self)
            rows_read, _ = counters.setdefault(
                self, (spark.sparkContext.accumulator(0), events.count())
            )

            def count_rows(batches):
                for batch in batches:
                    rows_read.add(len(batch))
                    yield batch

            return events.mapInArrow(count_rows, events.schema)

        monkeypatch.setattr(cls, method_name, instrumented)
        return lambda: max(
            rows_read.value / total_rows for rows_read, total_rows in counters.values()
        )

    return track_scans


@pytest.mark.parametrize("name", MAX_PASSES)
def test_archive_scan_count_is_bounded(
    spark, odd_dir, tiny_pages, no_broadcast, passes_over, name
):
    get_scan_count = passes_over(Warehouse, "events")
    assert check_result(QUERIES[name](spark, odd_dir), name, odd_dir) > 0
    assert get_scan_count() <= MAX_PASSES[name]


def skewed_events(spark):
    """Return events and a rule lookup with a hot key (half the rows), duplicate timestamps and unmapped sources."""
    events = spark.range(0, 8000, 1, 4).selectExpr(
        "string(if(id % 2 = 0, 7, id % 50)) eoi_id", "id % 1500 time_ms"
    )
    return events, Lookup(
        spark.range(40).selectExpr("string(id) AS eoi_id", "string(id % 9) AS rule_id"),
        ["eoi_id"],
    )


def test_hot_key_is_split_into_bundles_of_bounded_size(spark):
    events, rule_lookup = skewed_events(spark)
    bundles = bundle_events(events, rule_lookup, size=500)
    assert_same_rows(
        unbundle_events(bundles).select("eoi_id", "time_ms", "rule_id"),
        events.join(rule_lookup.rows, "eoi_id"),
    )
    assert bundles.filter(
        (F.size("times") > 750) | (F.col("times") != F.sort_array("times"))
    ).isEmpty()
    assert bundle_events(events.limit(0), rule_lookup).isEmpty()


@pytest.mark.parametrize("size", [500, 50_000])
def test_bundling_shuffles_each_side_once(spark, capsys, size):
    events, rule_lookup = skewed_events(spark)
    rule_lookup.join_bundled(events, "time_ms", "times", size).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_deduplicates_events_across_bundles(spark):
    events, rule_lookup = skewed_events(spark)
    mapped = events.join(rule_lookup.rows, "eoi_id").select(
        "rule_id", "eoi_id", "time_ms"
    )
    for input_events in (bundle_events(events, rule_lookup, size=500), mapped):
        assert_same_rows(
            unbundle_events(deduplicate_events(input_events)), mapped.distinct()
        )


def test_bounded_job_maps_events_to_rules_once(
    spark, odd_dir, tmp_path, tiny_pages, passes_over
):
    get_scan_count = passes_over(DetectionJob, "_bounded_events")
    job = build_database_job(Warehouse(spark, odd_dir), str(tmp_path))
    job.run()
    assert not job.sinks["alerts"].folder.read().isEmpty()
    assert get_scan_count() <= 2


def test_episodes_and_features_reuse_mapped_events(
    spark, odd_dir, tiny_pages, passes_over
):
    get_scan_count = passes_over(Warehouse, "events")
    assert QUERIES["escalation_prediction"](spark, odd_dir).collect()
    assert get_scan_count() <= 2
