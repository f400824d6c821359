"""Tests for streaming jobs under batch boundary edge cases, failures, restarts and store updates."""

import json
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from surgewatch.functions.times import DAY_MS, HOUR_MS
from surgewatch.operators.rules import Rule, RuleBook
from surgewatch.queries.jobs import live_breach_service
from surgewatch.schemas import (
    ALERT_COLUMNS,
    BUS_RECORDS_SCHEMA,
    MAX_TIME_MS,
    TABLE_SCHEMAS,
)
from surgewatch.settings import Settings
from surgewatch.sinks.alerts import alert_table, control_table
from surgewatch.sinks.folders import BatchFolder, format_batch_name
from surgewatch.streaming.aggregates import DistinctEventStream, WindowCountStream
from surgewatch.streaming.detector import (
    BreachStream,
    LoadedRules,
    make_static_rule_loader,
)
from surgewatch.streaming.ingest import ingest_records
from surgewatch.streaming.latest_controls import track_latest_controls
from surgewatch.streaming.rule_state import LIVE_ALERTS_SCHEMA
from tests import brute_force, scenarios
from tests.helpers import assert_same_rows
from tests.odd_warehouse import ms_to_datetime, write_warehouse

WINDOW_SETTINGS = Settings(window_ms=100)


class FakeBus:
    """A file-backed message bus for publishing (eoi_id, time_ms) test events, with one shard per source."""

    def __init__(self, spark, path):
        self.folder = BatchFolder(spark, str(path), BUS_RECORDS_SCHEMA)
        self.sent = 0

    def send(self, *events):
        records = [
            (
                record_no,
                f"shard {source}",
                ms_to_datetime(record_no),
                json.dumps({"eoiId": source, "time": time_ms}).encode(),
            )
            for record_no, (source, time_ms) in enumerate(events, start=self.sent)
        ]
        self.folder.append(
            self.folder.spark.createDataFrame(records, BUS_RECORDS_SCHEMA),
            format_batch_name(self.sent),
        )
        self.sent += len(records)

    def feed(self, *batches):
        return (self.send(*batch) for batch in batches)


@pytest.fixture
def bus(spark, tmp_path):
    return FakeBus(spark, tmp_path / "bus")


@pytest.fixture
def alerts(spark, tmp_path):
    return alert_table(spark, str(tmp_path / "alerts"), LIVE_ALERTS_SCHEMA)


def make_rule_loader(spark, *rules):
    return make_static_rule_loader(RuleBook.from_rules(spark, rules))


def read_state_store(spark, stream):
    return spark.read.format("statestore").load(f"{stream.folder}/checkpoints/consumer")


def test_out_of_order_events_across_batches(spark, bus, alerts, tmp_path):
    events = scenarios.get_scenario_events("out of order")
    stream = BreachStream(
        bus.folder.stream(),
        str(tmp_path),
        make_rule_loader(spark, *scenarios.RULES),
        [alerts],
        Settings(3000),
    )
    stream.run(bus.feed(events[:3], events[3:12], events[12:]))
    assert_same_rows(
        alerts.folder.read().select(*ALERT_COLUMNS),
        scenarios.get_scenario_alerts("out of order"),
    )


@pytest.mark.parametrize("cuts", [[], [1, 4, 5]])
def test_late_event_handling_is_independent_of_batch_boundaries(
    spark, bus, tmp_path, cuts
):
    events = [
        ("a", 150),
        ("other", 299),
        ("a", 100),
        ("other", 300),
        ("a", 199),
        ("a", 200),
        ("a", 0),
    ]
    rules = RuleBook.from_rules(spark, [Rule("R", ["a"], [(1, 0)])])
    stream = WindowCountStream(
        bus.folder.stream(), str(tmp_path), rules, WINDOW_SETTINGS
    )
    stream.run(
        bus.feed(*(events[start:end] for start, end in zip([0, *cuts], [*cuts, None])))
    )
    assert_same_rows(
        stream.written(), [("R", 100, 200, 2, 100, 150), ("R", 200, 300, 1, 200, 200)]
    )
    assert_same_rows(
        stream.quarantine.read().select("record_no", "outcome"), [(6, "bad_time")]
    )
    assert read_state_store(spark, stream).filter("key.rule_id IS NOT NULL").isEmpty()


def test_alert_is_emitted_only_after_any_source_closes_its_window(
    spark, bus, alerts, tmp_path
):
    def run_stream(*events):
        rule_loader = make_rule_loader(spark, Rule("R", ["a"], [(2, 50)]))
        BreachStream(
            bus.folder.stream(), str(tmp_path), rule_loader, [alerts], WINDOW_SETTINGS
        ).run(bus.feed(events), False)
        return alerts.folder.read().select("start_ms", "end_ms")

    assert run_stream(("a", 10), ("a", 20), ("other", 199)).isEmpty()
    assert_same_rows(run_stream(("other", 200)), [(10, 20)])


def test_sinks_are_consistent_after_retrying_a_partial_write(
    spark, bus, alerts, tmp_path
):
    def failing_sink(df, batch):
        raise ConnectionError

    def run_stream(second_sink):
        rule_loader = make_rule_loader(spark, Rule("R", ["a"], [(2, 50), (3, 500)]))
        BreachStream(
            bus.folder.stream(),
            str(tmp_path),
            rule_loader,
            [alerts, second_sink],
            WINDOW_SETTINGS,
        ).run()

    control_sink = control_table(spark, str(tmp_path / "controls"))
    bus.send(("a", 10), ("a", 20), ("a", 400))
    with pytest.raises(StreamingQueryException):
        run_stream(failing_sink)
    assert alerts.folder.read().count() >= 1
    run_stream(control_sink)
    assert_same_rows(
        alerts.folder.read().select("level_no", "end_ms"), [(0, 20), (1, 400)]
    )
    assert_same_rows(control_sink.folder.read(), [("R", 10, 0), ("R", 10, 1)])


def test_reload_picks_up_new_rules_and_closed_controls(spark, bus, alerts, tmp_path):
    store = {"rules": [Rule("OLD", ["a"], [(1, 0)])], "open": []}

    def load_rules(arrived_ms):
        controls_df = spark.createDataFrame(
            [(rule_id, True) for rule_id in store["open"]],
            "rule_id string, breached boolean",
        )
        return LoadedRules.of(RuleBook.from_rules(spark, store["rules"]), controls_df)

    def feed_batches():
        yield bus.send(("a", 10), ("b", 10), ("other", 500))
        store.update(
            rules=[*store["rules"], Rule("NEW", ["b"], [(1, 0)])], open=["OLD"]
        )
        yield bus.send(("a", 2010), ("b", 2010), ("other", 2500))
        store.update(open=[])
        yield bus.send(("a", 4010))

    settings = Settings(window_ms=100, ttl_ms=1000, refresh_ms=0)
    BreachStream(
        bus.folder.stream(), str(tmp_path), load_rules, [alerts], settings
    ).run(feed_batches())
    assert_same_rows(
        alerts.folder.read().select("rule_id", "episode_no", "start_ms"),
        [("OLD", 1, 10), ("NEW", 1, 2010), ("OLD", 2, 4010)],
    )


def test_levels_updated_mid_breach_are_evaluated_against_all_breach_events(
    spark, bus, alerts, tmp_path
):
    level_versions = {
        "ADDED": ([(2, 50)], [(2, 50), (6, 1000)]),
        "RAISED": ([(2, 50), (3, 5)], [(2, 50), (8, 1000)]),
        "LENGTHENED": ([(2, 50), (5, 60)], [(2, 50), (5, 1000)]),
    }
    batch_times = [[10, 20, 30, 40], [310, 320], [610, 620, 630]]

    def load_rules(arrived_ms):
        rules = [
            Rule(rule_id, [rule_id], levels[arrived_ms >= 20])
            for rule_id, levels in level_versions.items()
        ]
        return LoadedRules.of(RuleBook.from_rules(spark, rules))

    batches = (
        [(rule_id, time) for rule_id in level_versions for time in times]
        + [("other", times[0] + 200)]
        for times in batch_times
    )
    stream = BreachStream(
        bus.folder.stream(),
        str(tmp_path),
        load_rules,
        [alerts],
        Settings(window_ms=100, refresh_ms=0),
    )
    stream.run(bus.feed(*batches))
    times = sum(batch_times, [])
    expected = [
        (rule_id, level_no, end_ms)
        for rule_id, (old, new) in level_versions.items()
        for _, level_no, _, _, end_ms, *_ in brute_force.judge(
            times, {100: old, 400: old, 700: new}.get, 100
        )
    ]
    assert {("ADDED", 1, 320), ("RAISED", 1, 620), ("LENGTHENED", 1, 310)} < set(
        expected
    )
    assert_same_rows(
        alerts.folder.read().select("rule_id", "level_no", "end_ms"), expected
    )
    assert_same_rows(
        stream.states.held_events(),
        [(rule_id, time, 1) for rule_id in level_versions for time in times],
    )


def test_idle_rule_evicts_buffered_events_when_breach_expires(
    spark, bus, alerts, tmp_path
):
    rule_loader = make_rule_loader(spark, Rule("R", ["a"], [(1, 0)]))
    settings = Settings(window_ms=100, ttl_ms=1000)
    stream = BreachStream(
        bus.folder.stream(), str(tmp_path), rule_loader, [alerts], settings
    )
    stream.run(bus.feed([("a", 10), ("a", 110), ("other", 500)]), end_of_input=False)
    assert stream.states.held_events().count() == 2
    stream.run(bus.feed([("other", 1200)]), end_of_input=False)
    assert stream.states.held_events().isEmpty()


def test_shard_watermarks_survive_restart_and_late_events_go_to_side_output(
    spark, bus, alerts, tmp_path
):
    def run_stream(*events):
        settings = Settings(window_ms=100, shards=["shard a", "shard fast"])
        stream = BreachStream(
            bus.folder.stream(), str(tmp_path), rule_loader, [alerts], settings
        )
        stream.run(bus.feed(events), end_of_input=False)
        return stream.late_events.read().select("shard_id", "time_ms")

    rule_loader = make_rule_loader(spark, Rule("R", ["a"], [(2, 50)]))
    assert run_stream(("fast", 9_000_000), ("a", 10)).isEmpty()
    assert_same_rows(run_stream(("a", 20), ("a", 200), ("a", 30)), [("shard a", 30)])
    assert_same_rows(alerts.folder.read().select("end_ms", "closing_seq_no"), [(20, 3)])


def test_live_service_suppresses_alerts_after_expiry_and_rearms_after_closure(
    spark, tmp_path
):
    events = [("a", day * DAY_MS + 10) for day in (1, 3, 5)] + [
        ("other", day * DAY_MS + HOUR_MS) for day in (1, 3, 5)
    ]
    records = [
        (
            record_no,
            "shard",
            ms_to_datetime(time_ms),
            json.dumps({"eoiId": source, "time": time_ms}).encode(),
        )
        for record_no, (source, time_ms) in enumerate(events)
    ]
    rule_tables = {
        "stored_mappings": [("R", "a", ms_to_datetime(0))],
        "stored_levels": [("R", 0, 1, 0, ms_to_datetime(0))],
    }
    warehouse_dir = write_warehouse(
        tmp_path,
        bus_records=records,
        breach_closures=[(1, "R", ms_to_datetime(4 * DAY_MS))],
        **rule_tables,
    )
    assert_same_rows(
        live_breach_service(spark, warehouse_dir).select(
            "episode_no", "breach_start", "control_status"
        ),
        [(1, DAY_MS + 10, "closed"), (2, 5 * DAY_MS + 10, "inprgrs")],
    )


def test_service_expires_state_by_processing_time_and_runs_until_stopped(
    spark, bus, alerts, tmp_path
):
    settings = Settings(window_ms=100, ttl_ms=500, ttl_clock="processing")
    rule_loader = make_rule_loader(spark, Rule("R", ["a"], [(1, 0)]))
    service = BreachStream(
        bus.folder.stream(), str(tmp_path), rule_loader, [alerts], settings
    )

    def wait_for_batches(count):
        deadline = time.monotonic() + 300
        while len(alerts.folder.batches()) < count:
            assert time.monotonic() < deadline and not service_future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        service_future = pool.submit(service.serve)
        try:
            bus.send(("a", 10), ("a", 90_010), ("other", 90_200))
            wait_for_batches(1)
            time.sleep(0.5)
            bus.send(("a", 90_210), ("other", 90_400))
            wait_for_batches(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    service_future.result()
    assert_same_rows(
        alerts.folder.read().select("episode_no", "start_ms"), [(1, 10), (2, 90_210)]
    )


def test_alerts_at_min_and_max_valid_timestamps(spark, bus, alerts, tmp_path):
    rule_loader = make_rule_loader(
        spark, Rule("FIRST", ["a"], [(1, 0)]), Rule("LAST", ["z"], [(1, 0)])
    )
    BreachStream(bus.folder.stream(), str(tmp_path), rule_loader, [alerts]).run(
        bus.feed([("a", 1)], [("z", MAX_TIME_MS)])
    )
    assert_same_rows(
        alerts.folder.read().select("rule_id", "end_ms"),
        [("FIRST", 1), ("LAST", MAX_TIME_MS)],
    )


def test_deduplicates_across_restart_and_then_evicts_state(spark, bus, tmp_path):
    def make_stream():
        return DistinctEventStream(bus.folder.stream(), str(tmp_path), WINDOW_SETTINGS)

    make_stream().run(bus.feed([("a", 10), ("a", 10), ("a", 250)]), end_of_input=False)
    make_stream().run(bus.feed([("a", 10), ("a", 250), ("A", 250)]))
    assert_same_rows(
        make_stream().written(), [("a", 10, 0), ("a", 250, 2), ("A", 250, 5)]
    )
    assert (
        read_state_store(spark, make_stream())
        .filter("key.eoi_id IS NOT NULL")
        .isEmpty()
    )


def test_bus_ingest_resumes(spark, bus, tmp_path):
    ingest_records(
        bus.folder.stream(), str(tmp_path), bus.feed([("a", 10), (None, 10)])
    )
    landing = ingest_records(bus.folder.stream(), str(tmp_path), bus.feed([("a", 10)]))
    assert_same_rows(landing.events.read().select("record_no"), [(0,), (2,)])
    rejected_df = landing.quarantine.read().select("payload", "outcome")
    assert rejected_df.collect() == [(b'{"eoiId": null, "time": 10}', "bad_id")]


def test_replaying_control_records_is_idempotent(spark, tmp_path):
    log = BatchFolder(spark, str(tmp_path / "log"), TABLE_SCHEMAS["control_records"])
    newer = (2, "R", 9, 1, ms_to_datetime(20))
    older = (1, "R", 5, 3, ms_to_datetime(10))
    for batch_id, rows in enumerate(
        [[newer], [older, newer, (3, "R", 9, 1, ms_to_datetime(30))]]
    ):
        log.append(spark.createDataFrame(rows, log.schema), format_batch_name(batch_id))
        table = track_latest_controls(log.stream(), str(tmp_path))
        assert_same_rows(table.read(), [("R", 9, 1, 20)])
        assert table.version() == 1


def test_control_record_upsert_rewrites_only_affected_buckets(spark, tmp_path):
    log = BatchFolder(spark, str(tmp_path / "log"), TABLE_SCHEMAS["control_records"])
    batches = [
        [
            (record_no, f"R{record_no}", 5, 0, ms_to_datetime(10))
            for record_no in range(50)
        ],
        [(50, "R7", 5, 1, ms_to_datetime(20))],
    ]
    feed = (
        log.append(spark.createDataFrame(rows, log.schema), format_batch_name(batch_id))
        for batch_id, rows in enumerate(batches)
    )
    table = track_latest_controls(log.stream(), str(tmp_path), feed, n_buckets=4)
    assert [
        len(list(version_dir.glob("bucket=*")))
        for version_dir in sorted(tmp_path.glob("*/version=*"))
    ] == [4, 1]
    assert_same_rows(
        table.read(),
        [(f"R{n}", 5, 1, 20) if n == 7 else (f"R{n}", 5, 0, 10) for n in range(50)],
    )
