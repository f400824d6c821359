"""End-to-end tests for batch jobs: profiles, reruns, JDBC tables, and the CLI."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from surgewatch.cli import main
from surgewatch.functions.times import DAY_MS
from surgewatch.jobs.backfill import backfill, repair_alerts
from surgewatch.jobs.closing import apply_closure_requests
from surgewatch.jobs.daily import DailyDetection, filter_events_by_day
from surgewatch.jobs.detection import DetectionJob
from surgewatch.jobs.profiles import built_in_profiles, load_profile
from surgewatch.operators.rules import Rule, RuleBook
from surgewatch.queries.catalog import get_all_queries
from surgewatch.schemas import (
    CONTROL_LEVELS_SCHEMA,
    CONTROL_RECORDS_SCHEMA,
    CONTROLS_SCHEMA,
    TABLE_SCHEMAS,
)
from surgewatch.settings import Settings
from surgewatch.sinks.control_store import ControlStore
from surgewatch.sinks.folders import SnapshotTable
from surgewatch.sources.documents import parse_controls, read_documents
from surgewatch.sources.tables import Table
from surgewatch.streaming.ingest import ingest_files
from tests import scenarios
from tests.helpers import assert_same_rows, snapshot_files
from tests.odd_warehouse import ms_to_datetime, write_warehouse
from tests.test_queries import check_result

OLD_TIMESTAMP = datetime(2019, 1, 1)


def write_file(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    return str(path.parent)


def event_lines(events):
    return "".join(
        json.dumps({"eoiId": source, "time": time}) + "\n" for source, time in events
    )


def make_rule_document(rules):
    entries = [
        {
            "id": rule.rule_id,
            "mapping": rule.sources,
            "levels": [
                {"level": i, "count": count, "duration": ms}
                for i, (count, ms) in enumerate(rule.levels)
            ],
        }
        for rule in rules
    ]
    return json.dumps({"rules": [{"rule": entry} for entry in entries]}, indent=2)


def read_output_lines(directory):
    return sorted(
        line
        for file in directory.rglob("part-*")
        for line in file.read_text().splitlines()
    )


def read_report(spark, output_dir, name):
    return SnapshotTable(spark, f"{output_dir}/reports/{name}").read()


def test_file_job_writes_json_lines_incrementally_and_reports_invalid_input(
    spark, tmp_path
):
    output_dir = tmp_path / "output"
    events = scenarios.get_scenario_events("two rules")
    origin_ms = scenarios.ORIGIN_MS
    # The truncated event line and rule document are synthetic test data.
    write_file(tmp_path / "rules/cut.json", '{"rules": [')
    parameters = {
        "events": write_file(
            tmp_path / "events/first day+1.json",
            event_lines(events[:16]) + '{"eoiId": "a"\n',
        ),
        "rules": write_file(
            tmp_path / "rules/all.json",
            make_rule_document([*scenarios.RULES, Rule("BAD", ["EOI6"], [])]),
        ),
        "controls": write_file(tmp_path / "controls/none.json", '{"controls": []}'),
        "output": str(output_dir),
    }
    DetectionJob.from_profile(spark, "files", **parameters).run()
    assert read_output_lines(output_dir / "alerts") == [
        f'{{"breached":true,"id":"TH001","level":0,"count":5,"start":{origin_ms},"end":{origin_ms + 4000},"duration":4000}}'
    ]
    assert read_output_lines(output_dir / "controls") == [
        f'{{"id":"TH001","breachStart":{origin_ms},"breachLevel":0}}'
    ]
    assert_same_rows(
        read_report(spark, output_dir, "invalid_rules"), [("BAD", "no_levels")]
    )
    assert_same_rows(
        read_report(spark, output_dir, "rejected_lines"),
        [("first day+1.json", '{"eoiId": "a"', "malformed")],
    )
    assert_same_rows(
        read_report(spark, output_dir, "rejected_rule_files"),
        [("cut.json", '{"rules": [', "malformed")],
    )

    files_before = snapshot_files(output_dir)
    DetectionJob.from_profile(spark, "files", **parameters).run()
    assert snapshot_files(output_dir) == files_before

    write_file(tmp_path / "events/second.json", event_lines(events[16:]))
    job = DetectionJob.from_profile(spark, "files", **parameters)
    job.run()
    assert_same_rows(
        job.sinks["alerts"].folder.read(), scenarios.get_scenario_alerts("two rules")
    )


def test_job_reads_rules_and_writes_controls_over_jdbc(spark, tmp_path):
    """Uses the Derby database bundled with Spark, embedded in the test JVM."""

    def create_table(name, schema, rows, **column_map):
        options = {
            "url": f"jdbc:derby:memory:{tmp_path.name};create=true",
            "dbtable": name,
        }
        column_map["rule_id"] = "id"
        df = spark.createDataFrame([(*row, OLD_TIMESTAMP) for row in rows], schema)
        varchar_columns = [
            f"{column_map.get(column, column)} VARCHAR(8)"
            for column, dtype in df.dtypes
            if dtype == "string"
        ]
        column_types = (
            {"createTableColumnTypes": ", ".join(varchar_columns)}
            if varchar_columns
            else {}
        )
        Table(format="jdbc", options=options | column_types, columns=column_map).write(
            df
        )
        return {"format": "jdbc", "options": options, "columns": column_map}

    mappings = [
        (rule.rule_id, source) for rule in scenarios.RULES for source in rule.sources
    ]
    levels = [
        (rule.rule_id, i, *level)
        for rule in scenarios.RULES
        for i, level in enumerate(rule.levels)
    ]
    control_tables = {
        "controls": create_table(
            "breach",
            CONTROLS_SCHEMA,
            [(1, "TH001", 1000, "closed"), (2, "TH002", 2000, "inprgrs")],
        ),
        "levels": create_table(
            "breach_level",
            CONTROL_LEVELS_SCHEMA,
            [(1, 0), (1, 1), (2, 1), (2, 2)],
            breach_level="reached",
        ),
    }
    events = (
        scenarios.get_scenario_events("all levels")
        + [("EOI3", scenarios.ORIGIN_MS)] * 2
    )
    profile = {
        "output": str(tmp_path / "output"),
        "settings": {"window_ms": 3000},
        "events": {
            "kind": "files",
            "path": write_file(tmp_path / "events/all.json", event_lines(events)),
        },
        "rules": {
            "kind": "tables",
            "mappings": create_table(
                "rule_source", TABLE_SCHEMAS["stored_mappings"], mappings
            ),
            "levels": create_table(
                "rule_level",
                TABLE_SCHEMAS["stored_levels"],
                levels,
                event_count="count",
            ),
        },
        "controls": {"kind": "tables", **control_tables},
        "sinks": {
            "alerts": {"kind": "alert_lines"},
            "controls": {"kind": "control_database", **control_tables},
        },
    }
    for _ in range(2):
        job = DetectionJob(spark, profile)
        job.run()
        store = job.sinks["controls"].store
        assert_same_rows(
            job.sinks["alerts"].folder.read(),
            scenarios.get_scenario_alerts("all levels"),
        )
        assert_same_rows(
            store.active().select(
                "rule_id", "control_id", "breach_start", "breach_level"
            ),
            [("TH001", 3, scenarios.ORIGIN_MS, 2), ("TH002", 2, 2000, 2)],
        )
        assert (store.controls.read().count(), store.levels.read().count()) == (3, 7)
        assert (
            store.controls.read().filter("control_id = 1").first().created_at
            == OLD_TIMESTAMP
        )


def test_levels_reference_database_generated_control_ids(spark, tmp_path):
    class FlakyIdentityTable(Table):
        """Fake table with an identity column that fails once, between the control and level writes."""

        def write(self, df):
            assert "control_id" not in df.columns
            is_first_write = self.read(spark, CONTROLS_SCHEMA).isEmpty()
            super().write(df.withColumn("control_id", F.col("breach_start") + 700))
            if is_first_write:
                raise ConnectionError

    def apply_records(*records):
        tables = FlakyIdentityTable(f"{tmp_path}/controls"), Table(f"{tmp_path}/levels")
        store = ControlStore.in_database(
            spark, *tables, str(tmp_path), generated_ids=True
        )
        store.apply(
            spark.createDataFrame(records, f"{CONTROL_RECORDS_SCHEMA}, position int")
        )
        return store

    for name in ("controls", "levels"):
        (tmp_path / name).mkdir()
    with pytest.raises(ConnectionError):
        apply_records(("R", 5, 0, 1), ("R", 5, 1, 2))
    store = apply_records(
        ("R", 5, 0, 1), ("R", 5, 1, 2), ("R", 5, 2, 3), ("S", 6, 0, 4)
    )
    assert_same_rows(
        store.read().select("control_id", "rule_id"), [(705, "R"), (706, "S")]
    )
    assert_same_rows(
        store.levels.read().drop("created_at"), [(705, 0), (705, 1), (705, 2), (706, 0)]
    )


def test_custom_profile_with_table_source_and_inline_rules(spark, tmp_path):
    logins = spark.createDataFrame(
        [(7, day * DAY_MS + ms) for day in (1, 3) for ms in (10, 20)],
        "host int, ms bigint",
    )
    logins.selectExpr("host", "timestamp_millis(ms) AS seen_at").write.orc(
        str(tmp_path / "logins")
    )
    profile = """
        output = "${home}/output"
        settings.ttl_ms = 86_400_000
        rules = { kind = "inline", list = [{ rule_id = "HOST", sources = ["7"], levels = [[2, 100]] }] }
        sinks.alerts.kind = "alert_table"

        [events]
        kind = "table"
        table = { path = "${home}/logins", format = "orc" }
        source_column = "host"
        time_column = "seen_at"
    """
    write_file(tmp_path / "own.toml", profile)
    main(["detect", str(tmp_path / "own.toml"), "--set", f"home={tmp_path}"])
    alerts = spark.read.parquet(str(tmp_path / "output/alerts"))
    assert_same_rows(
        alerts.select("episode_no", "start_ms"),
        [(1, DAY_MS + 10), (2, 3 * DAY_MS + 10)],
    )


def test_parse_controls_supports_custom_entry_key(spark, tmp_path):
    states = [
        {"id": "IDLE", "breachStart": -1, "breachLevel": -1},
        {"id": "BUSY", "breachStart": 9, "breachLevel": 0},
    ]
    input_dir = write_file(
        tmp_path / "states.json",
        json.dumps({"limits": [{"limit": state} for state in states]}),
    )
    parsed = parse_controls(read_documents(spark, input_dir), entry="limit")
    assert_same_rows(
        parsed.rows, [("IDLE", -1, -1, False, False), ("BUSY", 9, 0, True, True)]
    )


def test_load_profile_reports_unknown_profile_and_missing_parameter():
    assert built_in_profiles() == ["bus", "files", "files_to_store", "live"]
    with pytest.raises(ValueError, match="unknown profile 'nightly'"):
        load_profile("nightly", {})
    with pytest.raises(ValueError, match="needs the parameter 'store'"):
        load_profile("bus", {"events": "in", "output": "out"})


@pytest.mark.parametrize(
    "settings",
    [{"window_ms": 0}, {"ttl_ms": 5, "refresh_ms": 5}, {"ttl_clock": "sundial"}],
)
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        Settings(**settings)


def test_backfill_and_repair_are_idempotent(spark, tmp_path):
    levels = [(2, 5), (3, 50)]
    rules = RuleBook.from_rules(
        spark, [Rule(name, [name], levels) for name in ("gains", "loses", "same")]
    )
    schema = "eoi_id string, time_ms bigint"
    on_time = [
        ("gains", 1),
        ("same", 1),
        ("same", 2),
        ("loses", 100),
        ("loses", 101),
        ("loses", 102),
    ]
    late = [("gains", 2), ("loses", 1), ("loses", 2)]
    on_time_df, late_df, all_df = (
        spark.createDataFrame(rows, schema) for rows in (on_time, late, on_time + late)
    )

    backfill(on_time_df, rules, str(tmp_path))
    files_before = snapshot_files(tmp_path)
    backfill(on_time_df, rules, str(tmp_path))
    assert snapshot_files(tmp_path) == files_before

    assert_same_rows(
        repair_alerts(all_df, late_df, rules, str(tmp_path)).select(
            "rule_id", "level_no", "action"
        ),
        [
            ("gains", 0, "inserted"),
            ("loses", 0, "updated"),
            ("loses", 1, "deleted"),
            ("same", 0, "unchanged"),
        ],
    )
    control_records = SnapshotTable(spark, f"{tmp_path}/control_records").read()
    assert_same_rows(
        control_records, [("gains", 1, 0), ("loses", 1, 0), ("same", 1, 0)]
    )
    files_before = snapshot_files(tmp_path)
    repair_alerts(all_df, late_df, rules, str(tmp_path))
    assert snapshot_files(tmp_path) == files_before


def test_daily_runs_carry_state_across_midnight(spark, tmp_path):
    rules = [
        Rule("BURST", ["BURST"], [(3, 100), (4, 200)]),
        Rule("WAITS", ["WAITS"], [(2, 1), (3, 5)]),
    ]
    times_by_rule = {
        "BURST": [5, DAY_MS - 20, DAY_MS - 10, DAY_MS + 10, DAY_MS + 20],
        "WAITS": [10, 40, 41, 42, DAY_MS + 1],
    }
    rows = [
        (rule_id, time) for rule_id in times_by_rule for time in times_by_rule[rule_id]
    ]
    events = spark.createDataFrame(rows, "eoi_id string, time_ms bigint")
    job = DailyDetection(spark, str(tmp_path), RuleBook.from_rules(spark, rules))
    first_day = date(1970, 1, 1)
    second_day = date(1970, 1, 2)

    job.run(first_day, filter_events_by_day(events, first_day))
    expected_buffered = [
        ("BURST", DAY_MS - 20),
        ("BURST", DAY_MS - 10),
        ("WAITS", 40),
        ("WAITS", 41),
        ("WAITS", 42),
    ]
    assert_same_rows(job.states.held_events().drop("copies"), expected_buffered)
    job.run(second_day, filter_events_by_day(events, second_day))
    assert_same_rows(
        job.states.held_events().drop("copies"), [row for row in rows if row[1] > 10]
    )
    assert_same_rows(
        job.alerts.read().select("rule_id", "level_no", "end_ms", "run_day"),
        [
            ("WAITS", 0, 41, first_day),
            ("WAITS", 1, 42, second_day),
            ("BURST", 0, DAY_MS + 10, second_day),
            ("BURST", 1, DAY_MS + 20, second_day),
        ],
    )

    files_before = snapshot_files(tmp_path)
    job.run(first_day, filter_events_by_day(events, first_day))
    assert snapshot_files(tmp_path) == files_before
    with pytest.raises(ValueError, match="cannot run 1969-12-31"):
        job.run(date(1969, 12, 31), events)


def test_level_added_between_daily_runs_counts_earlier_events(spark, tmp_path):
    times = [10, 20, 700_000, DAY_MS + 1, 2 * DAY_MS + 5, 2 * DAY_MS + 6]
    events = spark.createDataFrame(
        [("a", time) for time in times], "eoi_id string, time_ms bigint"
    )
    for day, levels in enumerate(
        [[(2, 50)], [(2, 50)], [(2, 50), (4, 3 * DAY_MS)]], start=1
    ):
        job = DailyDetection(
            spark, str(tmp_path), RuleBook.from_rules(spark, [Rule("R", ["a"], levels)])
        )
        job.run(date(1970, 1, day), filter_events_by_day(events, date(1970, 1, day)))
    assert_same_rows(
        job.alerts.read().select("level_no", "end_ms"), [(0, 20), (1, DAY_MS + 1)]
    )


def test_first_and_last_flags_include_events_outside_run_day(spark, tmp_path):
    events = [(day, "a", day * DAY_MS, ms_to_datetime(0)) for day in (1, 3, 5)]
    rule_tables = {
        "stored_mappings": [("R", "a", ms_to_datetime(0))],
        "stored_levels": [("R", 0, 3, 4 * DAY_MS, ms_to_datetime(0))],
    }
    warehouse_dir = write_warehouse(tmp_path, in_events=events, **rule_tables)
    main(
        [
            "run-day",
            "1970-01-04",
            warehouse_dir,
            f"{tmp_path}/daily",
            "--first",
            "--last",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/daily/alerts").select("span_ms"),
        [(4 * DAY_MS,)],
    )


def test_second_breach_alerts_on_all_levels_after_first_is_closed(spark, tmp_path):
    levels = [("R", 0, 1, 0, ms_to_datetime(0)), ("R", 1, 2, 50, ms_to_datetime(0))]
    mappings = [("R", "a", ms_to_datetime(0))]
    closures = [(1, "R", datetime(2999, 1, 1))]
    store_dir = write_warehouse(
        tmp_path,
        stored_mappings=mappings,
        stored_levels=levels,
        breach_closures=closures,
    )

    def run_and_get_alerts(*times):
        events_dir = write_file(
            tmp_path / f"events{times[0]}/a.json",
            event_lines(("a", time) for time in times),
        )
        job = DetectionJob.from_profile(
            spark,
            "files_to_store",
            events=events_dir,
            store=store_dir,
            output=f"{tmp_path}/out",
        )
        job.run()
        return sorted(
            map(
                tuple,
                job.sinks["alerts"].folder.read().select("start", "level").collect(),
            )
        )

    assert run_and_get_alerts(10) == run_and_get_alerts(DAY_MS, DAY_MS + 1) == [(10, 0)]
    main(["close-in-store", store_dir, f"{tmp_path}/out/controls"])
    assert run_and_get_alerts(2 * DAY_MS, 2 * DAY_MS + 1) == [
        (10, 0),
        (2 * DAY_MS, 0),
        (2 * DAY_MS, 1),
    ]
    controls = ControlStore.in_folder(spark, f"{tmp_path}/out/controls").read()
    assert_same_rows(
        controls.select("breach_start", "control_status"),
        [(10, "closed"), (2 * DAY_MS, "inprgrs")],
    )


@pytest.fixture(scope="module")
def awkward_files(tmp_path_factory):
    file_name = "漢ж/%" * 50
    line = event_lines([("a", 10)]).strip()
    control_json = json.dumps(
        {"controls": [{"control": {"id": "OTHER", "breachStart": 1, "breachLevel": 0}}]}
    )
    return write_warehouse(
        tmp_path_factory.mktemp("awkward"),
        event_lines=[
            (i, file_name, text)
            for i, text in enumerate([f"\ufeff{line}", f"\ufeff{line}", line])
        ],
        definition_files=[
            (1, file_name, make_rule_document([Rule("R", ["a"], [(1, 0)])])),
            (2, file_name, ""),
        ],
        control_files=[(1, file_name, control_json)],
        stored_mappings=[("R", "a", ms_to_datetime(0))],
        stored_levels=[("R", 0, 1, 0, ms_to_datetime(0))],
    )


@pytest.mark.parametrize(
    "name",
    [
        "ingest_event_files",
        "file_controls",
        "file_rule_definitions",
        "file_breach_job",
        "file_to_store_breach_job",
    ],
)
def test_handles_long_file_names_and_byte_order_marks(spark, awkward_files, name):
    assert (
        check_result(get_all_queries()[name](spark, awkward_files), name, awkward_files)
        == 1
    )


def test_zero_byte_document_is_rejected(spark, tmp_path):
    write_file(tmp_path / "some é+%20.json", '{"controls": []}')
    parsed = parse_controls(
        read_documents(spark, write_file(tmp_path / "no thing+%20.json", ""))
    )
    assert_same_rows(parsed.rejected_files, [("no thing+%20.json", "", "malformed")])


def test_closure_job_reports_unmatched_requests_and_is_idempotent(spark, tmp_path):
    opened_at = datetime(2025, 3, 1)
    controls = spark.createDataFrame(
        [(1, "R", 5, "inprgrs", opened_at), (2, "S", 5, "closed", opened_at)],
        CONTROLS_SCHEMA,
    )
    requests = [
        (1, "R", OLD_TIMESTAMP),
        (2, "R", opened_at),
        (3, "S", opened_at),
        (4, None, opened_at),
        (5, "R", None),
    ]
    closures = spark.createDataFrame(requests, TABLE_SCHEMAS["breach_closures"])

    closed_df = apply_closure_requests(controls, closures, str(tmp_path)).select(
        "control_id", "control_status", "closure_id"
    )
    assert_same_rows(closed_df, [(1, "closed", 2), (2, "closed", None)])
    assert_same_rows(
        read_report(spark, tmp_path, "idle_closures"), [requests[0], *requests[2:]]
    )
    files_before = snapshot_files(tmp_path)
    apply_closure_requests(controls, closures, str(tmp_path))
    assert snapshot_files(tmp_path) == files_before


def test_file_ingest_processes_each_file_once(spark, tmp_path):
    input_dir = write_file(tmp_path / "files/a.json", event_lines([("a", 1)] * 2))
    output_dir = str(tmp_path / "output")
    main(["ingest-files", input_dir, output_dir])
    write_file(tmp_path / "files/b.json", event_lines([("b", DAY_MS), ("b", 0)]))
    landing = ingest_files(spark, input_dir, output_dir)
    assert_same_rows(
        landing.events.read(),
        [("a.json", "a", 1, date(1970, 1, 1))] * 2
        + [("b.json", "b", DAY_MS, date(1970, 1, 2))],
    )
    assert_same_rows(
        landing.quarantine.read().select("file_name", "outcome"),
        [("b.json", "bad_time")],
    )


def test_maintenance_commands(spark, sample_dir, tmp_path, capsys):
    main(["export-rules", sample_dir, f"{tmp_path}/files"])
    main(["import-rules", f"{tmp_path}/files", sample_dir, f"{tmp_path}/store"])
    stdout = capsys.readouterr().out
    assert "unchanged" in stdout and "updated" not in stdout

    main(["backfill", sample_dir, f"{tmp_path}/backfill"])
    main(["run-day", "2025-03-03", sample_dir, f"{tmp_path}/daily"])
    main(["close-controls", sample_dir, f"{tmp_path}/closing"])
    main(["query", "rule_lookup", sample_dir, "--save", f"{tmp_path}/lookup"])
    for table in ("backfill/alerts", "daily/alerts", "closing/controls", "lookup"):
        assert not spark.read.parquet(f"{tmp_path}/{table}").isEmpty()
