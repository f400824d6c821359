"""Test that sinks handle retries and failures without losing or duplicating rows."""

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from surgewatch.jobs.control_log import apply_control_log, get_open_levels
from surgewatch.schemas import (
    ALERT_COLUMNS,
    ALERTS_SCHEMA,
    CONTROL_LEVELS_SCHEMA,
    CONTROL_RECORDS_SCHEMA,
    CONTROLS_SCHEMA,
)
from surgewatch.sinks.alerts import alert_messages
from surgewatch.sinks.control_store import ControlStore
from surgewatch.sinks.folders import BatchFolder, SnapshotTable
from surgewatch.sinks.messages import decode_alerts, encode_alerts
from surgewatch.sinks.rule_store import RuleStore, export_definitions
from surgewatch.sources.tables import Table
from surgewatch.sources.warehouse import Warehouse
from tests import expected
from tests.helpers import assert_same_rows, snapshot_files

ALERT = (True, 'Ö"\\\n😀', 1, 0, 3, 1000, 1250, 250, 1000, 3000)


def make_control_records(spark, *rows):
    indexed_rows = [(*row, position) for position, row in enumerate(rows)]
    return spark.createDataFrame(
        indexed_rows, f"{CONTROL_RECORDS_SCHEMA}, position int"
    )


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    batch_folder = BatchFolder(spark, str(tmp_path), "id bigint")
    with pytest.raises(PySparkException):
        batch_folder.append(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('lost')) AS id"),
            "first",
        )
    assert batch_folder.read().isEmpty()
    batch_folder.append(spark.range(2), "first")
    batch_folder.append(spark.range(50), "first")
    assert_same_rows(batch_folder.read(), [(0,), (1,)])


def test_snapshot_creates_new_version_only_when_data_changes(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    for df in (
        spark.range(2),
        spark.range(2).repartition(2),
        spark.range(2).union(spark.range(1)),
    ):
        table.publish(df)
    assert len(table.versions()) == 2
    assert_same_rows(table.read(), [(0,), (0,), (1,)])


def test_alert_serialization_format_and_round_trip(spark):
    alerts = spark.createDataFrame([ALERT], ALERTS_SCHEMA)
    expected_json = r'{"breached":true,"id":"Ö\"\\\n😀","level":0,"count":3,"start":1000,"end":1250,"duration":250}'
    assert encode_alerts(alerts).first() == ("0", expected_json.encode())
    assert encode_alerts(alerts, key_by_rule=True).first().key == ALERT[1]
    assert_same_rows(
        decode_alerts(encode_alerts(alerts)).select(*ALERT_COLUMNS),
        alerts.select(*ALERT_COLUMNS),
    )


def test_sink_does_not_resend_batch_to_connector(spark, tmp_path):
    bus = Table(str(tmp_path / "bus"))
    sink = alert_messages(spark, str(tmp_path / "sent"), connector=bus)
    for _ in range(2):
        sink(spark.createDataFrame([ALERT], ALERTS_SCHEMA), "first")
    assert bus.load(spark).count() == 1


def test_control_log_applied_incrementally_matches_full_replay(
    spark, odd_dir, tmp_path
):
    warehouse = Warehouse(spark, odd_dir)
    reference_warehouse = expected.InMemoryWarehouse(odd_dir)
    log = sorted(
        reference_warehouse.table("control_records"),
        key=lambda row: (row.emitted_at, row.log_no),
    )
    split_points = sorted(random.Random(2).sample(range(len(log)), 2))

    def apply_batch(batch):
        store = ControlStore.in_folder(spark, str(tmp_path), skip_stored=True)
        store.seed(*warehouse.control_tables())
        batch_df = warehouse.table("control_records").filter(
            F.col("log_no").isin([row.log_no for row in batch])
        )
        apply_control_log(
            batch_df, warehouse.table("stored_rules"), store, str(tmp_path)
        )
        return store

    for start, end in zip([0, *split_points], [*split_points, len(log)]):
        store = apply_batch(log[start:end])
    assert_same_rows(
        get_open_levels(store, *warehouse.control_tables()),
        expected.control_apply(reference_warehouse),
    )
    assert (
        store.controls.read()
        .groupBy("control_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert {row.rule_id for row in quarantined_df.collect()} == {"GONE", "R00"}

    files_before = snapshot_files(tmp_path)
    apply_batch(log)
    assert snapshot_files(tmp_path) == files_before


def test_retry_recovers_from_failure_between_control_and_level_writes(spark, tmp_path):
    class FailingBatchFolder(BatchFolder):
        def append(self, df, batch):
            raise ConnectionError

    log = make_control_records(spark, ("R", 5, 1), ("R", 7, 0), ("R", 7, 2))
    failing_store = ControlStore.in_folder(spark, str(tmp_path))
    failing_store.levels = FailingBatchFolder(
        spark, failing_store.levels.path, CONTROL_LEVELS_SCHEMA
    )
    with pytest.raises(ConnectionError):
        failing_store.apply(log)

    store = ControlStore.in_folder(spark, str(tmp_path))
    store.apply(log)
    assert_same_rows(store.controls.read().drop("created_at"), [(1, "R", 7, "inprgrs")])
    assert_same_rows(store.levels.read().drop("created_at"), [(1, 0), (1, 2)])
    age = datetime.now(UTC) - store.controls.read().first().created_at.replace(
        tzinfo=UTC
    )
    assert timedelta(0) <= age < timedelta(minutes=30)


def test_new_ids_do_not_overflow(spark, tmp_path):
    store = ControlStore.in_folder(spark, str(tmp_path))
    seed_rows = [(2**63 - 1, "R", 1, "closed", datetime(2025, 1, 1))]
    store.seed(
        spark.createDataFrame(seed_rows, CONTROLS_SCHEMA),
        spark.createDataFrame([], CONTROL_LEVELS_SCHEMA),
    )
    store.apply(make_control_records(spark, ("R", 2, 0), ("S", 2, 0)))
    assert {row.control_id for row in store.controls.read().collect()} == {
        2**63 - 1,
        -2,
        -3,
    }


def test_import_preserves_timestamps_reports_rejections_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    warehouse = Warehouse(spark, odd_dir)
    store_dir = tmp_path / "store"
    documents = warehouse.table("definition_files")
    store = RuleStore(spark, str(store_dir))
    store.seed(warehouse.table("stored_rules"), *warehouse.rule_tables())
    store.import_documents(documents)

    assert warehouse.table("stored_rules").exceptAll(store.rules.read()).isEmpty()
    for old_df, new_df in zip(
        warehouse.rule_tables(), (store.mappings.read(), store.levels.read())
    ):
        join_keys = old_df.columns[:-1]
        assert_same_rows(
            new_df.join(old_df, join_keys, "left_semi"),
            old_df.join(new_df, join_keys, "left_semi"),
        )
    rejected_rules = SnapshotTable(spark, f"{store_dir}/reports/refused_rules").read()
    assert {row.reason for row in rejected_rules.collect()} == {
        "invalid",
        "id_too_long",
        "count_too_large",
    }
    rejected_files = SnapshotTable(
        spark, f"{store_dir}/reports/rejected_rule_files"
    ).read()
    assert_same_rows(
        rejected_files.groupBy("reason").count(), [("malformed", 6), ("mistyped", 9)]
    )

    files_before = snapshot_files(store_dir)
    assert {row.action for row in store.import_documents(documents).collect()} == {
        "unchanged"
    }
    assert snapshot_files(store_dir) == files_before


def test_export_splits_rules_across_files_and_detects_stale_output(
    spark, odd_dir, tmp_path
):
    definitions = Warehouse(spark, odd_dir).rules.definitions()
    export_dir = tmp_path / "export"
    assert_same_rows(
        export_definitions(definitions, str(export_dir), rules_per_file=5), definitions
    )
    assert len(list(export_dir.rglob("part-*"))) > 1
    with pytest.raises(ValueError, match="do not load"):
        export_definitions(definitions.filter("rule_id <> 'zHOT'"), str(export_dir))
