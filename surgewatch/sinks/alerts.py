"""Alert sinks for detection jobs. Alerts arrive in named batches, which may be delivered more than once."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from surgewatch.functions.times import as_utc
from surgewatch.operators.controls import control_records
from surgewatch.schemas import ALERTS_SCHEMA, CONTROL_RECORDS_SCHEMA
from surgewatch.sinks import messages
from surgewatch.sinks.control_store import ControlStore
from surgewatch.sinks.folders import BatchFolder
from surgewatch.sources.tables import Table

AlertSink = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class FolderSink:
    """Writes a projection of the alerts to a folder exactly once, sending it to `connector` first if one is set.

    Delivery to the connector is at-least-once, since a target such as a message bus cannot roll back a batch.
    If a send fails partway, the whole batch is resent and consumers see duplicate messages.
    """

    view: Callable[[DataFrame], DataFrame]
    folder: BatchFolder
    connector: Table | None = None

    def __call__(self, alerts: DataFrame, batch_name: str) -> None:
        output_df = self.view(alerts)
        if self.connector is not None and not self.folder.has(batch_name):
            self.connector.write(output_df)
        self.folder.append(output_df, batch_name)


@dataclass(frozen=True)
class ControlStoreSink:
    """Records the alerts' breaches and levels in the control tables.

    A control's `created_at` is its insertion time, or the streaming alert's `fired_ms` if `on_alert_clock` is set.
    """

    store: ControlStore
    on_alert_clock: bool = False

    def __call__(self, alerts: DataFrame, batch_name: str) -> None:
        records = alerts.selectExpr(
            "*", "level_no AS breach_level", "struct(detected_ms, level_no) AS position"
        )
        if self.on_alert_clock:
            records = records.withColumn(
                "created_at", as_utc("timestamp_millis(fired_ms)")
            )
        self.store.apply(records)


def alert_table(
    spark: SparkSession, path: str, schema: str = ALERTS_SCHEMA
) -> FolderSink:
    """Return a sink that writes all alert columns as Parquet; only the columns in `schema` are read back."""
    return FolderSink(lambda alerts: alerts, BatchFolder(spark, path, schema))


def alert_lines(spark: SparkSession, path: str) -> FolderSink:
    """Return a sink that writes alerts as JSON Lines."""
    return FolderSink(
        messages.alert_fields,
        BatchFolder(spark, path, messages.ALERT_MESSAGE_SCHEMA, "json"),
    )


def alert_messages(
    spark: SparkSession,
    path: str,
    connector: Table | None = None,
    key_by_rule: bool = False,
) -> FolderSink:
    """Return a sink that logs alerts to a folder as bus messages, and publishes them to `connector` if given."""
    encode = partial(messages.encode_alerts, key_by_rule=key_by_rule)
    return FolderSink(
        encode, BatchFolder(spark, path, messages.MESSAGES_SCHEMA), connector
    )


def control_table(spark: SparkSession, path: str) -> FolderSink:
    """Return a sink that writes one control record per alert as Parquet."""
    return FolderSink(control_records, BatchFolder(spark, path, CONTROL_RECORDS_SCHEMA))


def control_lines(spark: SparkSession, path: str) -> FolderSink:
    """Return a sink that writes one control record per alert as JSON Lines."""
    return FolderSink(
        messages.control_fields,
        BatchFolder(spark, path, messages.CONTROL_MESSAGE_SCHEMA, "json"),
    )
