"""Ingest raw events exactly once into a table partitioned by day, and rejected ones into a quarantine table."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from surgewatch.functions.times import utc_day
from surgewatch.schemas import BUS_RECORDS_SCHEMA
from surgewatch.sinks.folders import BatchFolder
from surgewatch.sources.events import (
    ACCEPTED_FILTER,
    REJECTED_FILTER,
    decode_records,
    read_event_files,
)
from surgewatch.streaming.replay import Feed, for_each_batch

_INGESTED_FIELDS = "eoi_id string, time_ms bigint, event_day date"
INGESTED_RECORDS_SCHEMA = (
    f"record_no bigint, shard_id string, arrived_at timestamp_ntz, {_INGESTED_FIELDS}"
)
INGESTED_LINES_SCHEMA = f"file_name string, {_INGESTED_FIELDS}"
REJECTED_RECORDS_SCHEMA = f"{BUS_RECORDS_SCHEMA}, outcome string"
REJECTED_LINES_SCHEMA = "file_name string, line_text string, outcome string"


@dataclass(frozen=True)
class IngestTables:
    """The output tables of an ingestion job."""

    events: BatchFolder
    quarantine: BatchFolder


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across several actions, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def as_events(
    rows: DataFrame, quarantine: BatchFolder, batch: str
) -> Iterator[DataFrame]:
    """Yield a micro-batch of events or bus records as a cached DataFrame of events.

    Rejected records are written to `quarantine`. They still count as arrivals, so they are kept as unusable events.
    """
    if "payload" not in rows.columns:
        with cached(rows) as events:
            yield events
        return
    with cached(decode_records(rows)) as decoded:
        quarantine.append(
            decoded.filter(REJECTED_FILTER).drop("eoi_id", "time_ms"), batch
        )
        yield decoded.selectExpr(
            "record_no AS seq_no", "eoi_id", "time_ms", "arrived_at", "shard_id"
        )


def ingest_records(records: DataFrame, folder: str, feed: Feed = ()) -> IngestTables:
    """Incrementally ingest bus records, resuming from the checkpoint under `folder`."""
    return _ingest(
        decode_records(records),
        "payload",
        INGESTED_RECORDS_SCHEMA,
        REJECTED_RECORDS_SCHEMA,
        folder,
        feed,
    )


def ingest_files(spark: SparkSession, path: str, folder: str) -> IngestTables:
    """Incrementally ingest the JSON Lines files under `path`, resuming from the checkpoint under `folder`."""
    lines = read_event_files(spark, path, streaming=True)
    return _ingest(
        lines, "line_text", INGESTED_LINES_SCHEMA, REJECTED_LINES_SCHEMA, folder, ()
    )


def _ingest(
    decoded: DataFrame,
    raw_column: str,
    events_schema: str,
    rejected_schema: str,
    folder: str,
    feed: Feed,
) -> IngestTables:
    spark = decoded.sparkSession
    tables = IngestTables(
        BatchFolder(
            spark, f"{folder}/events", events_schema, partition_by=["event_day"]
        ),
        BatchFolder(spark, f"{folder}/quarantine", rejected_schema),
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df) as cached_df:
            events = cached_df.filter(ACCEPTED_FILTER).drop(raw_column, "outcome")
            tables.events.append(
                events.withColumn("event_day", utc_day("time_ms")), batch_name
            )
            tables.quarantine.append(
                cached_df.filter(REJECTED_FILTER).drop("eoi_id", "time_ms"), batch_name
            )

    for_each_batch(decoded, write_batch, f"{folder}/checkpoint", feed)
    return tables
