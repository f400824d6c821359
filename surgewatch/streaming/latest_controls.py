"""Maintain a table of each rule's latest breach and highest level from a control log."""

from pyspark.sql import DataFrame

from surgewatch.functions.times import epoch_millis
from surgewatch.operators.controls import latest_states
from surgewatch.schemas import CONTROL_RECORDS_SCHEMA
from surgewatch.sinks.folders import BucketedTable
from surgewatch.streaming.replay import Feed, for_each_batch


def track_latest_controls(
    records: DataFrame, folder: str, feed: Feed = (), n_buckets: int = 32
) -> BucketedTable:
    """Upsert each micro-batch of control records into a table keyed by rule, and return that table.

    The upsert keeps the more advanced state, so it is idempotent under replayed records and retried batches.
    Set `n_buckets` well above the number of rules in a typical batch, so that most buckets are not rewritten.
    """
    states = records.select(
        "rule_id",
        "breach_start",
        "breach_level",
        epoch_millis("emitted_at").alias("since_ms"),
    )
    schema = f"{CONTROL_RECORDS_SCHEMA}, since_ms bigint"
    table = BucketedTable(
        records.sparkSession, f"{folder}/latest_controls", schema, "rule_id", n_buckets
    )
    for_each_batch(
        states,
        lambda df, batch_name: table.merge(df, latest_states),
        f"{folder}/checkpoint",
        feed,
    )
    return table
