"""Replay an archived table as a stream, and run streaming queries over bounded input."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from surgewatch.sinks.folders import BatchFolder, format_batch_name, write_once

MIN_CHUNKS = 3
# The number of chunks scales with the table to keep the micro-batch size bounded.
ROWS_PER_CHUNK = 100_000_000

# Each iteration of a feed makes more input available to a stream.
Feed = Iterable[object]


def replay_in_chunks(
    df: DataFrame, target: BatchFolder, sort_key: Column, min_pieces: int = MIN_CHUNKS
) -> Feed:
    """Return a feed that appends `df` to `target` in roughly equal chunks, by ascending integer `sort_key`.

    Rows with the same `sort_key` stay in one chunk. All chunks are staged in a single write and then published
    one at a time, after any batches already in `target`.
    """
    n_chunks = max(min_pieces, math.ceil(df.count() / ROWS_PER_CHUNK))
    quantiles = [i / n_chunks for i in range(1, n_chunks + 1)]
    bounds = df.agg(F.percentile_approx(sort_key, quantiles, 20 * n_chunks)).collect()[
        0
    ][0] or [0]
    chunked_df = df.withColumn("_order", sort_key).select(
        *df.columns, _chunk_index("_order", bounds).alias("batch")
    )
    staging = replace(target, path=f"{target.path}-staged-{uuid.uuid4().hex}")
    write_once(chunked_df, staging.path, target.file_format, ["batch"])
    for batch_id, chunk in enumerate(
        sorted(staging.batches(), key=int), start=len(target.batches())
    ):
        target.adopt(staging, chunk, format_batch_name(batch_id))
        yield batch_id


def _chunk_index(column: str, bounds: Sequence[int], offset: int = 0) -> Column:
    """Build a binary search expression that counts the sorted `bounds` below the value of `column`."""
    if not bounds:
        return F.lit(offset)
    middle = len(bounds) // 2
    upper_half = _chunk_index(column, bounds[middle + 1 :], offset + middle + 1)
    return F.when(F.col(column) > bounds[middle], upper_half).otherwise(
        _chunk_index(column, bounds[:middle], offset)
    )


@contextmanager
def started(
    writer: DataStreamWriter, checkpoint_folder: str
) -> Iterator[StreamingQuery]:
    """Start a query or resume it from its checkpoint, and stop it on exit."""
    query = writer.option("checkpointLocation", checkpoint_folder).start()
    try:
        yield query
    finally:
        query.stop()


def process_all_input(query: StreamingQuery, feed: Feed) -> None:
    """Process all available input, then the input added by each iteration of `feed`."""
    query.processAllAvailable()
    for _ in feed:
        query.processAllAvailable()


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint_folder: str,
    feed: Feed = (),
) -> None:
    """Call `handler` with each micro-batch and its name until the input is exhausted. A later call resumes."""
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, batch_id: handler(batch_df, format_batch_name(batch_id))
    )
    with started(writer, checkpoint_folder) as query:
        process_all_input(query, feed)
