"""Plan training batches that minimize padding, using optimal length buckets and a per-batch token budget."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.llm.frames import saved, shuffle_partitions
from surgewatch.plans.running import SUM, with_running_aggregate

_COPIES_PER_ARRAY = 4096


@dataclass(frozen=True)
class LengthBucketPacker:
    """Split documents into sequences of at most `max_length` tokens, and pad each to one of `n_buckets` lengths.

    A batch holds as many padded sequences from one bucket as fit in `batch_tokens`. Only the last batch of a
    bucket may be partial. Documents are never truncated.
    """

    max_length: int = 2048
    n_buckets: int = 8
    batch_tokens: int = 65_536

    def __post_init__(self) -> None:
        if self.n_buckets < 1 or not 1 <= self.max_length <= self.batch_tokens:
            raise ValueError(
                "there must be a bucket, and a sequence of max_length must fit a batch"
            )

    def plan(
        self, docs: DataFrame, id_col: str = "doc_id", length_col: str = "n_tokens"
    ) -> DataFrame:
        """Return the id, `first_token`, `n_tokens`, `bucket`, `padded_length`, `batch_id` and `slot` per sequence.

        Batches are numbered consecutively from 0 and filled in order of a hash of id and position, which shuffles
        the data independently of the partitioning. A document whose length is null or not positive gets one row
        with 0 tokens and nulls in the remaining columns. Ids may be null, and each duplicate row gets its own
        slots. Other columns are ignored. Empty input produces an empty plan.
        """
        doc_lengths = docs.select(
            F.col(id_col).alias("id"),
            F.greatest(length_col, F.lit(0)).cast("long").alias("length"),
        )
        sequences = (
            saved(doc_lengths, "lengths")
            .selectExpr(
                "*",
                f"explode(sequence(0, greatest(length - 1, 0), {self.max_length})) AS first_token",
            )
            .selectExpr(
                "id",
                "first_token",
                f"int(least(length - first_token, {self.max_length})) AS n_tokens",
            )
        )
        non_empty = sequences.filter("n_tokens > 0")
        # Safe to collect: the histogram has at most `max_length` rows, regardless of corpus size.
        lengths, counts = (
            np.array(sorted(non_empty.groupBy("n_tokens").count().collect()), np.int64)
            .reshape(-1, 2)
            .T
        )
        bounds = np.array(
            optimal_bounds(lengths, counts, self.n_buckets) or [self.max_length]
        )
        bucket_sizes = np.bincount(
            np.searchsorted(bounds, lengths), counts, len(bounds)
        ).astype(np.int64)
        batch_counts = -(-bucket_sizes // (self.batch_tokens // bounds))
        assignments = self._placed(
            non_empty,
            bounds.tolist(),
            (np.cumsum(batch_counts) - batch_counts).tolist(),
        )
        empty = sequences.filter("n_tokens = 0")
        return assignments.unionByName(
            empty, allowMissingColumns=True
        ).withColumnRenamed("id", id_col)

    def batches(
        self,
        docs: DataFrame,
        pad_id: int,
        id_col: str = "doc_id",
        tokens_col: str = "tokens",
    ) -> DataFrame:
        """Build padded batches from documents with an array of token ids, skipping null and empty arrays.

        Each row has `batch_id`, `padded_length` and `sequences`, an array ordered by slot whose elements hold the
        id, `first_token`, `n_tokens` and the padded `tokens`. No row holds more than `batch_tokens` tokens.
        """
        doc_key = F.struct(
            F.col(id_col).alias("id"), F.xxhash64(tokens_col).alias("content")
        )
        docs = saved(
            docs.filter(F.size(tokens_col) > 0)
            .select(doc_key, tokens_col)
            .toDF("doc", "tokens"),
            "tokens",
        )
        chunk_expr = f"named_struct('first_token', bigint(i), 'tokens', slice(tokens, i + 1, {self.max_length}))"
        explode_chunks_expr = f"inline(transform(sequence(0, size(tokens) - 1, {self.max_length}), i -> {chunk_expr}))"
        padded = F.concat(
            "tokens",
            F.array_repeat(F.lit(pad_id), F.col("padded_length") - F.col("n_tokens")),
        )
        sequence = F.struct(
            F.col("doc.id").alias(id_col),
            "first_token",
            "n_tokens",
            padded.alias("tokens"),
        )
        return (
            self.plan(docs.select("doc", F.size("tokens").alias("n_tokens")), "doc")
            .join(
                docs.selectExpr("doc", explode_chunks_expr).dropDuplicates(
                    ["doc", "first_token"]
                ),
                ["doc", "first_token"],
            )
            .groupBy("batch_id", "padded_length")
            .agg(
                F.sort_array(F.collect_list(F.struct("slot", sequence.alias("row"))))[
                    "row"
                ].alias("sequences")
            )
        )

    def _placed(
        self, sequences: DataFrame, bounds: list[int], batch_offsets: list[int]
    ) -> DataFrame:
        """Assign each sequence a bucket, batch and slot.

        Sequences are ranked within their buckets in parallel shards, so no single task processes a whole bucket.
        """
        n_shards = 4 * shuffle_partitions(sequences.sparkSession)
        distinct_sequences = (
            sequences.groupBy("id", "first_token", "n_tokens")
            .agg(F.count("*").alias("copies"))
            .withColumn(
                "bucket",
                F.size(
                    F.filter(F.lit(bounds), lambda bound: bound < F.col("n_tokens"))
                ),
            )
            .withColumn(
                "draw",
                F.shiftrightunsigned(F.xxhash64("id", "first_token", "n_tokens"), 32),
            )
        )
        ranked = with_running_aggregate(
            distinct_sequences,
            SUM,
            {"end": "copies"},
            keys=["bucket"],
            order=["draw", "id", "first_token", "n_tokens"],
            block=F.shiftright(F.col("draw") * n_shards, 32),
        )
        batch_size_expr = f"({self.batch_tokens} div padded_length)"
        return (
            ranked.withColumn(
                "start",
                F.expr(
                    f"explode(sequence(end - copies, end - 1, {_COPIES_PER_ARRAY}))"
                ),
            )
            .withColumn(
                "rank",
                F.expr(
                    f"explode(sequence(start, least(start + {_COPIES_PER_ARRAY}, end) - 1))"
                ),
            )
            .withColumn("padded_length", F.get(F.lit(bounds), "bucket"))
            .withColumn(
                "batch_id",
                F.get(F.lit(batch_offsets), "bucket")
                + F.expr(f"rank div {batch_size_expr}"),
            )
            .withColumn("slot", F.expr(f"int(rank % {batch_size_expr})"))
            .select(
                "id",
                "first_token",
                "n_tokens",
                "bucket",
                "padded_length",
                "batch_id",
                "slot",
            )
        )


def optimal_bounds(
    lengths: Sequence[int], counts: Sequence[int], n_buckets: int
) -> list[int]:
    """Return up to `n_buckets` padded lengths that minimize padding for a histogram of ascending `lengths`.

    Uses dynamic programming: `cost[j]` is the minimum padded token count for the first `j` lengths, and each pass
    allows one more bucket. The optimal start of the last bucket is non-decreasing in `j`, so each pass can use the
    divide-and-conquer optimization.
    """
    cumulative_counts = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    cost = cumulative_counts * np.concatenate([[0], lengths]).astype(np.int64)
    backpointers = [np.zeros(len(cost), np.int64)]
    for _ in range(min(n_buckets, len(lengths)) - 1):
        next_cost = np.zeros_like(cost)
        best_start = np.zeros_like(cost)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low > high:
                continue
            j = (low + high) // 2
            starts = np.arange(min_start, min(max_start, j - 1) + 1)
            totals = (
                cost[starts]
                + (cumulative_counts[j] - cumulative_counts[starts]) * lengths[j - 1]
            )
            next_cost[j], best_start[j] = totals.min(), starts[totals.argmin()]
            stack += [
                (low, j - 1, min_start, best_start[j]),
                (j + 1, high, best_start[j], max_start),
            ]
        cost = next_cost
        backpointers.append(best_start)

    bounds, j = [], len(lengths)
    while j:
        bounds.append(int(lengths[j - 1]))
        j = backpointers.pop()[j]
    return bounds[::-1]
