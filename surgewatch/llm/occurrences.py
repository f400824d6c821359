"""Compute corpus-wide occurrence counts for the hashes of each distinct text, without a Spark row per hash.

Texts are hash-partitioned into blocks by content. Each block pre-aggregates its hash counts and sends them as packed
arrays to buckets that range-partition the hash space. Each bucket sums the partial counts, and the totals are
cogrouped with the original blocks. This limits skew: a hash found in a third of all texts still adds only one entry
per block to its bucket, and texts are deduplicated before the first shuffle. Blocks and buckets have a fixed
expected size, so their number grows with the corpus.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.llm.frames import content_key, make_balanced_groups
from surgewatch.llm.ragged import Ragged, run_offsets

BLOCK_BYTES = 8 << 20
_ROW_OVERHEAD_BYTES = 64


def map_with_occurrences(
    texts: DataFrame,
    extract_records: Callable[[Ragged], Ragged],
    transform_block: Callable[[pa.Table, Ragged, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `transform_block` to blocks of the distinct values of the binary column `data`.

    `extract_records` converts texts to records with a well-mixed unsigned 64-bit `hash` field. `transform_block`
    receives a block (key, data, copies), its records, and for each record the number of records with that hash
    across all distinct texts. Buckets compare only 32 bits of a hash, so collisions occasionally inflate a count.
    Counts are never too low, and equal hashes always get equal counts.
    """
    total_bytes = (
        texts.agg(
            F.sum(F.octet_length("data").cast("long") + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    n_blocks, group_by = make_balanced_groups(
        texts.sparkSession, total_bytes / BLOCK_BYTES
    )

    def extract_block_records(block: pa.Table) -> Ragged:
        return Ragged.stack(map(extract_records, Ragged.of(block["data"]).slices()))

    def compute_partial_counts(block: pa.Table) -> pa.Table:
        hashes, counts = np.unique(
            extract_block_records(_deduplicate_texts(block)).values["hash"],
            return_counts=True,
        )
        buckets = ((hashes >> 32) * np.uint64(n_blocks) >> 32).astype(np.int32)
        offsets = run_offsets(buckets)
        return pa.table(
            {
                "asker": pa.repeat(block["block"][0], len(offsets) - 1),
                "bucket": buckets[offsets[:-1]],
                "hashes": Ragged(hashes.astype(np.uint32), offsets).to_binary(),
                "counts": Ragged(counts.astype(np.uint32), offsets).to_binary(),
            }
        )

    def apply_global_counts(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        block = _deduplicate_texts(block)
        records = extract_block_records(block)
        # Buckets are hash ranges, so sorting by bucket aligns the counts with the sorted distinct hashes.
        totals = Ragged.of(global_counts.sort_by("bucket")["counts"], np.uint32).values
        _, inverse_indices = np.unique(records.values["hash"], return_inverse=True)
        return transform_block(block, records, totals[inverse_indices].astype(np.int64))

    blocks = (
        texts.select(
            content_key("data").alias("key"),
            "data",
            F.lit(1).cast("long").alias("copies"),
        )
        .withColumn("block", F.pmod(F.hash("key"), F.lit(n_blocks)))
        .mapInArrow(
            _deduplicate_batches, "key binary, data binary, copies long, block int"
        )
    )
    partial_counts = group_by(blocks, "block").applyInArrow(
        compute_partial_counts, "asker int, bucket int, hashes binary, counts binary"
    )
    global_counts = group_by(partial_counts, "bucket").applyInArrow(
        _count_occurrences, "asker int, bucket int, counts binary"
    )
    return (
        group_by(blocks, "block")
        .cogroup(group_by(global_counts, "asker"))
        .applyInArrow(apply_global_counts, schema)
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _deduplicate_texts(pa.Table.from_batches([batch])).to_batches()


def _deduplicate_texts(texts: pa.Table) -> pa.Table:
    codes = texts["key"].combine_chunks().dictionary_encode().indices.to_numpy()
    _, first_indices = np.unique(codes, return_index=True)
    copies = np.bincount(codes, texts["copies"].to_numpy()).astype(np.int64)
    return texts.take(first_indices).set_column(
        texts.schema.get_field_index("copies"), "copies", pa.array(copies)
    )


def _count_occurrences(questions: pa.Table) -> pa.Table:
    partial_counts = Ragged.of(questions["counts"], np.uint32)
    _, inverse_indices = np.unique(
        Ragged.of(questions["hashes"], np.uint32).values, return_inverse=True
    )
    totals = np.minimum(
        np.bincount(inverse_indices, partial_counts.values), np.iinfo(np.uint32).max
    ).astype(np.uint32)
    global_counts = Ragged(totals[inverse_indices], partial_counts.offsets).to_binary()
    return questions.select(["asker", "bucket"]).append_column("counts", global_counts)
