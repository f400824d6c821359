"""Find documents that contain a benchmark item, verbatim or within a small edit distance.

The benchmark is indexed (see `cgk`) and broadcast to the executors, so the corpus is scanned without a shuffle. A
benchmark too large to broadcast is split into size-bounded shards, with one corpus scan per shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from surgewatch.llm.cgk import WALK_STEPS, ItemIndex
from surgewatch.llm.frames import (
    broadcast_object,
    saved,
    unique_column_name,
    valid_text,
)
from surgewatch.llm.hashing import LETTER_OR_DIGIT
from surgewatch.llm.ragged import Ragged
from surgewatch.plans.running import SUM, with_running_aggregate

MIN_ITEM_BYTES = min(WALK_STEPS)

_PUNCTUATION_TO_SPACE = bytes(
    byte if LETTER_OR_DIGIT[byte] else 0x20 for byte in range(256)
)
_SCAN_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class Decontaminator:
    """Detect benchmark contamination using approximate substring matching.

    A document matches an item if it has a substring whose byte-level edit distance to the item is at most
    `edit_share` times the item's length. Both are first lower-cased, and each run of ASCII whitespace and
    punctuation is collapsed to one space. Every reported match is verified by exact edit distance. Verbatim copies
    that start at a word boundary are always found, and LSH repetitions are added until `recall` is reached on
    copies with the maximum allowed edits at random positions.

    Null texts are treated as empty. Items shorter than `MIN_ITEM_BYTES` after normalisation would match by chance
    and are ignored. Items are deduplicated; duplicate documents each get a result. Texts are never truncated.
    Each index holds up to `shard_bytes` of item text, plus at most one extra item.
    """

    edit_share: float = 0.15
    recall: float = 0.95
    shard_bytes: int = 2 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_share < 1 and 0 < self.recall <= 1 and self.shard_bytes > 0
        ):
            raise ValueError(
                "edit_share must be in [0, 1), recall in (0, 1] and shard_bytes positive"
            )

    def with_leaks(
        self,
        docs_df: DataFrame,
        items_df: DataFrame,
        text_col: str = "text",
        output_col: str = "leaks",
    ) -> DataFrame:
        """Add or replace `output_col` with a sorted array of (item_id, distance) matches for each document.

        `items_df` must have `item_id` and `text` columns. All document rows are preserved. The array is empty for
        clean documents, and for every document if there are no items.
        """
        matches_col = unique_column_name(docs_df, f"{output_col}_found".lower())
        for shard_id, shard_df in enumerate(self._shards(items_df)):
            leaks = self._leaks(shard_df, valid_text(text_col))
            if shard_id:
                docs_df = saved(docs_df, "scanned")
                leaks = F.concat(matches_col, leaks)
            docs_df = docs_df.withColumn(matches_col, leaks)
        return docs_df.withColumn(output_col, F.sort_array(matches_col)).drop(
            matches_col
        )

    def keep_clean(
        self, docs_df: DataFrame, items_df: DataFrame, text_col: str = "text"
    ) -> DataFrame:
        """Filter out documents that contain a benchmark item, preserving all columns."""
        leaks_col = unique_column_name(docs_df, "leaks")
        return (
            self.with_leaks(docs_df, items_df, text_col, leaks_col)
            .filter(F.size(leaks_col) == 0)
            .drop(leaks_col)
        )

    def _shards(self, df: DataFrame) -> Iterator[DataFrame]:
        """Deduplicate the benchmark items and yield them in one or more size-bounded shards."""
        df = df.select("item_id", valid_text("text").alias("text")).distinct()
        df = df.withColumn("size", F.octet_length("text").cast("long")).filter(
            F.col("size") >= MIN_ITEM_BYTES
        )
        total_bytes = df.agg(F.sum("size")).first()[0] or 0
        if total_bytes <= self.shard_bytes:
            yield df
            return
        offsets_df = saved(
            with_running_aggregate(df, SUM, {"end": "size"}, order=["text", "item_id"]),
            "items",
        )
        for start in range(0, total_bytes, self.shard_bytes):
            yield offsets_df.filter(
                F.col("end").between(start + 1, start + self.shard_bytes)
            )

    def _leaks(self, shard_df: DataFrame, text: Column) -> Column:
        table = shard_df.toArrow().sort_by(
            [("text", "ascending"), ("item_id", "ascending")]
        )
        patterns = [
            row.tobytes().rstrip()
            for row in _normalise_texts(Ragged.of(pc.utf8_lower(table["text"])))
        ]
        patterns = pa.array(patterns, pa.binary())
        is_valid = pc.greater_equal(pc.binary_length(patterns), MIN_ITEM_BYTES)
        index = ItemIndex.with_recall(
            Ragged.of(patterns.filter(is_valid)),
            self.edit_share,
            self.recall,
            self.seed,
        )
        broadcast = broadcast_object(
            shard_df.sparkSession,
            (index, table["item_id"].filter(is_valid).combine_chunks()),
        )
        leak_schema = (
            StructType()
            .add("item_id", shard_df.schema["item_id"].dataType)
            .add("distance", IntegerType())
        )

        @F.arrow_udf(ArrayType(leak_schema))
        def find_leaked_items(texts: pa.Array) -> pa.Array:
            return _find_leaks(texts, *broadcast.value)

        return find_leaked_items(text)


def _find_leaks(texts: pa.Array, index: ItemIndex, item_ids: pa.Array) -> pa.Array:
    matches, offset = [], 0
    for batch in Ragged.of(pc.utf8_lower(texts)).slices(_SCAN_BATCH_BYTES):
        matches += [
            (offset + row, item, distance)
            for row, item, distance in index.matches(_normalise_texts(batch))
        ]
        offset += len(batch)
    rows, items, distances = np.array(matches, np.int32).reshape(-1, 3).T.copy()
    leaks = pa.StructArray.from_arrays(
        [item_ids.take(items), distances], ["item_id", "distance"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32), leaks
    )


def _normalise_texts(texts: Ragged) -> Ragged:
    """Collapse each run of separators to one space and strip leading ones. Expects lower-cased texts."""
    texts = texts.translate(_PUNCTUATION_TO_SPACE)
    in_word = texts.values != 0x20
    follows_word = np.concatenate([[False], in_word])
    follows_word[texts.offsets] = False
    return texts.select(in_word | follows_word[:-1])
