"""Collect a size-limited sample of labelled texts for training a classifier."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.llm.frames import content_key, saved, valid_text

# Texts larger than this fraction of the sample's byte budget are excluded.
_MAX_SHARE_OF_ONE_TEXT = 0.1


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    *,
    max_rows: int,
    max_bytes: int = 48 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> pa.Table:
    """Collect up to `max_rows` distinct, untruncated texts totalling at most `max_bytes`.

    The result contains `text` and the 0/1 `label_cols`. Sampling and ordering are hash-based, so they do not
    depend on partitioning. Label rows with a null id or value are dropped, and null text is treated as empty.
    Conflicting labels for an id or text resolve to 1. The sampled labels (at most `max_rows`) are broadcast,
    so the corpus text is scanned once and not shuffled.
    """
    label_aliases = [f"label_{i}" for i in range(len(label_cols))]
    max_label_exprs = [F.max(name).alias(name) for name in label_aliases]
    docs = docs.select(F.col(id_col).alias("id"), valid_text(text_col).alias("text"))
    sampled_labels = (
        labels.select(
            id_col, *((F.col(name).cast("int") > 0).cast("int") for name in label_cols)
        )
        .toDF("id", *label_aliases)
        .dropna()
        .groupBy("id")
        .agg(*max_label_exprs)
        .join(docs.select("id").distinct(), "id", "left_semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )
    examples = saved(
        docs.join(F.broadcast(sampled_labels), "id")
        .groupBy("text")
        .agg(*max_label_exprs)
        .withColumns({"key": content_key("text"), "size": F.octet_length("text")}),
        "examples",
    ).filter(F.col("size") <= max_bytes * _MAX_SHARE_OF_ONE_TEXT)

    sizes = examples.select("key", "size").orderBy("key").limit(max_rows).toArrow()
    num_rows = np.searchsorted(np.cumsum(sizes["size"].to_numpy()), max_bytes, "right")
    last_key = sizes["key"][num_rows - 1].as_py() if num_rows else b""
    sample = examples.filter(F.col("key") <= F.lit(last_key)).orderBy("key").toArrow()
    return sample.select(["text", *label_aliases]).rename_columns(["text", *label_cols])
