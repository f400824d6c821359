"""Greedy chain traversal: select the first hop, then the next hop at or after its resume position, and so on.

A hop is a row with a `position` and a greater `resume`; a null `resume` ends the chain. Whether a hop is
selected depends on all previously selected hops, which no window function can express. This is the only step
of the batch operators that runs in Python.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.plans.lookup import Lookup
from surgewatch.plans.workspace import checkpoint

BLOCK_POSITIONS = 65_536
FAN_IN = 64

_MAX_POSITION = 2**63 - 1


def follow_chain(hops: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hops selected by each key's chain, numbered from 1 in `step_no`.

    A key's hops stream through one task in constant memory, so use this when the number of hops is bounded
    by the time range, such as one per window.
    """
    return _walk(hops.withColumn("_steps", F.lit(1).cast("bigint")), keys).drop(
        "_steps"
    )


def follow_listed_chain(df: DataFrame, keys: Sequence[str], hops: str) -> DataFrame:
    """Like `follow_chain`, for one row per key with its `hops` in a sorted array. Needs no sort or shuffle."""
    exploded = df.selectExpr(*keys, f"posexplode({hops}) AS (_index, _hop)")
    return _walk_in_order(
        exploded.selectExpr(*keys, "_hop.*", "1L AS _steps", "_index = 0 AS _first")
    ).drop("_steps")


def follow_dense_chain(
    hops: DataFrame,
    keys: Sequence[str],
    block_positions: int = BLOCK_POSITIONS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Like `follow_chain`, for keys with any number of hops.

    Positions must be distinct and non-negative, and all hops of a key must have the same length. A chain can
    then enter a block of positions only within one hop length of its start. Blocks are reduced in parallel to
    one shortcut per possible entry point. The much shorter chain of shortcuts is solved recursively and
    determines each block's actual entry point.
    """
    weighted = hops.selectExpr("*", "resume - position AS _length", "1L AS _steps")
    return _walk_in_blocks(weighted, list(keys), block_positions, fan_in).drop(
        "_length", "_steps"
    )


def _walk_in_blocks(
    hops: DataFrame, keys: list[str], block_size: int, fan_in: int
) -> DataFrame:
    hops = checkpoint(hops)
    long_chains = Lookup(
        hops.filter(f"position >= {block_size}").select(*keys).distinct(), keys
    )
    if long_chains.is_empty:
        return _walk(hops, keys)

    block_start = F.expr(f"position - position % {block_size}")
    blocks = hops.withColumn("_block", block_start)
    pruned = blocks.select(*keys, "_block", "position", "_length", "resume", "_steps")
    shortcuts = (
        long_chains.join_to(pruned, "left_semi")
        .groupBy(*keys, "_block")
        .applyInArrow(_compute_block_exits, pruned.schema)
    )
    entry_points = _walk_in_blocks(
        shortcuts.drop("_block"), keys, block_size * fan_in, fan_in
    ).select(
        *keys,
        block_start.alias("_block"),
        F.col("position").alias("_entry"),
        F.expr("step_no - 1").alias("_before"),
    )
    candidate_hops = blocks.join(entry_points, [*keys, "_block"], "left").filter(
        "_block = 0 OR position >= _entry"
    )
    return (
        _walk(candidate_hops, [*keys, "_block"])
        .withColumn("step_no", F.expr("step_no + coalesce(_before, 0)"))
        .drop("_block", "_entry", "_before")
    )


def _walk(hops: DataFrame, keys: Sequence[str]) -> DataFrame:
    is_first = F.row_number().over(Window.partitionBy(*keys).orderBy("position")) == 1
    return _walk_in_order(
        hops.withColumn("_first", is_first).sortWithinPartitions(*keys, "position")
    )


def _walk_in_order(sorted_hops: DataFrame) -> DataFrame:
    schema = sorted_hops.selectExpr("*", "CAST(NULL AS bigint) AS step_no").schema
    return sorted_hops.mapInArrow(_traverse_hops, schema).drop("_first")


def _traverse_hops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the selected hops with `step_no`. Successors are precomputed, so skipped hops add no Python iterations."""
    resume_position, total_steps = _MAX_POSITION, 0
    for batch in batches:
        chain_ids = np.cumsum(batch["_first"].to_numpy(zero_copy_only=False))
        positions = batch["position"].to_numpy()
        resumes = batch["resume"].cast(pa.int64()).fill_null(_MAX_POSITION).to_numpy()
        # Chain 0 continues from the previous batch. Positions are dense-ranked to pack (chain, position) into one key.
        unique_positions = np.unique(positions)
        sort_keys = chain_ids * len(unique_positions) + unique_positions.searchsorted(
            positions
        )
        successors = sort_keys.searchsorted(
            chain_ids * len(unique_positions) + unique_positions.searchsorted(resumes)
        )
        selected = []
        index = sort_keys.searchsorted(unique_positions.searchsorted(resume_position))
        while index < len(batch):
            selected.append(index)
            index = successors[index]
        if selected:
            steps = batch["_steps"].to_numpy()[selected]
            chain_ids = chain_ids[selected]
            prior_steps = np.cumsum(steps) - steps
            prior_steps += np.where(
                chain_ids == 0,
                total_steps,
                -prior_steps[chain_ids.searchsorted(chain_ids)],
            )
            resume_position = resumes[selected[-1]]
            total_steps = prior_steps[-1] + steps[-1]
            yield batch.take(selected).append_column(
                "step_no", pa.array(prior_steps + 1)
            )


def _compute_block_exits(block: pa.Table) -> pa.Table:
    """Compute the exit position and step count for each hop at which a chain can enter the block."""
    block = block.sort_by("position")
    positions = block["position"].to_numpy()
    resumes = block["resume"].to_numpy().copy()
    steps = block["_steps"].to_numpy().copy()

    # Pointer doubling: each pass merges every hop with its successor, until all hops point outside the block.
    successors = np.searchsorted(positions, resumes)
    while (pending := np.flatnonzero(successors < len(positions))).size:
        next_indices = successors[pending]
        steps[pending] += steps[next_indices]
        resumes[pending] = resumes[next_indices]
        successors[pending] = successors[next_indices]

    max_incoming_resume = block["_block"][0].as_py() + block["_length"][0].as_py() - 1
    shortcuts = block.drop_columns(["resume", "_steps"])
    shortcuts = shortcuts.append_column("resume", pa.array(resumes)).append_column(
        "_steps", pa.array(steps)
    )
    return shortcuts.slice(0, np.searchsorted(positions, max_incoming_resume) + 1)
