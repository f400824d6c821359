"""Running aggregates over groups that may be far too large for a single task."""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.plans.workspace import checkpoint


@dataclass(frozen=True)
class Aggregate:
    """An aggregate function paired with a function that merges two of its partial results."""

    over: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


SUM = Aggregate(F.sum, operator.add)
MIN = Aggregate(F.min, F.least)
MAX = Aggregate(F.max, F.greatest)


def with_running_aggregate(
    df: DataFrame,
    aggregate: Aggregate,
    outputs: Mapping[str, str],
    *,
    keys: Sequence[str] = (),
    order: Sequence[str | Column],
    block: Column | None = None,
) -> DataFrame:
    """Add running aggregates per key, including tied rows; `outputs` maps output columns to input columns.

    A plain window would sort all rows of a key in one task. Instead, the ordered rows are split into blocks
    that are scanned in parallel, and only one partial aggregate per block goes through the per-key window.

    `block` must be non-decreasing in `order`. Pass it when block size has a natural bound, such as hourly
    blocks of distinct millisecond timestamps. By default the blocks are Spark's sampled range partitions,
    which are balanced for any distribution as long as few rows tie on all `order` columns.
    """
    if block is None:
        # Range boundaries are sampled, so checkpoint to ensure that both scans see the same blocks.
        partitioned = df.repartitionByRange(*keys, *order)
        blocks = checkpoint(partitioned.withColumn("_block", F.spark_partition_id()))
    else:
        blocks = df.withColumn("_block", block)

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = (
        blocks.groupBy(*keys, "_block")
        .agg(
            *(
                aggregate.over(column).alias(f"_carried_{name}")
                for name, column in outputs.items()
            )
        )
        .withColumns(
            {
                f"_carried_{n}": aggregate.over(f"_carried_{n}").over(preceding_window)
                for n in outputs
            }
        )
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    local_aggs = blocks.withColumns(
        {n: aggregate.over(column).over(block_window) for n, column in outputs.items()}
    )

    def merge_partials(name: str) -> Column:
        prefix = F.col(f"_carried_{name}")
        local = F.col(name)
        return F.coalesce(aggregate.combine(prefix, local), prefix, local).alias(name)

    return local_aggs.join(prefix_aggs, [*keys, "_block"]).select(
        *df.columns, *map(merge_partials, outputs)
    )
