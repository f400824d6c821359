"""Exact quantiles from a histogram, for groups too large for `percentile` to aggregate in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.plans.lookup import Lookup
from surgewatch.plans.running import SUM, with_running_aggregate
from surgewatch.plans.workspace import checkpoint

VALUES_PER_BLOCK = 1_000_000


def compute_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute each key's row count (`total`) and the named percentiles of an integer `column`.

    Uses the nearest-rank method: the p-th percentile is the smallest value with at least p% of rows at or below it.
    """
    histogram = checkpoint(df.groupBy(*keys, column).count())
    block = F.expr(f"{column} div {VALUES_PER_BLOCK}")
    cumulative = with_running_aggregate(
        histogram, SUM, {"so_far": "count"}, keys=keys, order=[column], block=block
    )
    totals = Lookup(histogram.groupBy(*keys).agg(F.sum("count").alias("total")), keys)
    percentile_exprs = (
        F.expr(f"min(if(100 * so_far >= {percent} * total, {column}, NULL)) AS {name}")
        for name, percent in percentiles.items()
    )
    return (
        totals.join_to(cumulative, costly=True)
        .groupBy(*keys, "total")
        .agg(*percentile_exprs)
    )
