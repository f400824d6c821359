"""Explode a range of integers into rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STRIDE = 65_536


def explode_range(df: DataFrame, start: str, end: str, output_col: str) -> DataFrame:
    """Return one row per integer from `start` to `end`, inclusive. Requires `end` >= `start`.

    The range is exploded in two steps, so even billions of values are never materialized as a single array.
    """
    return (
        df.withColumn("_from", F.expr(f"explode(sequence({start}, {end}, {_STRIDE}))"))
        .withColumn(
            output_col,
            F.expr(f"explode(sequence(_from, least(_from + {_STRIDE - 1}, {end})))"),
        )
        .drop("_from")
    )
