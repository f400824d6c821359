"""Search functions for integer arrays sorted in ascending order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_below(array: str, bound: str) -> Column:
    """Count the elements less than `bound` using binary search. The array must not be empty."""
    candidate_count = "found + shiftleft(1, bit)"
    return F.expr(
        f"aggregate(sequence(int(log2(size({array}))) + 1, 0), 0, "
        f"(found, bit) -> if(get({array}, {candidate_count} - 1) < {bound}, {candidate_count}, found))"
    )


def merged_positions(array: str, bounds: str, offset: str) -> Column:
    """Return the index of each bound after adding `offset` to `bounds` and merging them into `array`.

    A bound sorts before equal elements, so its merged index minus its index in `bounds` is the number of smaller
    elements. With many bounds, a single merge is several times cheaper than one binary search per bound.
    """
    tagged = f"concat(transform({array}, x -> 2 * x + 1), transform({bounds}, x -> 2 * (x + {offset})))"
    return F.expr(
        f"filter(transform(sort_array({tagged}), (x, i) -> if(x % 2 = 0, i, -1)), i -> i >= 0)"
    )
