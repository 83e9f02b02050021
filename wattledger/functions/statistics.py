"""Statistical functions for small array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_union,
    get,
    greatest,
    lit,
    shiftright,
    sort_array,
    transform,
)


def array_median(values: Column) -> Column:
    """Return the median of the non-null values (mean of the middle two for an even count), or null if none."""

    def compute_median(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        return (
            get(sorted_values, shiftright(size - 1, 1))
            + get(sorted_values, shiftright(size, 1))
        ) / 2

    # Bind the sorted array to a lambda argument so it is sorted once rather than at each reference.
    return transform(array(sort_array(array_compact(values))), compute_median)[0]


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the intersection over union of two arrays' distinct values, or 0 if both are empty."""
    return F.size(array_intersect(left, right)) / greatest(
        F.size(array_union(left, right)), lit(1)
    )
