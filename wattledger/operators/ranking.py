"""Top-N rows, row numbers and medians for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    pmod,
    struct,
    when,
)

from wattledger.operators.joins import with_group_totals
from wattledger.session import get_shuffle_partitions

_SKETCH_ACCURACY = 10_000
_MIN_BUCKETS = 256
_SKEW_TOLERANCE_ROWS = 1_000


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    Spark also applies the limit before the shuffle, so each input partition sends at most
    ``limit`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(f"`{rank_column}` <= {limit}")


def get_last_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group when sorted by the ``order_by`` columns."""
    return get_top_n_per_group(
        df, keys, [desc(column) for column in order_by], 1, "_rank"
    ).drop("_rank")


def is_evenly_distributed(df: DataFrame, keys: Sequence[str]) -> bool:
    """Check that partitions by ``keys`` would stay within about twice the mean size. Only counts are shuffled."""
    num_buckets = max(get_shuffle_partitions(df.sparkSession), _MIN_BUCKETS)
    bucket_counts = df.groupBy(pmod(F.hash(*keys), lit(num_buckets))).count()
    max_rows, total_rows = bucket_counts.selectExpr("max(count)", "sum(count)").first()
    return (
        not total_rows
        or max_rows <= 2 * total_rows / num_buckets + _SKEW_TOLERANCE_ROWS
    )


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], bucket: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, and the group's row count as ``group_rows``.

    Rows are ordered by ``bucket`` and then by ``order_by``. Each bucket is sorted independently and
    offset by the row counts of the preceding buckets, so ``bucket`` should split a group into a
    bounded number of similarly sized ranges.
    """
    bucketed = df.withColumn("_band", struct(*keys, bucket.alias("_place")))
    group_window = Window.partitionBy(*(f"_band.{key}" for key in keys))
    offsets = (
        bucketed.groupBy("_band")
        .count()
        .select(
            "_band",
            (
                F.sum("count").over(group_window.orderBy("_band._place")) - col("count")
            ).alias("_before"),
            F.sum("count").over(group_window).alias("group_rows"),
        )
    )
    local_rank = F.row_number().over(Window.partitionBy("_band").orderBy(*order_by))
    return (
        bucketed.join(offsets, "_band")
        .withColumn("position", col("_before") + local_rank)
        .drop("_band", "_before")
    )


def compute_exact_medians(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the exact ``median`` of ``column`` per group, averaging the middle two values for even counts.

    Spark's built-in exact median holds the whole group in memory. Here approximate percentiles first
    bound the median to a few ten-thousandths of the group. Values outside the bounds are only counted,
    and just the distinct values within them are sorted.
    """
    value = col(column)
    margin = 3 / _SKETCH_ACCURACY
    values = df.filter(value.isNotNull()).select(*keys, column)
    with_bounds = with_group_totals(
        values,
        keys,
        column,
        bracket=percentile_approx(
            column, [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY
        ),
    )
    clamped = least(greatest(value, expr("bracket[0]")), expr("bracket[1]"))
    group_window = Window.partitionBy(*keys)
    value_counts = (
        with_bounds.groupBy(*keys, clamped.alias(column))
        .count()
        .withColumns(
            {
                "reached": F.sum("count").over(group_window.orderBy(column)),
                "total": F.sum("count").over(group_window),
            }
        )
    )
    lower = F.min(when(expr("2 * reached >= total"), value))
    upper = F.min(when(expr("2 * reached > total"), value))
    return value_counts.groupBy(*keys).agg(((lower + upper) / 2).alias("median"))
