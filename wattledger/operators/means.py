"""Deterministic means of distinct readings, independent of duplicates and input order.

Readings are summed as decimals, so 0.4, -0.1 and -0.3 cancel exactly. Duplicate values count once:
10, 10 and 40 have a mean of 25. Readings are never collected in memory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lag, row_number

from wattledger.operators.partitioning import repartition_by_source_size
from wattledger.operators.reshape import build_month_array

# No decimal type covers the full range of doubles. Readings from 1e-6 up to 1e12 have scale 0 and are summed to 15
# decimal places; each further bucket of 18 orders of magnitude is summed separately, in units of 10^scale.
_SCALE = "greatest(int(18 * floor((coalesce(log10(abs(value)), 0) + 6) / 18)), -306)"
_SCALED_VALUE = "CAST(value / pow(10, scale) AS decimal(38, 15))"

# A total three buckets below another is too small to affect a double. So only the highest non-zero bucket for each
# bucket index modulo 3 matters, and those three are summed in a fixed order.
_MEAN = " + ".join(
    f"coalesce(max_by(double(total), {scale_expr}) / sum(readings) * pow(10, max({scale_expr})), 0)"
    for scale_expr in (
        f"IF(total != 0 AND pmod(scale, 54) = {offset}, scale, NULL)"
        for offset in (0, 18, 36)
    )
)


def compute_distinct_means(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and return the mean of the distinct readings as ``value`` and their count as ``distinct_values``."""
    return _compute_exact_means(readings.select(*keys, "value").distinct(), keys)


def compute_monthly_distinct_means(
    yearly_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per ``keys`` and ``year``, with the mean of each month's distinct values in ``numbers``.

    Other columns take their minimum. Duplicate rows are dropped before the shuffle, and the rest are partitioned
    by all keys and the year, so even a plant with a third of the rows is spread over many tasks. The partition count
    scales with input size. A task holds each exploded reading once, without the other columns.
    """
    group_cols = [*keys, "year"]
    attribute_cols = [
        column for column in yearly_df.columns if column not in (*group_cols, "numbers")
    ]
    # Spark can use code generation when grouping by twelve columns, but not when grouping by an array.
    wide_df = yearly_df.selectExpr(
        *group_cols,
        *attribute_cols,
        *_build_month_expressions("numbers[{month}] AS month_{month}"),
    ).distinct()
    readings = _explode_labels_and_readings(
        repartition_by_source_size(wide_df, *group_cols), group_cols, attribute_cols
    )
    # Sort-based deduplication holds the readings once, whereas distinct() would hold them in two hash tables.
    previous_value = lag("value").over(
        Window.partitionBy(*group_cols, "month").orderBy("value")
    )
    distinct_df = readings.withColumn("previous", previous_value).filter(
        "previous IS NULL OR value != previous"
    )
    means_df = (
        _compute_exact_means(distinct_df, [*group_cols, "head", "month"])
        .groupBy(*group_cols)
        .agg(
            *(F.max(f"head.{column}").alias(column) for column in attribute_cols),
            build_month_array(
                "max(IF(month = {month}, value, head.month_{month}))"
            ).alias("numbers"),
        )
    )
    return means_df.select(*group_cols, *attribute_cols, "numbers")


def _explode_labels_and_readings(
    df: DataFrame, group_cols: Sequence[str], attribute_cols: Sequence[str]
) -> DataFrame:
    """Explode each group into one header row and one (``month``, ``value``) row per reading.

    The header row's ``head`` struct holds the minimum of each of the ``attribute_cols``. Most groups have a single
    row and need no averaging, so their monthly values stay in ``head`` and are not exploded.
    """
    # Any row in the group can supply the header, so the ordering needs no tie-breaker.
    group_window = Window.partitionBy(*group_cols).orderBy("year")
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged_df = df.withColumns(
        {
            "is_first": row_number().over(group_window) == 1,
            "alone": count("*").over(unbounded_window) == 1,
            **{
                column: F.min(column).over(unbounded_window)
                for column in attribute_cols
            },
        }
    )
    head_fields = ", ".join(
        [
            *attribute_cols,
            *_build_month_expressions(
                "IF(alone, month_{month}, NULL) AS month_{month}"
            ),
        ]
    )
    slots_expr = f"IF(alone, array(NULL), array(NULL, {', '.join(_build_month_expressions('month_{month}'))}))"
    return (
        flagged_df.selectExpr("*", f"posexplode_outer({slots_expr}) AS (slot, value)")
        .filter("IF(slot = 0, is_first, value IS NOT NULL)")
        .selectExpr(
            *group_cols,
            f"IF(slot = 0, struct({head_fields}), NULL) AS head",
            "slot - 1 AS month",
            "value",
        )
    )


def _compute_exact_means(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    scale_totals_df = (
        readings.withColumn("scale", expr(_SCALE))
        .groupBy(*keys, "scale")
        .agg(
            F.sum(expr(_SCALED_VALUE)).alias("total"),
            count("*").alias("readings"),
            F.min("value").alias("value"),
        )
    )
    return scale_totals_df.groupBy(*keys).agg(
        expr(f"IF(sum(readings) = 1, min(value), {_MEAN}) AS value"),
        F.sum("readings").alias("distinct_values"),
    )


def _build_month_expressions(template: str) -> list[str]:
    return [template.format(month=month) for month in range(12)]
