"""Reshape data between wide rows, year rows and month rows.

A *year row* holds the twelve monthly values of one measure as an array. Data is shuffled in that form
to avoid repeating its long keys for every month, and is exploded into month rows afterwards.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from wattledger.functions.cells import number
from wattledger.layouts import month_columns


def cell_array(columns: Sequence[str]) -> Column:
    """Combine the given columns into an array."""
    return expr(f"array({', '.join(columns)})")


def family_cells(family: str) -> Column:
    """Return the twelve month cells of a column family as an array."""
    return cell_array(month_columns(family))


def build_month_array(sql_template: str) -> Column:
    """Build an array by evaluating ``sql_template`` for each ``{month}`` from 0 to 11."""
    return cell_array([sql_template.format(month=month) for month in range(12)])


def parse_month_cells(column: str) -> Column:
    """Parse an array of twelve text cells as numbers. Unrolled because Spark lambdas do not support codegen."""
    return array(*(number(expr(f"{column}[{month}]")) for month in range(12)))


def unpivot_families(
    df: DataFrame, families: Mapping[str, str], label: str, id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot each row to one year row of text ``cells`` per family; ``families`` maps each to its ``label`` value."""
    stack_args = ", ".join(
        f"'{name}', array({', '.join(month_columns(family))})"
        for family, name in families.items()
    )
    return df.selectExpr(
        *id_columns, f"stack({len(families)}, {stack_args}) AS ({label}, cells)"
    )


def explode_months(year_rows: DataFrame) -> DataFrame:
    """Explode ``year`` and its twelve ``numbers`` into a ``measured_on`` and ``value`` per non-null month."""
    other_columns = [
        column for column in year_rows.columns if column not in ("year", "numbers")
    ]
    return (
        # Use an outer explode: for an inner one, Spark adds an empty-array filter that recomputes the array.
        year_rows.selectExpr(
            *other_columns, "year", "posexplode_outer(numbers) AS (month, value)"
        )
        .filter("value IS NOT NULL")
        .selectExpr(
            *other_columns, "make_date(year, month + 1, 1) AS measured_on", "value"
        )
    )


def aggregate_months(
    year_rows: DataFrame, keys: Sequence[str], agg_func: str = "sum"
) -> DataFrame:
    """Aggregate ``numbers`` element-wise per ``keys`` and ``year`` with the SQL function ``agg_func``."""
    return year_rows.groupBy(*keys, "year").agg(
        build_month_array(agg_func + "(numbers[{month}])").alias("numbers")
    )


def pivot_sensors(series: DataFrame, sensors: list[str]) -> DataFrame:
    """Pivot to one row per plant and month with a column per sensor. Missing values are null."""
    return (
        series.groupBy("plant_id", "measured_on")
        .pivot("sensor_name", sensors)
        .agg(F.max("value"))
    )
