"""Gap detection, gap filling and idle period detection for monthly time series.

Windows are partitioned by series, or by plant over monthly totals, so each partition holds at most
one row per calendar month regardless of the number of source rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, count, expr, lead, max_by, row_number

from wattledger.functions.months import month_index, month_diff
from wattledger.plans.production.series import (
    SENSOR_KEY,
    load_generation_years,
    load_series,
    aggregate_plant_output,
)

MAX_INTERPOLATED_MONTHS = 3
MIN_IDLE_MONTHS = 3


def find_gaps(series: DataFrame) -> DataFrame:
    """Return the ranges of missing months between consecutive observations of each series."""
    return (
        _with_next_value(series)
        .filter("missing_months > 0")
        .selectExpr(
            *SENSOR_KEY,
            "add_months(measured_on, 1) AS gap_start",
            "add_months(measured_on, missing_months) AS gap_end",
            "missing_months",
        )
    )


def fill_gaps(
    series: DataFrame, max_gap_months: int = MAX_INTERPOLATED_MONTHS
) -> DataFrame:
    """Resample each series to one row per month, marked ``observed``, ``interpolated`` (short gaps) or ``missing``."""
    monthly_rows = _with_next_value(series).withColumn(
        "step", expr("explode(sequence(0, coalesce(missing_months, 0)))")
    )
    return monthly_rows.selectExpr(
        "plant_id",
        "add_months(measured_on, step) AS measured_on",
        "sensor_name",
        f"""CASE WHEN step = 0 THEN value
                 WHEN missing_months <= {max_gap_months} THEN value + (next_value - value) * step / (missing_months + 1)
            END AS value""",
        f"""CASE WHEN step = 0 THEN 'observed'
                 WHEN missing_months <= {max_gap_months} THEN 'interpolated'
                 ELSE 'missing' END AS origin""",
    )


def find_idle_periods(
    generation_years: DataFrame, min_months: int = MIN_IDLE_MONTHS
) -> DataFrame:
    """Find periods of consecutive months in which a plant reported only zero or negative generation.

    An unreported month ends a period. ``resumed`` is true if the month after the period was reported.
    """
    plant_window = Window.partitionBy("plant_id").orderBy("measured_on")
    monthly_output = aggregate_plant_output(generation_years, "max").withColumn(
        "followed",
        lead("measured_on").over(plant_window).eqNullSafe(add_months("measured_on", 1)),
    )
    # Gaps and islands: month index minus row number is constant across consecutive idle months.
    idle_months = monthly_output.filter("net_mwh <= 0").withColumn(
        "spell", month_index("measured_on") - row_number().over(plant_window)
    )
    return (
        idle_months.groupBy("plant_id", "spell")
        .agg(
            F.min("measured_on").alias("first_month"),
            F.max("measured_on").alias("last_month"),
            count("*").cast("int").alias("months"),
            max_by("followed", "measured_on").alias("resumed"),
        )
        .filter(f"months >= {min_months}")
        .drop("spell")
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing months within each plant's series."""
    return find_gaps(load_series(spark, data_dir))


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every series to contiguous months, interpolating short gaps and flagging long ones."""
    return fill_gaps(load_series(spark, data_dir))


def idle_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages and mothballing: three or more consecutive reported months without output."""
    return find_idle_periods(load_generation_years(spark, data_dir))


def _with_next_value(series: DataFrame) -> DataFrame:
    series_window = Window.partitionBy(*SENSOR_KEY).orderBy("measured_on")
    with_next = series.withColumns(
        {
            "next_month": lead("measured_on").over(series_window),
            "next_value": lead("value").over(series_window),
        }
    )
    return with_next.withColumn(
        "missing_months", month_diff("measured_on", "next_month") - 1
    )
