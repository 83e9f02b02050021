"""Seasonality, year-on-year trends and outliers in generation.

Each window partition and median covers one series or one plant's monthly totals, so it holds at most
one value per calendar month.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    count_if,
    expr,
    median,
    month,
    size,
    struct,
    year,
)

from wattledger.functions.months import month_index
from wattledger.functions.statistics import array_median
from wattledger.plans.production.series import (
    SENSOR_KEY,
    load_generation,
    load_plant_output,
)

MIN_YEARS_FOR_OUTLIERS = 5
MIN_YOY_RATIOS = 12
OUTLIER_Z_THRESHOLD = 3.5

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_NORMAL_QUARTILE = 0.6745
_MIN_DISPERSION = 0.000001


def with_trends(plant_output: DataFrame) -> DataFrame:
    """Add the prior-year ``net_mwh``, year-on-year ratio and trailing twelve-month total (null if incomplete)."""
    plant_window = Window.partitionBy("plant_id").orderBy("month")
    trailing_window = plant_window.rangeBetween(-11, 0)
    return (
        plant_output.withColumn("month", month_index("measured_on"))
        .withColumns(
            {
                "prior_year_mwh": F.max("net_mwh").over(
                    plant_window.rangeBetween(-12, -12)
                ),
                "trailing_months": count("net_mwh").over(trailing_window).cast("int"),
                "trailing_mwh": F.sum("net_mwh").over(trailing_window),
            }
        )
        .selectExpr(
            "plant_id",
            "measured_on",
            "net_mwh",
            "prior_year_mwh",
            "IF(prior_year_mwh > 0, net_mwh / prior_year_mwh, NULL) AS yoy_ratio",
            "trailing_months",
            "IF(trailing_months = 12, trailing_mwh, NULL) AS trailing_mwh",
        )
    )


def compute_monthly_shares(plant_output: DataFrame) -> DataFrame:
    """Average each calendar month's share of a plant's annual output over complete years with no negative month."""
    plant_year_window = Window.partitionBy("plant_id", "year")
    monthly_output = plant_output.withColumns(
        {"year": year("measured_on"), "month": month("measured_on")}
    ).withColumns(
        {
            "usable_months": count_if(col("net_mwh") >= 0).over(plant_year_window),
            "year_mwh": F.sum("net_mwh").over(plant_year_window),
        }
    )
    return (
        monthly_output.filter("usable_months = 12 AND year_mwh > 0")
        .groupBy("plant_id", "month")
        .agg(
            expr("avg(net_mwh / year_mwh) AS mean_share"),
            count("*").cast("int").alias("years"),
        )
    )


def find_outliers(generation: DataFrame) -> DataFrame:
    """Detect outliers by robust z-score, computed per series and calendar month across all years."""
    by_calendar_month = generation.groupBy(*SENSOR_KEY, month("measured_on")).agg(
        collect_list(struct("measured_on", "value")).alias("years")
    )
    monthly_stats = (
        by_calendar_month.filter(size("years") >= MIN_YEARS_FOR_OUTLIERS)
        .withColumn("median", array_median(col("years.value")))
        .withColumn(
            "mad",
            array_median(expr("transform(years.value, value -> abs(value - median))")),
        )
    )
    z_score_sql = f"IF(mad >= {_MIN_DISPERSION}, {_NORMAL_QUARTILE}D * (value - median) / mad, NULL) AS score"
    return (
        monthly_stats.selectExpr(*SENSOR_KEY, "median", "mad", "inline(years)")
        .selectExpr(
            "plant_id",
            "measured_on",
            "sensor_name",
            "value",
            "median",
            "mad",
            z_score_sql,
        )
        .filter(f"abs(score) > {OUTLIER_Z_THRESHOLD}")
    )


def compute_yoy_ratios(generation: DataFrame) -> DataFrame:
    """Compute each series' median year-on-year ratio from positive values; 0.99 means a 1% annual decline."""
    prior_year_window = (
        Window.partitionBy(*SENSOR_KEY)
        .orderBy(month_index("measured_on"))
        .rangeBetween(-12, -12)
    )
    ratios = generation.filter("value > 0").withColumn(
        "ratio", col("value") / F.max("value").over(prior_year_window)
    )
    return (
        ratios.filter("ratio IS NOT NULL")
        .groupBy(*SENSOR_KEY)
        .agg(
            count("*").alias("pairs"),
            median("ratio").alias("yearly_ratio"),
            add_months(F.min("measured_on"), -12).alias("first_month"),
            F.max("measured_on").alias("last_month"),
        )
        .filter(f"pairs >= {MIN_YOY_RATIOS}")
    )


def generation_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each plant's monthly generation with the year-on-year ratio and the trailing twelve-month total."""
    return with_trends(load_plant_output(spark, data_dir))


def seasonal_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each plant's average distribution of generation across the twelve calendar months."""
    return compute_monthly_shares(load_plant_output(spark, data_dir))


def generation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag generation outliers relative to the same series and calendar month in other years."""
    return find_outliers(load_generation(spark, data_dir))


def output_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each generation series' annual degradation rate, controlling for seasonality."""
    return compute_yoy_ratios(load_generation(spark, data_dir))
