"""Year-ahead forecast of each plant's monthly generation.

The forecast is the plant's recent level multiplied by its seasonal factor for the calendar month. Both are
medians over months with positive output, which makes them robust to outages and misplaced decimal points.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    max_by,
    median,
    month,
    try_element_at,
)

from wattledger.plans.production.series import load_plant_output
from wattledger.workspace import materialize

MIN_HISTORY_MONTHS = 24
LEVEL_MONTHS = 18


def fit_seasonal_model(history: DataFrame) -> DataFrame:
    """Compute ``level`` and per-calendar-month ``season`` and ``last_mwh`` for each plant with enough history.

    ``history`` has one row per plant and month, so window partitions are small. All windows share one shuffle.
    """
    plant_window = Window.partitionBy("plant_id")
    year_window, month_window = (
        Window.partitionBy("plant_id", period) for period in ("year", "month")
    )
    monthly_stats = (
        history.repartition("plant_id")
        .withColumns({"year": F.year("measured_on"), "month": month("measured_on")})
        .withColumn("output", expr("IF(net_mwh > 0, net_mwh, NULL)"))
        .withColumn("year_level", median("output").over(year_window))
        .withColumn("season", median(expr("output / year_level")).over(month_window))
        .withColumn(
            "age", count("output").over(plant_window.orderBy(desc("measured_on")))
        )
        .withColumn(
            "level",
            median(expr(f"IF(age <= {LEVEL_MONTHS}, output / season, NULL)")).over(
                plant_window
            ),
        )
    )
    seasonal_factors = monthly_stats.groupBy(
        "plant_id", "level", "month", "season"
    ).agg(
        max_by("net_mwh", "measured_on").alias("last_mwh"), count("*").alias("months")
    )
    return (
        seasonal_factors.groupBy("plant_id", "level")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(month, struct(season, last_mwh)))) AS by_month"
            ),
            F.sum("months").alias("months"),
        )
        .filter(f"months >= {MIN_HISTORY_MONTHS}")
        .drop("months")
    )


def backtest_latest_year(plant_output: DataFrame) -> DataFrame:
    """Backtest on the latest year, using the last earlier value of each calendar month as the baseline."""
    plant_output = materialize(plant_output, "plant-output")
    year = F.year("measured_on")
    test_year = plant_output.select(F.max(year)).scalar()
    models = fit_seasonal_model(plant_output.filter(year < test_year))
    month_params = try_element_at("by_month", month("measured_on"))
    test_rows = (
        plant_output.filter(year == test_year)
        .join(models, "plant_id")
        .withColumn("usual", month_params)
    )
    return test_rows.selectExpr(
        "plant_id",
        "measured_on",
        "net_mwh AS actual_mwh",
        "usual.last_mwh AS baseline_mwh",
        "round(coalesce(level * usual.season, usual.last_mwh, level, 0), 6) AS forecast_mwh",
    )


def forecast_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each plant's monthly generation for the latest year and compare it with the reported values."""
    return backtest_latest_year(load_plant_output(spark, data_dir))
