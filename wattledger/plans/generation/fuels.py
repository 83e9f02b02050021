"""Generation by fuel: fuel mix, rankings, percentile bands and primary fuel switches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, percentile_approx, when, year

from wattledger.layouts import TOTAL_FUEL
from wattledger.operators.ranking import get_top_n_per_group
from wattledger.plans.inventory.master import load_plants_by_state
from wattledger.plans.production.series import load_generation, load_series

TOP_PLANTS = 10
BAND_PERCENTILES = (10, 50, 90, 99)

_SKETCH_ACCURACY = 1000


def compute_fuel_mix(generation: DataFrame, plants: DataFrame) -> DataFrame:
    """Aggregate annual net generation by state and fuel class. Plants with no known state are grouped under null."""
    by_plant = (
        _with_year(generation)
        .groupBy("plant_id", "year", "mer")
        .agg(F.sum("value").alias("net_mwh"))
    )
    with_state = by_plant.join(plants.select("plant_id", "state"), "plant_id", "left")
    by_state = with_state.groupBy("state", "year", "mer").agg(
        F.sum("net_mwh").alias("net_mwh"), count("*").alias("plants")
    )
    total = F.sum("net_mwh").over(Window.partitionBy("state", "year"))
    return by_state.withColumn("share", when(total > 0, col("net_mwh") / total))


def rank_producers(generation: DataFrame, limit: int = TOP_PLANTS) -> DataFrame:
    """Rank the top producers per year and fuel class by generation rounded to the kWh, breaking ties by plant id."""
    by_plant = (
        _with_year(generation)
        .groupBy("year", "mer", "plant_id")
        .agg(
            F.sum("value").alias("net_mwh"),
            # Count distinct months with a bitmask to avoid a second shuffle.
            expr("bit_count(bit_or(shiftleft(1, month(measured_on)))) AS months"),
        )
    )
    ranked = get_top_n_per_group(
        by_plant, ["year", "mer"], [F.round("net_mwh", 3).desc(), "plant_id"], limit
    )
    return ranked.select("year", "mer", "rank", "plant_id", "net_mwh", "months")


def compute_percentile_bands(generation: DataFrame) -> DataFrame:
    """Compute approximate percentiles of monthly generation per fuel class and year, with at most 0.1% rank error."""
    fractions = [percentile / 100 for percentile in BAND_PERCENTILES]
    quantiles = (
        _with_year(generation)
        .groupBy("mer", "year")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("value", fractions, _SKETCH_ACCURACY).alias("bands"),
        )
    )
    band_exprs = (
        f"bands[{index}] AS p{percentile}"
        for index, percentile in enumerate(BAND_PERCENTILES)
    )
    return quantiles.selectExpr("mer", "year", "value_count", *band_exprs)


def find_fuel_switches(fuel_use: DataFrame) -> DataFrame:
    """Return the years in which a plant's primary (most consumed) fuel changed from its previous reported year."""
    monthly_use = _with_year(fuel_use).filter("value > 0")
    annual_use = monthly_use.groupBy("plant_id", "year", "fuel").agg(
        F.sum("value").alias("mmbtu")
    )
    primary_fuels = (
        annual_use.groupBy("plant_id", "year")
        .agg(
            expr("min(struct(-round(mmbtu, 3), fuel, mmbtu)) AS main"),
            F.sum("mmbtu").alias("total"),
        )
        .selectExpr("plant_id", "year", "main.fuel", "main.mmbtu / total AS share")
    )
    plant_window = Window.partitionBy("plant_id").orderBy("year")
    lag_columns = {
        f"previous_{column}": lag(column).over(plant_window)
        for column in ("year", "fuel", "share")
    }
    return primary_fuels.withColumns(lag_columns).filter("fuel != previous_fuel")


def state_fuel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each state's annual net generation by fuel class, with shares."""
    return compute_fuel_mix(
        load_generation(spark, data_dir), load_plants_by_state(spark, data_dir)
    )


def top_plants_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten largest producers of each fuel class in each year."""
    return rank_producers(load_generation(spark, data_dir))


def approx_generation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of monthly generation for each fuel class and year."""
    return compute_percentile_bands(load_generation(spark, data_dir))


def fuel_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect plants whose primary fuel changed from one reported year to the next."""
    return find_fuel_switches(load_series(spark, data_dir, [TOTAL_FUEL]))


def _with_year(series: DataFrame) -> DataFrame:
    return series.withColumn("year", year("measured_on"))
