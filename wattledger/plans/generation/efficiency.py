"""Plant efficiency metrics: heat rates, fuel consumption curves and station use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    covar_pop,
    expr,
    regr_intercept,
    regr_slope,
    var_pop,
)

from wattledger.layouts import ELECTRIC_FUEL, GROSS_GENERATION, NET_GENERATION, Metric
from wattledger.operators.joins import broadcast_if_small
from wattledger.operators.ranking import compute_exact_medians
from wattledger.plans.production.series import (
    load_series_inputs,
    build_series_year_rows,
)
from wattledger.workspace import materialize

MIN_MONTHS_FOR_CURVE = 12


def pivot_metrics(year_rows: DataFrame, **metrics: Metric) -> DataFrame:
    """Pivot the named metrics into columns, with one row per plant, fuel, prime mover, fuel class, unit and month."""
    pivoted = year_rows.groupBy("plant_id", "year", "fuel", "mover", "mer", "unit").agg(
        *(
            expr(f"max(numbers) FILTER (WHERE metric = '{metric.wording}') AS {name}")
            for name, metric in metrics.items()
        )
    )
    return pivoted.selectExpr(
        "plant_id", "year", "fuel", "mover", f"inline(arrays_zip({', '.join(metrics)}))"
    )


def compute_heat_rates(monthly_metrics: DataFrame) -> DataFrame:
    """Compute the annual heat rate (MMBtu/MWh) per plant, fuel and prime mover, with the exact peer group median."""
    peer_keys = ["year", "fuel", "mover"]
    annual_totals = monthly_metrics.groupBy("plant_id", *peer_keys).agg(
        count("*").alias("pairs"),
        F.sum("net_mwh").alias("net_mwh"),
        F.sum("elec_mmbtu").alias("elec_mmbtu"),
    )
    rates = materialize(
        annual_totals.withColumn("heat_rate", expr("elec_mmbtu / net_mwh")),
        "heat-rates",
    )
    medians = broadcast_if_small(compute_exact_medians(rates, peer_keys, "heat_rate"))
    return rates.join(medians, peer_keys).selectExpr(
        *rates.columns, "median AS peer_median"
    )


def fit_fuel_curves(monthly_metrics: DataFrame) -> DataFrame:
    """Fit a linear regression of fuel use on generation per plant, fuel and prime mover with varying monthly values.

    The slope is the incremental heat rate, and the intercept is the no-load fuel consumption.
    """
    fits = monthly_metrics.groupBy("plant_id", "fuel", "mover").agg(
        count("*").alias("pairs"),
        regr_slope("elec_mmbtu", "net_mwh").alias("slope"),
        regr_intercept("elec_mmbtu", "net_mwh").alias("intercept"),
        covar_pop("elec_mmbtu", "net_mwh").alias("covariance"),
        var_pop("elec_mmbtu").alias("fuel_variance"),
        expr(
            "least(max(net_mwh) - min(net_mwh), max(elec_mmbtu) - min(elec_mmbtu)) AS span"
        ),
    )
    return fits.filter(f"pairs >= {MIN_MONTHS_FOR_CURVE} AND span >= 1").selectExpr(
        "plant_id",
        "fuel",
        "mover",
        "pairs",
        "slope",
        "intercept",
        "slope * covariance / fuel_variance AS r_squared",
    )


def compute_station_use(monthly_metrics: DataFrame) -> DataFrame:
    """Compute annual generation and the station use share from months with positive gross and non-null net values.

    ``impossible_pairs`` counts the months in which net exceeds gross; they are still included in the totals.
    """
    annual_totals = (
        monthly_metrics.filter("gross_mwh > 0 AND net_mwh IS NOT NULL")
        .groupBy("plant_id", "year", "fuel", "mover")
        .agg(
            count("*").alias("pairs"),
            F.sum("gross_mwh").alias("gross_mwh"),
            F.sum("net_mwh").alias("net_mwh"),
            expr("count_if(net_mwh > gross_mwh) AS impossible_pairs"),
        )
    )
    return annual_totals.withColumn("own_use_share", expr("1 - net_mwh / gross_mwh"))


def plant_heat_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plant's annual heat rate and compare it with its peer group."""
    return compute_heat_rates(_load_fuel_metrics(spark, data_dir))


def fuel_use_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each plant's fuel use against its generation, giving no-load fuel and the incremental heat rate."""
    return fit_fuel_curves(_load_fuel_metrics(spark, data_dir))


def station_own_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each plant's station use as a share of gross generation, by year, fuel and prime mover."""
    return compute_station_use(
        _load_pivoted_metrics(
            spark, data_dir, gross_mwh=GROSS_GENERATION, net_mwh=NET_GENERATION
        )
    )


def _load_fuel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly_metrics = _load_pivoted_metrics(
        spark, data_dir, net_mwh=NET_GENERATION, elec_mmbtu=ELECTRIC_FUEL
    )
    return monthly_metrics.filter("net_mwh > 0 AND elec_mmbtu > 0")


def _load_pivoted_metrics(
    spark: SparkSession, data_dir: str, **metrics: Metric
) -> DataFrame:
    return pivot_metrics(
        build_series_year_rows(
            *load_series_inputs(spark, data_dir), list(metrics.values())
        ),
        **metrics,
    )
