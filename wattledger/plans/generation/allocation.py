"""Disaggregation of reported totals into finer-grained estimates that sum to the original total."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, expr, forall, month, year

from wattledger.functions.cells import number, valid_year
from wattledger.functions.columns import prevent_inlining
from wattledger.layouts import ANNUAL_TOTALS, NET_GENERATION
from wattledger.operators.joins import (
    broadcast_if_small,
    join_summary,
    add_salt,
    salted_join,
    collect_salts,
)
from wattledger.operators.lookups import CODE_COLUMNS
from wattledger.operators.reshape import (
    family_cells,
    parse_month_cells,
    build_month_array,
    explode_months,
)
from wattledger.plans.inventory.master import load_generators_by_source
from wattledger.plans.production.releases import load_current_rows
from wattledger.plans.production.series import load_generation
from wattledger.session import run_concurrently
from wattledger.workspace import materialize

_IN_SERVICE = "(online_on IS NULL OR online_on <= {day}) AND (last_month IS NULL OR last_month >= {day})"


def allocate_to_generators(generation: DataFrame, generators: DataFrame) -> DataFrame:
    """Allocate each plant's monthly generation per fuel to its in-service generators, in proportion to capacity.

    Generation with no eligible generator is kept unallocated, with a null ``generator_id``. The few
    monthly totals are replicated across the salted generator partitions, so plants with many generators
    cause no skew and the large result is never shuffled. Totals are packed into one row per year, so sorts
    and aggregations process each generator once per year; months are exploded after the last join.
    """
    join_keys = ["plant_id", "fuel"]
    built_generators = generators.filter(
        "stage IN ('operating', 'retired') AND capacity_mw > 0"
    ).selectExpr(
        "plant_id",
        "energy_source AS fuel",
        "generator_id",
        "capacity_mw",
        "online_on",
        "IF(stage = 'retired', retire_on, NULL) AS last_month",
    )
    monthly_totals = generation.groupBy(
        *join_keys, year("measured_on").alias("year")
    ).agg(
        build_month_array(
            "sum(IF(month(measured_on) = {month} + 1, value, NULL))"
        ).alias("numbers")
    )
    built_generators, monthly_totals = run_concurrently(
        built_generators.sparkSession,
        partial(materialize, built_generators, "generators"),
        partial(materialize, monthly_totals, "fuel-amounts"),
    )

    generator_years = add_salt(
        salted_join(
            built_generators, monthly_totals.drop("numbers"), join_keys, "generator_id"
        ),
        "generator_id",
    )
    in_service_sql = _IN_SERVICE.format(day="make_date(year, {month} + 1, 1)")
    capacities = generator_years.groupBy(*join_keys, "year").agg(
        build_month_array(f"sum(IF({in_service_sql}, capacity_mw, NULL))").alias(
            "pool_mw"
        ),
        collect_salts(),
    )
    pool_totals = materialize(
        monthly_totals.join(capacities, [*join_keys, "year"], "left"), "pools"
    )

    pool_mw = element_at("pool_mw", month("measured_on"))
    generator_months = explode_months(
        join_summary(add_salt(built_generators, "generator_id"), pool_totals, join_keys)
    )
    allocated = generator_months.filter(_IN_SERVICE.format(day="measured_on")).select(
        "plant_id",
        "measured_on",
        "fuel",
        "generator_id",
        (col("value") * (col("capacity_mw") / pool_mw)).alias("allocated_mwh"),
    )
    unallocated = (
        explode_months(pool_totals)
        .filter(pool_mw.isNull())
        .selectExpr(*join_keys, "measured_on", "value AS allocated_mwh")
    )
    return allocated.unionByName(unallocated, allowMissingColumns=True)


def disaggregate_annual_totals(reports: DataFrame) -> DataFrame:
    """Return twelve monthly estimates for each row that reports only annual net generation.

    The total is weighted by the monthly sums of the *donors*: rows with the same year and fuel code
    and twelve non-negative monthly values. Without donors it is distributed evenly.
    """
    join_keys = ["year", CODE_COLUMNS["fuel"]]
    records = (
        reports.withColumn("year", valid_year("year"))
        .dropna(subset=["plant_id", "year"])
        .select(
            "record_id",
            "plant_id",
            *join_keys,
            number(ANNUAL_TOTALS[NET_GENERATION.family]).alias("total"),
            family_cells(NET_GENERATION.family).alias("cells"),
        )
    )
    donors = records.select(
        "record_id",
        *join_keys,
        prevent_inlining(parse_month_cells("cells")).alias("months"),
    )
    monthly_profiles = (
        donors.filter("forall(months, mwh -> mwh >= 0)")
        .distinct()
        .groupBy(*join_keys)
        .agg(build_month_array("sum(months[{month}])").alias("shape"))
        .withColumn(
            "shape_total", expr("aggregate(shape, 0D, (total, mwh) -> total + mwh)")
        )
        .filter("shape_total > 0")
    )
    annual_only = (
        records.filter(forall("cells", lambda cell: number(cell).isNull()))
        .filter("total IS NOT NULL")
        .drop("cells")
    )
    with_profiles = annual_only.distinct().join(
        broadcast_if_small(monthly_profiles), join_keys, "left"
    )
    monthly_rows = with_profiles.selectExpr("*", "explode(sequence(1, 12)) AS month")
    return monthly_rows.selectExpr(
        "record_id",
        "make_date(year, month, 1) AS measured_on",
        "plant_id",
        "coalesce(total * shape[month - 1] / shape_total, total / 12) AS net_mwh",
        "IF(shape IS NULL, 'even', 'donors') AS basis",
    )


def allocate_generation_to_generators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each generator's monthly output by allocating its plant's generation by fuel and capacity."""
    return allocate_to_generators(
        load_generation(spark, data_dir), load_generators_by_source(spark, data_dir)
    )


def allocate_annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate annual-only generation totals to months, using the monthly profile of plants with the same fuel."""
    return disaggregate_annual_totals(load_current_rows(spark, data_dir))
