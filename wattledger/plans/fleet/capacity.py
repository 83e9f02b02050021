"""Current and yearly fleet capacity and counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
    year,
)

from wattledger.functions.columns import prevent_inlining
from wattledger.functions.filenames import life_stage, report_date
from wattledger.plans.inventory.master import (
    generator_master,
    load_generators_by_source,
)
from wattledger.plans.inventory.reports import GENERATOR_KEY
from wattledger.sources.tables import read_table

_SKETCH_BITS = 14


def roll_up_capacity(generators: DataFrame) -> DataFrame:
    """Roll up totals by stage, state and energy group. ``level`` is the number of columns a row is grouped by."""
    dimensions = ["stage", "state", "source_group"]
    return (
        generators.rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("level"),
            count("*").alias("generators"),
            count_distinct("plant_id").alias("plants"),
            expr("coalesce(sum(capacity_mw), 0D) AS capacity_mw"),
        )
        .select("level", *dimensions, "generators", "plants", "capacity_mw")
    )


def build_capacity_timeline(generators: DataFrame) -> DataFrame:
    """Sum past and planned capacity additions and retirements per energy group and year, with running totals."""
    fleet = generators.withColumn("start", coalesce("online_on", "planned_on")).filter(
        "stage IN ('operating', 'planned', 'retired') AND capacity_mw IS NOT NULL AND start IS NOT NULL"
    )
    unpivot_expr = "stack(2, true, year(start), false, year(retire_on)) AS (adds, year)"
    events = fleet.selectExpr("source_group", "capacity_mw", unpivot_expr)
    totals = (
        events.filter("year IS NOT NULL")
        .groupBy("source_group", "year")
        .agg(
            expr("count_if(adds) AS additions"),
            expr("count_if(NOT adds) AS retirements"),
            expr("sum(IF(adds, capacity_mw, 0)) AS added_mw"),
            expr("sum(IF(adds, 0, capacity_mw)) AS retired_mw"),
        )
    )
    window = Window.partitionBy("source_group").orderBy("year")
    return totals.withColumns(
        {
            f"cumulative_{name}": F.sum(name).over(window)
            for name in ("added_mw", "retired_mw")
        }
    )


def estimate_fleet_counts(snapshots: DataFrame) -> DataFrame:
    """Estimate distinct plants, generators and owners per report year and stage, and per year as stage ``all``.

    Counts come from HyperLogLog sketches with a standard error below 1%. Only the sketches are
    shuffled, and the per-stage sketches are merged to get the yearly totals.
    """
    id_columns = {
        "plants": col("plant_id"),
        "generators": xxhash64(*GENERATOR_KEY),
        "owners": col("entity_id"),
    }
    report_year = prevent_inlining(year(report_date("file")))
    rows = snapshots.withColumns(
        {"report_year": report_year, "stage": life_stage("file")}
    )
    sketches = (
        rows.dropna(subset=["report_year", *GENERATOR_KEY])
        .groupBy("report_year", "stage")
        .agg(
            *(
                hll_sketch_agg(column, _SKETCH_BITS).alias(name)
                for name, column in id_columns.items()
            )
        )
    )
    return (
        sketches.withColumn("stage", expr("explode(array(stage, 'all'))"))
        .groupBy("report_year", "stage")
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in id_columns
            )
        )
    )


def capacity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the latest fleet's capacity by stage, state and energy group, with subtotals."""
    return roll_up_capacity(generator_master(spark, data_dir))


def capacity_additions_retirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report past and planned capacity additions and retirements per year and energy group."""
    return build_capacity_timeline(load_generators_by_source(spark, data_dir))


def approx_fleet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct plants, generators and owners were reported in each year and stage."""
    return estimate_fleet_counts(read_table(spark, data_dir, "generator_snapshots"))
