"""Comparison of reported plant output with generator capacity and service dates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from wattledger.functions.months import hours_in_month
from wattledger.plans.inventory.master import load_generators
from wattledger.plans.inventory.reports import build_listings
from wattledger.plans.production.series import load_plant_output
from wattledger.sources.tables import read_table


def compute_capacity_factors(
    plant_output: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Compute monthly capacity factors using each plant's latest reported operating capacity as of that month.

    The as-of join unions capacity reports with monthly output and forward-fills the latest report.
    Each plant's window partition holds at most two rows per calendar month.
    """
    capacity_reports = (
        build_listings(snapshots, for_timelines=False)
        .groupBy("plant_id", "report_date")
        .agg(
            expr(
                "coalesce(sum(capacity_mw) FILTER (WHERE stage = 'operating'), 0D) AS capacity_mw"
            )
        )
        .selectExpr(
            "plant_id",
            "report_date AS measured_on",
            "struct(report_date, capacity_mw) AS report",
        )
    )
    latest_report = F.max("report").over(
        Window.partitionBy("plant_id").orderBy("measured_on")
    )
    with_capacity = (
        plant_output.unionByName(capacity_reports, allowMissingColumns=True)
        .withColumn("report", latest_report)
        .filter("net_mwh IS NOT NULL AND report IS NOT NULL")
        .select("plant_id", "measured_on", "net_mwh", "report.*")
    )
    max_output_mwh = col("capacity_mw") * hours_in_month("measured_on")
    return with_capacity.withColumn(
        "capacity_factor", when(max_output_mwh > 0, col("net_mwh") / max_output_mwh)
    )


def find_output_outside_service(
    plant_output: DataFrame, generators: DataFrame
) -> DataFrame:
    """Return months with positive output before a plant's first start or after its last retirement.

    Service bounds are inclusive. Each applies only if all built generators have a known start or actual retirement date.
    """
    service_periods = (
        generators.filter("stage IN ('operating', 'retired')")
        .groupBy("plant_id")
        .agg(
            expr(
                "IF(every(online_on IS NOT NULL), min(online_on), NULL) AS first_month"
            ),
            expr(
                "IF(every(stage = 'retired' AND retire_on IS NOT NULL), max(retire_on), NULL) AS last_month"
            ),
        )
    )
    before_start_sql = "measured_on < first_month"
    with_service_period = plant_output.filter("net_mwh > 0").join(
        service_periods, "plant_id"
    )
    return with_service_period.filter(
        f"{before_start_sql} OR measured_on > last_month"
    ).selectExpr(
        "plant_id",
        "measured_on",
        "net_mwh",
        f"IF({before_start_sql}, 'before_start', 'after_retirement') AS finding",
        f"IF({before_start_sql}, first_month, last_month) AS boundary",
    )


def plant_capacity_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each plant's monthly capacity factor, based on its reported capacity at that time."""
    return compute_capacity_factors(
        load_plant_output(spark, data_dir),
        read_table(spark, data_dir, "generator_snapshots"),
    )


def generation_outside_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag output reported before a plant's first generator started or after its last one retired."""
    generators = load_generators(spark, data_dir, ["online_on", "retire_on"])
    return find_output_outside_service(load_plant_output(spark, data_dir), generators)
