"""Schedule slippage and outcomes of planned generators."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, last, max_by, when, year

from wattledger.functions.months import month_start, month_diff
from wattledger.plans.inventory.master import SERVICE_MONTHS
from wattledger.plans.inventory.reports import (
    GENERATOR_KEY,
    generator_timeline_window,
    load_listings,
)


def with_planned_start(listings: DataFrame) -> DataFrame:
    """Add each planned listing's start month as ``plan``, and flag changes from the previous plan as ``revised``."""
    plan = when(col("stage") == "planned", month_start(*SERVICE_MONTHS["planned_on"]))
    preceding_window = generator_timeline_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous_plan = last("plan", ignorenulls=True).over(preceding_window)
    return listings.withColumn("plan", plan).withColumn(
        "revised", col("plan") != previous_plan
    )


def measure_slippage(listings: DataFrame) -> DataFrame:
    """Compute the schedule slippage, revision count and actual start delay of each generator with a planned start."""
    actual_start = when(
        col("stage") == "operating", month_start(*SERVICE_MONTHS["online_on"])
    )
    projects = (
        with_planned_start(listings)
        .withColumn("started", actual_start)
        .groupBy(*GENERATOR_KEY)
        .agg(
            expr(
                "min_by(plan, report_date) FILTER (WHERE plan IS NOT NULL) AS first_plan"
            ),
            expr(
                "max_by(plan, report_date) FILTER (WHERE plan IS NOT NULL) AS last_plan"
            ),
            expr("count_if(revised) AS revisions"),
            expr(
                "max_by(started, report_date) FILTER (WHERE started IS NOT NULL) AS online_on"
            ),
        )
    )
    return projects.filter("first_plan IS NOT NULL").select(
        *GENERATOR_KEY,
        "first_plan",
        "last_plan",
        "revisions",
        month_diff("first_plan", "last_plan").alias("slip_months"),
        "online_on",
        month_diff("first_plan", "online_on").alias("delay_months"),
    )


def summarise_cohort_outcomes(listings: DataFrame) -> DataFrame:
    """Aggregate projects by cohort (technology and year of the first planned listing) and latest stage."""
    projects = (
        listings.groupBy(*GENERATOR_KEY)
        .agg(
            expr(
                "min(struct(report_date, technology, capacity_mw)) FILTER (WHERE stage = 'planned') AS announced"
            ),
            max_by("stage", "report_date").alias("outcome"),
        )
        .filter("announced IS NOT NULL")
        .select("announced.*", "outcome")
    )
    outcomes = projects.groupBy(
        "technology", year("report_date").alias("cohort_year"), "outcome"
    ).agg(
        count("*").alias("projects"),
        expr("coalesce(sum(capacity_mw), 0D) AS capacity_mw"),
    )
    cohort_window = Window.partitionBy("technology", "cohort_year")
    return outcomes.withColumn(
        "share", col("projects") / F.sum("projects").over(cohort_window)
    )


def planned_start_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schedule slippage and actual start delay of each planned generator."""
    return measure_slippage(load_listings(spark, data_dir))


def project_cohort_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcomes of planned generators by technology and the year they were first listed."""
    return summarise_cohort_outcomes(load_listings(spark, data_dir))
