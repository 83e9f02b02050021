"""Change history of generators and plants."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lag, lead, struct

from wattledger.functions.cells import is_populated, valid_year
from wattledger.operators.ranking import get_top_n_per_group
from wattledger.operators.runs import assign_run_ids
from wattledger.plans.inventory.reports import (
    GENERATOR_KEY,
    generator_timeline_window,
    load_listings,
)
from wattledger.plans.production.releases import load_current_rows

# Maps each change feed flag to the column it tracks.
_TRACKED_COLUMNS = {
    "owner_changed": "entity_id",
    "name_changed": "plant_name",
    "stage_changed": "stage",
    "capacity_changed": "capacity_mw",
}


def build_status_periods(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of generator stage and status. Months without a listing do not end a period."""
    runs = assign_run_ids(
        listings, generator_timeline_window(), ["stage", "status"], "version"
    )
    periods = runs.groupBy(*GENERATOR_KEY, "version", "stage", "status").agg(
        F.min("report_date").alias("valid_from"), count("*").alias("listings")
    )
    valid_to = (
        lead("valid_from")
        .over(Window.partitionBy(*GENERATOR_KEY).orderBy("version"))
        .alias("valid_to")
    )
    return periods.select(
        *GENERATOR_KEY, "version", "stage", "status", "valid_from", valid_to, "listings"
    )


def find_listing_changes(listings: DataFrame) -> DataFrame:
    """Return listings that differ from the generator's previous one in owner, plant name, stage or capacity."""
    previous = lag(struct("report_date", *_TRACKED_COLUMNS.values())).over(
        generator_timeline_window()
    )
    return (
        listings.withColumn("previous", previous)
        .filter("previous IS NOT NULL")
        .selectExpr(
            *GENERATOR_KEY,
            "report_date",
            "previous.report_date AS previous_report",
            *(
                f"NOT {column} <=> previous.{column} AS {flag}"
                for flag, column in _TRACKED_COLUMNS.items()
            ),
            "previous.capacity_mw AS old_capacity_mw",
            "capacity_mw AS new_capacity_mw",
        )
        .filter(" OR ".join(_TRACKED_COLUMNS))
    )


def build_operator_periods(reports: DataFrame) -> DataFrame:
    """Group each plant's reported years into periods with the same operator, using each year's most frequent one."""
    records = (
        reports.filter(is_populated("operator_id"))
        .select(
            "plant_id",
            valid_year("year").alias("year"),
            "operator_id",
            "operator_name",
            "record_id",
        )
        .dropna(subset=["plant_id", "year"])
        .distinct()
    )
    operator_counts = records.groupBy("plant_id", "year", "operator_id").agg(
        count("*").alias("records"),
        expr(
            "max(struct(record_id, operator_name)) FILTER (WHERE operator_name IS NOT NULL) AS naming"
        ),
    )
    top_operators = get_top_n_per_group(
        operator_counts, ["plant_id", "year"], [desc("records"), "operator_id"], 1
    )
    plant_window = Window.partitionBy("plant_id")
    runs = assign_run_ids(
        top_operators, plant_window.orderBy("year"), ["operator_id"], "run"
    )
    periods = runs.groupBy("plant_id", "run", "operator_id").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        expr("max(naming).operator_name AS operator_name"),
        count("*").cast("int").alias("years"),
    )
    is_latest = (col("run") == F.max("run").over(plant_window)).alias("is_latest")
    return periods.select(
        "plant_id",
        "first_year",
        "last_year",
        "operator_id",
        "operator_name",
        "years",
        is_latest,
    )


def generator_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse monthly snapshots into each generator's periods of unchanged stage and status."""
    return build_status_periods(load_listings(spark, data_dir))


def generator_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each generator's owner, name, stage and capacity changes between consecutive reports."""
    return find_listing_changes(load_listings(spark, data_dir))


def plant_operator_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each plant's operators and the years they operated it."""
    return build_operator_periods(load_current_rows(spark, data_dir))
