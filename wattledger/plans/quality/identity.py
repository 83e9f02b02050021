"""Consistency checks on plant attributes between the registers and the production reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattledger.functions.cells import is_populated, valid_year, whole_number
from wattledger.functions.text import normalise_text
from wattledger.operators.lookups import standardise_state
from wattledger.operators.ranking import get_last_row_per_group
from wattledger.plans.inventory.master import load_plants
from wattledger.plans.production.releases import load_current_rows
from wattledger.sources.tables import read_table


def compare_identities(
    plants: DataFrame, reports: DataFrame, state_names: DataFrame
) -> DataFrame:
    """Return one row per plant and ``field`` (name, state or owner) where the register and the latest report differ.

    The latest report is the plant's last record in its latest year. Differences in case, punctuation
    and known state spellings are ignored, as are values missing from either side.
    """
    valid_reports = reports.withColumn("year", valid_year("year")).dropna(
        subset=["plant_id", "year"]
    )
    latest_reports = get_last_row_per_group(
        valid_reports, ["plant_id"], ["year", "record_id"]
    ).withColumns(
        {
            "plant_state": col("state"),
            "entity_id": whole_number("operator_id"),
        }
    )

    def build_attribute_map(df: DataFrame, alias: str) -> DataFrame:
        return standardise_state(df, state_names).selectExpr(
            "plant_id",
            f"map('name', plant_name, 'state', state, 'owner', string(entity_id)) AS {alias}",
        )

    return (
        build_attribute_map(plants, "registered")
        .join(build_attribute_map(latest_reports, "returned"), "plant_id")
        .selectExpr(
            "plant_id", "returned", "explode(registered) AS (field, in_register)"
        )
        .selectExpr("plant_id", "field", "in_register", "returned[field] AS in_return")
        .filter(is_populated("in_register") & is_populated("in_return"))
        .filter(normalise_text("in_register") != normalise_text("in_return"))
    )


def plant_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List plants whose name, state or owner differs between the register and the production reports."""
    return compare_identities(
        load_plants(spark, data_dir),
        load_current_rows(spark, data_dir),
        read_table(spark, data_dir, "state_names"),
    )
