"""Stratified sampling of plants for manual audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, lit, shiftright, xxhash64

from wattledger.operators.ranking import add_row_numbers
from wattledger.plans.inventory.master import load_plants_by_state

PLANTS_PER_SAMPLE = 20

_BAND_BITS = 12


def draw_stratified_sample(
    plants: DataFrame, seed: int, plants_per_sample: int = PLANTS_PER_SAMPLE
) -> DataFrame:
    """Sample one in every ``plants_per_sample`` plants per state, rounding up. Weights sum to the total plant count.

    Plants are ranked by a hash of the seed and their id, and the lowest hashes are selected, so the
    sample is deterministic. The leading bits of the hash spread a large state across many tasks.
    """
    hashed_plants = plants.select(
        "plant_id", "state", xxhash64(lit(seed), "plant_id").alias("lot")
    )
    return (
        add_row_numbers(
            hashed_plants,
            ["state"],
            shiftright("lot", 64 - _BAND_BITS),
            ["lot", "plant_id"],
        )
        .withColumn("draws", ceil(col("group_rows") / plants_per_sample))
        .filter("position <= draws")
        .selectExpr(
            "plant_id",
            "state",
            "group_rows AS stratum_plants",
            "group_rows / draws AS weight",
        )
    )


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Draw a reproducible random sample of plants from every state."""
    return draw_stratified_sample(load_plants_by_state(spark, data_dir), seed)
