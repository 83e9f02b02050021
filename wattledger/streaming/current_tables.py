"""Streaming jobs that maintain the generator master and the monthly series."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.plans.inventory.registry import GeneratorStore
from wattledger.plans.inventory.reports import STATE_COLUMNS
from wattledger.plans.production.refresh import SeriesStore
from wattledger.plans.production.series import load_code_lookup
from wattledger.streaming.runner import replay
from wattledger.workspace import new_working_path


def stream_generator_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one current row per generator from streamed snapshots, handling late and duplicate rows."""
    store = GeneratorStore(spark, new_working_path(spark, "generators"))
    return replay(spark, data_dir, "generator_snapshots", store).select(*STATE_COLUMNS)


def stream_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly series as production rows arrive, retracting superseded releases."""
    store = SeriesStore(
        spark,
        new_working_path(spark, "series-store"),
        load_code_lookup(spark, data_dir),
    )
    return replay(spark, data_dir, "production_reports", store)
