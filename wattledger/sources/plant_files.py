"""Read a folder of per-plant CSV files, each with its own header.

A plant's file is either ``<id>.csv``, as written by this library, or ``plant_id=<id>/part-*``. Files
marked as withdrawn in the folder's withdrawal log are excluded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, get, max_by, regexp_extract

from wattledger.functions.csv_text import split_fields, split_records
from wattledger.paths import glob_paths
from wattledger.session import setting

WITHDRAWAL_LOG = "_updates/withdrawals"

_LOG_SCHEMA = "plant_id bigint, withdrawn boolean, update_no int"
_PLANT_ID_PATH_PATTERN = r"/(?:plant_id=)?(-?[0-9]+)(?:\.csv|/part-[^/]*)\z"
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_plant_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per CSV cell, with a ``label`` for headers and dates and a nullable ``value`` otherwise."""
    is_label = "line_no = 0 OR column_no = 0"
    return _read_cells(spark, folder).selectExpr(
        "plant_id",
        "line_no",
        "column_no",
        f"IF({is_label}, cell, NULL) AS label",
        f"IF({is_label} OR cell = '', NULL, double(cell)) AS value",
    )


def read_plant_series(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files as a long-format time series. Empty cells and header-only files produce no rows."""
    return (
        _read_cells(spark, folder)
        .filter("line_no > 0 AND column_no > 0 AND cell != ''")
        .selectExpr(
            "plant_id",
            "date(cells[0]) AS measured_on",
            "header[column_no] AS sensor_name",
            "double(cell) AS value",
        )
    )


def read_plant_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per file, with its ``plant_id``, ``lines`` and ``header`` fields."""
    # Cap listing parallelism; by default Spark would launch one task per plant folder.
    with setting(
        spark, _LISTING_PARALLELISM_CONF, spark.sparkContext.defaultParallelism
    ):
        # Read whole files because a quoted sensor name may span lines. Data lines are never quoted.
        files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    plant_id = regexp_extract(
        "_metadata.file_path", _PLANT_ID_PATH_PATTERN, 1
    ).try_cast("bigint")
    return (
        files.select(plant_id.alias("plant_id"), split_records("value").alias("lines"))
        .filter("plant_id IS NOT NULL")
        .join(withdrawn_plants(spark, folder), "plant_id", "left_anti")
        .withColumn("header", split_fields(get("lines", 0)))
    )


def withdrawn_plants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``plant_id`` of each currently withdrawn file. The folder's owner can safely delete these files."""
    latest_status = (
        read_withdrawal_log(spark, folder)
        .groupBy("plant_id")
        .agg(max_by("withdrawn", "update_no").alias("out"))
    )
    return latest_status.filter("out").select("plant_id")


def read_withdrawal_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the log of plant files being ``withdrawn`` or restored, versioned by an increasing ``update_no``."""
    if not glob_paths(spark, folder, WITHDRAWAL_LOG):
        return spark.createDataFrame([], _LOG_SCHEMA).limit(0)
    return spark.read.schema(_LOG_SCHEMA).parquet(f"{folder}/{WITHDRAWAL_LOG}")


def _read_cells(spark: SparkSession, folder: str) -> DataFrame:
    return (
        read_plant_lines(spark, folder)
        .selectExpr("plant_id", "header", "posexplode_outer(lines) AS (line_no, line)")
        .withColumn("cells", expr("IF(line_no = 0, header, split(line, ','))"))
        .selectExpr("*", "posexplode_outer(cells) AS (column_no, cell)")
    )
