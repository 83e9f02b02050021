"""Read job inputs from a Parquet table if the location ends in ``.parquet``, otherwise from a folder of raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wattledger.errors import RejectedInputError
from wattledger.paths import glob_paths
from wattledger.sources.folders import list_files, with_content
from wattledger.sources.lookup_files import (
    incomplete_code_lists,
    malformed_state_mappings,
    parse_code_lists,
    parse_state_mappings,
)
from wattledger.sources.tables import read_table, read_table_at

# Raw fallback file for each lookup table.
RAW_LOOKUP_FILES = {
    "energy_codes": "energy.csv",
    "mover_codes": "mover.csv",
    "mer_codes": "mer.csv",
    "state_names": "states.json",
}


def read_stored_files(
    spark: SparkSession, location: str, path_prefix: str
) -> DataFrame:
    """Read a table of files with their ``content``, or only list a folder's as ``<path_prefix><relative path>``."""
    if _is_table(location):
        return read_table_at(spark, location, "workbook_files")
    return list_files(spark, location, path_prefix)


def read_stored_pages(spark: SparkSession, location: str) -> DataFrame:
    """Read index pages as ``page_id``, ``url`` and ``html``. Pages from a folder are identified by file path."""
    if _is_table(location):
        return read_table_at(spark, location, "index_pages")
    pages = with_content(list_files(spark, location))
    return pages.selectExpr(
        "xxhash64(path) AS page_id", "path AS url", "string(content) AS html"
    )


def read_lookup(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the lookup table ``name`` from ``<folder>/<name>.parquet``, falling back to its raw file."""
    if glob_paths(spark, folder, f"{name}.parquet"):
        return read_table(spark, folder, name)
    file_name = RAW_LOOKUP_FILES[name]
    path = f"{folder}/{file_name}"
    raw_df = spark.read.text(path, wholetext=True).select(
        lit(path).alias("path"),
        lit(file_name.partition(".")[0]).alias("kind"),
        col("value").alias("body"),
    )
    parse, find_errors = (
        (parse_state_mappings, malformed_state_mappings)
        if name == "state_names"
        else (parse_code_lists, incomplete_code_lists)
    )
    if raw_df.isEmpty():
        raise RejectedInputError(f"{path} is empty.")
    if error := find_errors(raw_df).first():
        raise RejectedInputError(
            f"{path} cannot be used ({error.problem}: {error.detail})."
        )
    return parse(raw_df).drop("path", "kind", "effective")


def _is_table(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")
