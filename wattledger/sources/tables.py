"""Schemas and readers for the ingested tables, each stored as ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from wattledger.layouts import PRODUCTION_FIELDS, REGISTER_FIELDS, Field

SHEET_ROWS_SCHEMA = "path string, sheet_index int, sheet_name string, row_index bigint, cells array<string>, error string"

_FILES_SCHEMA = "path string, modified_at timestamp_ntz, content binary"
_MIN_REPARTITION_BYTES = 256 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024
_UNKNOWN_SIZE_BYTES = 2**50


def _loaded_rows_schema(fields: Iterable[Field]) -> str:
    columns = ", ".join(f"{field.name} {field.type}" for field in fields)
    return f"record_id bigint, {columns}, file string, loaded_at timestamp_ntz"


SCHEMAS = {
    "generator_snapshots": _loaded_rows_schema(REGISTER_FIELDS),
    "remote_snapshots": _loaded_rows_schema(REGISTER_FIELDS),
    "production_reports": _loaded_rows_schema(PRODUCTION_FIELDS),
    "generator_sheet_rows": SHEET_ROWS_SCHEMA,
    "production_sheet_rows": SHEET_ROWS_SCHEMA,
    "workbook_files": _FILES_SCHEMA,
    "legacy_workbook_files": _FILES_SCHEMA,
    "index_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    "lookup_files": "path string, kind string, body string",
    "energy_codes": "ordinal bigint, code string, description string, source_group string",
    "mover_codes": "ordinal bigint, code string, description string",
    "mer_codes": "ordinal bigint, code string, description string",
    "state_names": "raw_state string, standard_state string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from ``data_dir``."""
    return read_table_at(spark, f"{data_dir}/{name}.parquet", name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``data_dir``."""
    return [read_table(spark, data_dir, name) for name in names]


def read_table_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the schema of the table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive per-row work if there are too few input files to use every core.

    Parquet is split by row group, so a small file is read by a single task. Large tables are not shuffled.
    """
    num_partitions = _target_parallelism(df)
    return df.repartition(num_partitions) if num_partitions > 1 else df


def scan_in_parallel(df: DataFrame, key: str) -> DataFrame:
    """Like :func:`repartition_to_cores` without a shuffle: each task scans the small table and filters by key hash."""
    num_partitions = _target_parallelism(df)
    partition_dfs = (
        df.filter(pmod(F.hash(key), lit(num_partitions)) == partition_id)
        for partition_id in range(num_partitions)
    )
    return reduce(DataFrame.union, partition_dfs) if num_partitions > 1 else df


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total stored size of the source tables of ``df``, ignoring sources of unknown size."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        leaf_nodes.apply(index).stats().sizeInBytes()
        for index in range(leaf_nodes.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE_BYTES)


def _target_parallelism(df: DataFrame) -> int:
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if size_bytes < cores * _ROW_GROUP_BYTES and len(df.inputFiles()) < cores:
        return min(cores, size_bytes // _MIN_REPARTITION_BYTES + 1)
    return 1
