"""Loading of the two publishing jobs' staged output into the data directory that reports read."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from wattledger.sinks.tables import publish_tables
from wattledger.sources.locations import RAW_LOOKUP_FILES, read_lookup
from wattledger.sources.tables import SCHEMAS
from wattledger.sources.workbooks import get_readable_rows
from wattledger.workspace import materialize


def add_record_metadata(staged: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add ``loaded_at``, given in UTC, and a unique ``record_id`` that increases in file and row order.

    If a sheet has two rows for the same generator, the later row is therefore treated as the correction.
    """
    sort_columns = [
        column for column in ("file", "path", "row_index") if column in staged.columns
    ]
    return staged.orderBy(*sort_columns).withColumns(
        {
            "record_id": monotonically_increasing_id(),
            "loaded_at": lit(loaded_at.isoformat()).cast("timestamp_ntz"),
        }
    )


def build_data_folder(
    spark: SparkSession,
    data_dir: str,
    lookups_dir: str,
    loaded_at: datetime,
    inventory_dir: str | None = None,
    production_dir: str | None = None,
) -> None:
    """Overwrite the lookup tables in ``data_dir``, and the records and sheet rows of each job whose output is given."""
    # Materialize the lookups first, as they may be read from the tables about to be overwritten.
    tables = {
        name: materialize(read_lookup(spark, lookups_dir, name), name)
        for name in RAW_LOOKUP_FILES
    }
    for output_dir, records_table, sheet_rows_table in (
        (inventory_dir, "generator_snapshots", "generator_sheet_rows"),
        (production_dir, "production_reports", "production_sheet_rows"),
    ):
        if output_dir:
            tables[records_table] = add_record_metadata(
                spark.read.parquet(f"{output_dir}/{records_table}"), loaded_at
            )
            tables[sheet_rows_table] = get_readable_rows(
                spark.read.parquet(f"{output_dir}/sheet_rows")
            )
    conformed_tables = {
        f"{name}.parquet": df.to(StructType.fromDDL(SCHEMAS[name]))
        for name, df in tables.items()
    }
    publish_tables(data_dir, **conformed_tables)
