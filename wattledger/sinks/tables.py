"""Writers for published tables: Parquet for downstream jobs, CSV for end users.

Each job overwrites only its own fixed subfolders of the output location, so a rerun leaves one complete
copy, even after an interrupted run. Nothing else in the location is modified.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattledger.session import run_concurrently

_log = logging.getLogger(__name__)

# Escape quotes by doubling them, use LF line endings and preserve whitespace.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Nulls are written as empty fields and empty strings as "". The reader distinguishes them only when
# given a different nullValue; these Unicode noncharacters do not occur in real text.
_NULL_SENTINEL = "\ufdd0\ufdd1"


def publish_table(
    rows: DataFrame, output_dir: str, name: str, split_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table ``<output_dir>/<name>`` and return the written data."""
    path = f"{output_dir}/{name}"
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *split_by
    ).parquet(path)
    _log.info("Wrote %s", path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish_tables(output_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Overwrite several Parquet tables concurrently and return the written data by table name."""
    spark = next(iter(tables.values())).sparkSession
    write_actions = (
        partial(publish_table, df, output_dir, name) for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *write_actions)))


def publish_csv(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite the CSV folder ``<output_dir>/<name>`` and return the written data.

    Tasks write in parallel, and every part file starts with the header.
    """
    path = f"{output_dir}/{name}"
    rows.write.mode("overwrite").options(**_CSV_DIALECT).csv(path)
    _log.info("Wrote %s", path)
    return read_published_csv(rows.sparkSession, path, rows.schema)


def read_published_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a folder written by :func:`publish_csv`, failing on any malformed record."""
    reader = spark.read.schema(schema).options(**_CSV_DIALECT)
    return reader.csv(path, multiLine=True, nullValue=_NULL_SENTINEL, mode="FAILFAST")
