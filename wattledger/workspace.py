"""Shared storage for intermediate tables.

Data that a job reuses, or carries between iterations, is written as Parquet under the
folder set by ``spark.checkpoint.dir``. Unlike cached data, it survives executor loss.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from wattledger.paths import remove_temp_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_RUN_ID = uuid.uuid4().hex
_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def new_working_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's working folder."""
    return (
        f"{_scratch_folder.get() or _working_folder(spark)}/{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit so they do not accumulate in a long-running stream."""
    folder = new_working_path(spark, "scratch")
    token = _scratch_folder.set(folder)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        remove_temp_folder(spark, folder)


def remove_working_folder(spark: SparkSession) -> None:
    """Delete this run's working folder. DataFrames that read from it become unusable."""
    remove_temp_folder(spark, _working_folder(spark))


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, truncating lineage and giving Spark size statistics."""
    path = new_working_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _working_folder(spark: SparkSession) -> str:
    return f"{_shared_folder(spark).rstrip('/')}/wattledger-{_RUN_ID}"


def _shared_folder(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="wattledger-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
