"""Stream files from a landing folder into an incremental store.

A *store* is idempotent: it skips any batch ID that it has already merged. After a restart, Spark's
checkpoint replays the same rows with the same batch ID, so together they give exactly-once
processing. State lives in the store's Parquet tables and no watermark is set, so a report that
arrives years late is still processed. Each batch is aggregated before it is merged into the state.
"""

from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattledger.operators.deliveries import split_by_arrival
from wattledger.paths import make_folder, glob_paths, move_folder
from wattledger.session import run_concurrently
from wattledger.sources.folders import list_files
from wattledger.sources.tables import SCHEMAS, read_table
from wattledger.workspace import new_working_path, scratch_space

# Arrival timestamp column for each streamed table.
ARRIVAL_COLUMNS = {
    "generator_snapshots": "loaded_at",
    "production_reports": "loaded_at",
    "workbook_files": "modified_at",
}
REPLAY_BATCHES = 3

# By default the file source ignores files that are a week older than the newest one.
_MAX_FILE_AGE = "36500d"

_FIRST_BATCH_MARKER = "first-delivery"


class IncrementalStore(Protocol):
    """A set of tables updated incrementally by numbered batches."""

    def apply(self, batch_df: DataFrame, batch_id: int, /) -> None:
        """Merge a batch; do nothing if it has already been merged."""

    def last_delivery(self) -> int:
        """Return the highest batch ID committed to any of the store's tables."""

    def read(self) -> DataFrame:
        """Return the store's main table."""


def start_stream(
    spark: SparkSession,
    table: str,
    landing_dir: str,
    store: IncrementalStore,
    checkpoint_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
    raw: bool = False,
) -> StreamingQuery:
    """Stream the Parquet files of ``table``, or unparsed files if ``raw`` is set, from a landing folder into a store.

    Without an ``interval``, the query stops after processing the available data. The store may already contain
    batches, but the checkpoint assigns all later IDs: do not delete it or write to the store any other way.
    Spark's file source would skip some raw files, so raw mode triggers on a rate source instead. Each batch
    is then a full listing of the folder, from which the store ingests only the new paths.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(spark):
            store.apply(
                list_files(spark, landing_dir) if raw else batch_df,
                first_batch_id + batch_id,
            )

    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if raw:
        stream_df = spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
    else:
        stream_df = reader.load(landing_dir, "parquet", SCHEMAS[table])
    first_batch_id = _resolve_first_batch_id(spark, store, checkpoint_dir)
    writer = stream_df.writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=checkpoint_dir)


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    store: IncrementalStore,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Backfill a new store by streaming a loaded table in arrival order, and return the store's main table.

    Each batch is moved into the landing folder as a unit, and the stream resumes from its checkpoint to
    process it before the next one is moved.
    """
    replay_dir = new_working_path(spark, "replay")
    batches = split_by_arrival(
        read_table(spark, data_dir, table), ARRIVAL_COLUMNS[table], num_batches
    )
    run_concurrently(
        spark,
        *(
            partial(df.write.parquet, f"{replay_dir}/pending/{n}")
            for n, df in enumerate(batches)
        ),
    )
    for n in range(len(batches)):
        move_folder(spark, f"{replay_dir}/pending/{n}", f"{replay_dir}/landing/{n}")
        start_stream(
            spark, table, f"{replay_dir}/landing", store, f"{replay_dir}/checkpoint"
        ).awaitTermination()
    return store.read()


def _resolve_first_batch_id(
    spark: SparkSession, store: IncrementalStore, checkpoint_dir: str
) -> int:
    """Return the store's batch ID for micro-batch 0, saved as a marker folder in the checkpoint on first start."""
    if marker_paths := glob_paths(spark, checkpoint_dir, f"{_FIRST_BATCH_MARKER}=*"):
        return int(marker_paths[0].rpartition("=")[2])
    first_batch_id = store.last_delivery() + 1
    make_folder(spark, f"{checkpoint_dir}/{_FIRST_BATCH_MARKER}={first_batch_id}")
    return first_batch_id
