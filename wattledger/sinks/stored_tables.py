"""Parquet tables written incrementally in numbered batches (deliveries).

Each batch is a regular Spark write to a new folder, and is committed once Spark adds the ``_SUCCESS``
marker. Interrupted writes are therefore never visible, and a replayed batch ID is skipped. Rows are
hash-bucketed by their first key column and sorted within each bucket, so a job scans only the
buckets it needs and skips row groups within them.

A table supports one writer at a time. Its folder listing is cached on first use, so reopen the table
to see later writes from other processes.
"""

import logging
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from wattledger.errors import RejectedInputError
from wattledger.operators.joins import broadcast_if_small
from wattledger.operators.ranking import get_last_row_per_group
from wattledger.paths import (
    get_small_file_write_options,
    glob_paths,
    remove_temp_folder,
)
from wattledger.workspace import materialize

_log = logging.getLogger(__name__)

NO_BATCH_ID = -1
BATCHES_PER_SNAPSHOT = 20

# Part of the storage format. A large bucket is written as multiple files.
NUM_BUCKETS = 16

_MARK_SUCCESS_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class ScanScope:
    """The subset of a table to scan: the ``buckets`` to read and a filter that uses only key columns."""

    buckets: Collection[int]
    narrow: Callable[[DataFrame], DataFrame] = lambda df: df


FULL_SCAN = ScanScope(range(NUM_BUCKETS))


def compute_bucket_id(key: str) -> Column:
    """Compute the hash bucket ID from the table's first key column."""
    return pmod(xxhash64(key), lit(NUM_BUCKETS))


def scope_of(keys_df: DataFrame) -> ScanScope:
    """Build a scan scope for rows matching ``keys_df``, whose first column must be the table's first key."""
    distinct_keys = broadcast_if_small(keys_df.dropna().distinct())
    # Cast the bounds to strings so that any type round-trips through Python unchanged.
    bound_exprs = (
        array(F.min(name), F.max(name)).cast("array<string>")
        for name in keys_df.columns
    )
    buckets, *key_ranges = distinct_keys.select(
        collect_set(compute_bucket_id(keys_df.columns[0])), *bound_exprs
    ).first()

    def filter_by_keys(df: DataFrame) -> DataFrame:
        for field, bounds in zip(keys_df.schema, key_ranges):
            df = df.filter(
                col(field.name).between(
                    *(lit(bound).cast(field.dataType) for bound in bounds)
                )
            )
        return df.join(distinct_keys, keys_df.columns, "left_semi")

    return ScanScope(buckets, filter_by_keys)


class AppendTable:
    """A table that appends each batch once. Without ``keys``, all rows go to a single unsorted bucket."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self._written_here: set[int] = set()

    def deliveries(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(self._folders)

    def last_delivery(self) -> int:
        """Return the latest committed batch ID, or ``NO_BATCH_ID`` if there is none."""
        return max(self._folders, default=NO_BATCH_ID)

    def has_reached(self, batch_id: int) -> bool:
        """Return whether the table is already at or past ``batch_id``, in which case the write must be skipped."""
        last_batch_id = self.last_delivery()
        if batch_id <= last_batch_id:
            _log.warning(
                "Skipped delivery %d: %s is already at %d",
                batch_id,
                self.path,
                last_batch_id,
            )
        return batch_id <= last_batch_id

    def require_in_order(self, batch_id: int) -> None:
        """Reject an out-of-order batch that was never committed: skipping it as a replay would lose its rows."""
        if batch_id <= self.last_delivery() and batch_id not in self._folders:
            raise RejectedInputError(
                f"Delivery {batch_id} was never merged; give it a number above {self.last_delivery()}."
            )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, unless the table is already at or past ``batch_id``."""
        if self.has_reached(batch_id):
            return
        folder = f"{self.path}/{batch_id:08d}-{uuid.uuid4().hex}"
        df = df.selectExpr(*self.schema.names).to(self.schema)
        if self.keys:
            df = df.withColumn("bucket", compute_bucket_id(self.keys[0])).hint(
                "rebalance", "bucket"
            )
            df = df.sortWithinPartitions("bucket", *self.keys)
        else:
            df = df.withColumn("bucket", lit(0))
        writer = df.write.option(_MARK_SUCCESS_CONF, True).options(
            **get_small_file_write_options(self.spark, folder)
        )
        writer.partitionBy("bucket").parquet(folder)
        self._folders[batch_id] = _index_by_bucket(
            glob_paths(self.spark, folder, "bucket=*")
        )
        self._written_here.add(batch_id)
        _log.info("Stored delivery %d in %s", batch_id, self.path)

    def read(
        self,
        after: int = NO_BATCH_ID,
        through: int | None = None,
        scope: ScanScope = FULL_SCAN,
    ) -> DataFrame:
        """Read the batches in the range ``(after, through]``, or all batches by default."""
        partitions = [
            (batch_id, bucket)
            for batch_id, bucket in self.pieces()
            if batch_id > after and (through is None or batch_id <= through)
        ]
        return self.read_pieces(partitions, scope)

    def pieces(self) -> list[tuple[int, int]]:
        """Return the non-empty partitions as sorted ``(batch_id, bucket)`` pairs."""
        return sorted(
            (batch_id, bucket)
            for batch_id, buckets in self._folders.items()
            for bucket in buckets
        )

    def read_pieces(
        self, partitions: Collection[tuple[int, int]], scope: ScanScope
    ) -> DataFrame:
        """Read the rows within ``scope`` from the given partitions (see :meth:`pieces`), pruning other buckets."""
        folders = [
            self._folders[batch_id][bucket]
            for batch_id, bucket in partitions
            if bucket in scope.buckets
        ]
        if not folders:
            return self.spark.range(0).select().to(self.schema).limit(0)
        return scope.narrow(self.spark.read.schema(self.schema).parquet(*folders))

    def release(self, partitions: Collection[tuple[int, int]]) -> None:
        """Delete the given obsolete partitions if this instance wrote them. Partitions from other runs are kept."""
        for batch_id, bucket in partitions:
            if batch_id in self._written_here:
                remove_temp_folder(self.spark, self._folders[batch_id].pop(bucket))

    @cached_property
    def _folders(self) -> dict[int, dict[int, str]]:
        """Partition folders of committed batches, indexed by batch ID and then by bucket."""
        paths_by_folder = {}
        for path in glob_paths(self.spark, self.path, "*/{_SUCCESS,bucket=*}"):
            paths_by_folder.setdefault(path.rpartition("/")[0], []).append(path)
        return {
            int(folder.rpartition("/")[2].partition("-")[0]): _index_by_bucket(
                set(paths) - {f"{folder}/_SUCCESS"}
            )
            for folder, paths in paths_by_folder.items()
            if f"{folder}/_SUCCESS" in paths
        }


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a change log of inserts, updates and deletes.

    A bucket that accumulates ``BATCHES_PER_SNAPSHOT`` batches of changes is compacted into a snapshot without
    rewriting the other buckets. Data superseded by its previous snapshot is then cleaned up.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self._values = StructType(
            [field for field in self.schema if field.name not in keys]
        )
        storage_schema = f"{schema}, change string, previous {self._values.simpleString()}, delivery bigint"
        self._changes = AppendTable(spark, f"{path}/changes", storage_schema, keys)
        self._snapshots = AppendTable(spark, f"{path}/snapshots", storage_schema, keys)

    def last_delivery(self) -> int:
        """Return the latest committed batch ID, or ``NO_BATCH_ID`` if there is none."""
        return self._changes.last_delivery()

    def has_reached(self, batch_id: int) -> bool:
        """Return whether the table is already at or past ``batch_id``, in which case the merge must be skipped."""
        return self._changes.has_reached(batch_id)

    def require_in_order(self, batch_id: int) -> None:
        """Reject an out-of-order batch that was never committed."""
        self._changes.require_in_order(batch_id)

    def scope_of(self, keys_df: DataFrame) -> ScanScope:
        """Build a scan scope with :func:`scope_of`, or return ``FULL_SCAN`` if there are no batches to prune."""
        return FULL_SCAN if self.last_delivery() == NO_BATCH_ID else scope_of(keys_df)

    def read(self, scope: ScanScope = FULL_SCAN) -> DataFrame:
        """Read the current rows. ``scope`` is applied at scan time, before any shuffle."""
        return self._current(scope).select(*self.schema.names)

    def read_once(self, scope: ScanScope) -> DataFrame:
        """Materialize the result of :meth:`read` in the workspace, for jobs that reuse it."""
        return (
            self.read(scope)
            if self.last_delivery() == NO_BATCH_ID
            else materialize(self.read(scope), "stored")
        )

    def changes(
        self, after: int = NO_BATCH_ID, through: int | None = None
    ) -> DataFrame:
        """Read the change log of recent batches, including the ``change`` type and ``previous`` values."""
        return self._changes.read(after, through)

    def merge(
        self, df: DataFrame, batch_id: int, replacing: DataFrame | None = None
    ) -> None:
        """Replace the rows in ``replacing`` (default: all) with ``df``, unless already at or past ``batch_id``."""
        if self.has_reached(batch_id):
            return
        values_expr = f"struct({', '.join(self._values.names)})"
        source_df = df.selectExpr(*self.keys, f"{values_expr} AS current").alias("new")
        target_df = (self.read() if replacing is None else replacing).selectExpr(
            *self.keys, f"{values_expr} AS previous"
        )
        changes_df = (
            source_df.join(target_df.alias("old"), self._same_key(), "full")
            .filter("NOT current <=> previous")
            .selectExpr(
                *(f"coalesce(new.{key}, old.{key}) AS {key}" for key in self.keys),
                "current.*",
                "CASE WHEN previous IS NULL THEN 'insert' WHEN current IS NULL THEN 'delete' ELSE 'update' END AS change",
                "previous",
                f"{batch_id}L AS delivery",
            )
        )
        self._changes.append(changes_df, batch_id)
        self._compact(batch_id)

    def _compact(self, batch_id: int) -> None:
        snapshot_ids = self._last_snapshots()
        change_partitions = self._changes_since(snapshot_ids)
        batch_counts = Counter(bucket for _, bucket in change_partitions)
        if buckets_to_compact := [
            bucket
            for batch, bucket in change_partitions
            if batch == batch_id and batch_counts[bucket] >= BATCHES_PER_SNAPSHOT
        ]:
            self._snapshots.append(
                self._current(ScanScope(buckets_to_compact)), batch_id
            )
            # Retain the previous snapshot and later changes, since a concurrent reader may still be using them.
            retention_cutoffs = {
                bucket: snapshot_ids[bucket]
                for bucket in buckets_to_compact
                if bucket in snapshot_ids
            }
            self._snapshots.release(
                [
                    (batch, bucket)
                    for batch, bucket in self._snapshots.pieces()
                    if batch < retention_cutoffs.get(bucket, NO_BATCH_ID)
                ]
            )
            self._changes.release(
                [
                    (batch, bucket)
                    for batch, bucket in self._changes.pieces()
                    if batch <= retention_cutoffs.get(bucket, NO_BATCH_ID)
                ]
            )

    def _current(self, scope: ScanScope) -> DataFrame:
        """Apply later changes to each bucket's latest snapshot, which does not need to be shuffled."""
        snapshot_ids = self._last_snapshots()
        change_partitions = [
            (batch_id, bucket)
            for batch_id, bucket in self._changes_since(snapshot_ids)
            if bucket in scope.buckets
        ]
        # Until a bucket has a snapshot, its first batch serves as the base, since it contains only inserts.
        initial_partitions = set(
            {
                bucket: (batch_id, bucket)
                for batch_id, bucket in reversed(change_partitions)
                if bucket not in snapshot_ids
            }.values()
        )
        base_df = self._snapshots.read_pieces(
            [(batch_id, bucket) for bucket, batch_id in snapshot_ids.items()], scope
        )
        base_df = base_df.unionByName(
            self._changes.read_pieces(initial_partitions, scope)
        )
        if len(initial_partitions) == len(change_partitions):
            return base_df
        changes_df = self._changes.read_pieces(
            set(change_partitions) - initial_partitions, scope
        )
        unchanged_df = base_df.alias("old").join(
            changes_df.alias("new"), self._same_key(), "left_anti"
        )
        return unchanged_df.unionByName(
            get_last_row_per_group(changes_df, self.keys, ["delivery"]).filter(
                "change != 'delete'"
            )
        )

    def _last_snapshots(self) -> dict[int, int]:
        return {bucket: batch_id for batch_id, bucket in self._snapshots.pieces()}

    def _changes_since(self, snapshot_ids: dict[int, int]) -> list[tuple[int, int]]:
        return [
            (batch_id, bucket)
            for batch_id, bucket in self._changes.pieces()
            if batch_id > snapshot_ids.get(bucket, NO_BATCH_ID)
        ]

    def _same_key(self) -> Column:
        return expr(" AND ".join(f"old.{key} <=> new.{key}" for key in self.keys))


def _index_by_bucket(folders: Collection[str]) -> dict[int, str]:
    return {int(folder.rpartition("=")[2]): folder for folder in folders}
