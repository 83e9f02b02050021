"""Streaming ingestion of workbook files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_size, count, count_distinct, when

from wattledger.functions.filenames import LOCK_FILE_PREFIX, base_name
from wattledger.sinks.stored_tables import AppendTable, scope_of
from wattledger.sources.folders import get_file_sizes
from wattledger.sources.tables import SHEET_ROWS_SCHEMA
from wattledger.sources.workbooks import read_workbooks_by_path, get_readable_rows
from wattledger.streaming.runner import replay
from wattledger.workspace import materialize, new_working_path

_LEDGER_SCHEMA = """
    path string, status string, size_bytes bigint, sheet_count bigint, row_count bigint, cell_count bigint
"""


class WorkbookIngest:
    """Stages the sheet rows of each incoming path once and records the outcome in a ledger.

    A file's status is ``read``, ``unreadable`` or, for a spreadsheet program's lock file, ``lock``.
    New files are detected by path alone, so file content is never shuffled.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.staging = AppendTable(
            spark, f"{path}/sheet_rows", f"{SHEET_ROWS_SCHEMA}, size_bytes bigint"
        )
        self.ledger = AppendTable(spark, f"{path}/ledger", _LEDGER_SCHEMA, ["path"])

    def apply(self, files_df: DataFrame, batch_id: int) -> None:
        """Ingest the files in a table or file listing that are not yet in the ledger."""
        self.staging.require_in_order(batch_id)
        self._update_ledger()
        if self.staging.has_reached(batch_id):
            return
        incoming_df = materialize(get_file_sizes(files_df), "offered-files")
        ingested_df = self.ledger.read(scope=scope_of(incoming_df.select("path")))
        new_files_df = materialize(
            incoming_df.join(ingested_df, "path", "left_anti"), "new-files"
        )
        parsed_df = read_workbooks_by_path(
            files_df, new_files_df.filter(~_is_lock_file()).select("path")
        )
        # Stage an extra row per file with its size, so the ledger can be derived from the staging table alone.
        self.staging.append(
            parsed_df.unionByName(new_files_df, allowMissingColumns=True), batch_id
        )
        self._update_ledger()

    def last_delivery(self) -> int:
        """Return the highest batch ID in use."""
        return self.staging.last_delivery()

    def read(self) -> DataFrame:
        """Return the ingestion ledger."""
        return self.ledger.read()

    def sheet_rows(self) -> DataFrame:
        """Return the staged rows of all workbooks parsed so far."""
        return get_readable_rows(self.staging.read()).drop("size_bytes")

    def _update_ledger(self) -> None:
        ledger_batch_id = self.ledger.last_delivery()
        staging_batch_id = self.staging.last_delivery()
        if ledger_batch_id < staging_batch_id:
            status = (
                when(_is_lock_file(), "lock")
                .when(count("error") > 0, "unreadable")
                .otherwise("read")
            )
            file_stats_df = (
                self.staging.read(after=ledger_batch_id)
                .groupBy("path")
                .agg(
                    status.alias("status"),
                    F.max("size_bytes").alias("size_bytes"),
                    count_distinct("sheet_index").alias("sheet_count"),
                    count("row_index").alias("row_count"),
                    F.sum(array_size(array_compact("cells"))).alias("cell_count"),
                )
            )
            self.ledger.append(file_stats_df.fillna(0), staging_batch_id)


def _is_lock_file() -> Column:
    return base_name("path").startswith(LOCK_FILE_PREFIX)


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each incoming workbook exactly once and return the ingestion ledger."""
    return replay(
        spark,
        data_dir,
        "workbook_files",
        WorkbookIngest(spark, new_working_path(spark, "workbooks")),
    )
