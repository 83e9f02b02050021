"""Daily counts of incoming snapshot rows, used to detect missing, duplicate and late loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from wattledger.functions.filenames import report_date
from wattledger.sinks.stored_tables import AppendTable, KeyedTable
from wattledger.streaming.runner import replay
from wattledger.workspace import new_working_path

LATE_AFTER_DAYS = 62

_RECORDS_SCHEMA = (
    "load_day date, record_id bigint, late boolean, unusable boolean, copies bigint"
)
_DAYS_SCHEMA = "load_day date, received bigint, records bigint, late_records bigint, unusable_records bigint"
_RECORD_KEY_COLUMNS = ["load_day", "record_id", "late", "unusable"]


class LoadMonitor:
    """Counts rows by ``loaded_at`` date, regardless of which batch they arrive in.

    Record IDs are stored because a duplicate can arrive in any later batch. Only the days affected
    by a batch are read and recomputed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.records = AppendTable(
            spark, f"{path}/records", _RECORDS_SCHEMA, ["load_day"]
        )
        self.days = KeyedTable(spark, f"{path}/days", _DAYS_SCHEMA, ["load_day"])

    def apply(self, snapshots_df: DataFrame, batch_id: int) -> None:
        """Append a batch's records and recompute the counts for the affected days."""
        self.records.require_in_order(batch_id)
        self.records.append(flag_records(snapshots_df), batch_id)
        scope = self.days.scope_of(
            self.records.read(after=self.days.last_delivery()).select("load_day")
        )
        self.days.merge(
            count_by_day(self.records.read(scope=scope)),
            batch_id,
            replacing=self.days.read(scope),
        )

    def last_delivery(self) -> int:
        """Return the highest batch ID in use."""
        return self.records.last_delivery()

    def read(self) -> DataFrame:
        """Return the daily counts."""
        return self.days.read()


def flag_records(snapshots_df: DataFrame) -> DataFrame:
    """Return one row per record with its ``copies`` count and its ``late`` and ``unusable`` flags."""
    return (
        snapshots_df.withColumn("report_date", report_date("file"))
        .selectExpr(
            "date(loaded_at) AS load_day",
            "record_id",
            f"coalesce(datediff(date(loaded_at), report_date) > {LATE_AFTER_DAYS}, false) AS late",
            "plant_id IS NULL OR plant_name IS NULL OR generator_id IS NULL OR report_date IS NULL AS unusable",
        )
        .groupBy(*_RECORD_KEY_COLUMNS)
        .agg(count("*").alias("copies"))
    )


def count_by_day(records_df: DataFrame) -> DataFrame:
    """Aggregate flagged records into daily totals, combining duplicates across batches."""
    return (
        records_df.groupBy(*_RECORD_KEY_COLUMNS)
        .agg(F.sum("copies").alias("copies"))
        .groupBy("load_day")
        .agg(
            F.sum("copies").alias("received"),
            count("*").alias("records"),
            count_if("late").alias("late_records"),
            count_if("unusable").alias("unusable_records"),
        )
    )


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming snapshot rows per day, tracking duplicates, late reports and unusable rows."""
    return replay(
        spark,
        data_dir,
        "generator_snapshots",
        LoadMonitor(spark, new_working_path(spark, "load-monitor")),
    )
