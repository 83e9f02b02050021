"""Alerts for generators that come online, retire or otherwise change stage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead

from wattledger.operators.ranking import get_top_n_per_group
from wattledger.plans.inventory.reports import GENERATOR_KEY, get_dated_reports
from wattledger.sinks.stored_tables import AppendTable, KeyedTable
from wattledger.streaming.runner import replay
from wattledger.workspace import materialize, new_working_path

# Both columns are null for stored stages, so they sort before all incoming rows.
_ARRIVAL_ORDER = ["loaded_at", "record_id"]
_STAGE_CHANGED = "old_stage != new_stage"

_ALERTS_SCHEMA = """
    record_id bigint, plant_id bigint, generator_id string, report_date date, old_stage string, new_stage string,
    capacity_mw double
"""
_STAGES_SCHEMA = "plant_id bigint, generator_id string, report_date date, stage string"


class StageAlerts:
    """Emits an alert when a generator's stage changes between consecutive *updates*.

    A row is an update if it reports a later month than all of the generator's earlier rows; duplicates and
    late reports are ignored. Batches must be applied in arrival order. Alerts are never retracted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.alerts = AppendTable(spark, f"{path}/alerts", _ALERTS_SCHEMA)
        self.stages = KeyedTable(spark, f"{path}/stages", _STAGES_SCHEMA, GENERATOR_KEY)

    def apply(self, snapshots_df: DataFrame, batch_id: int) -> None:
        """Append a batch's alerts, then upsert the latest stages. The alerts must be written first."""
        self.alerts.require_in_order(batch_id)
        if self.stages.has_reached(batch_id):
            return
        reports_df = get_dated_reports(snapshots_df).filter("generator_id IS NOT NULL")
        # Scoping by key alone is safe: a stored stage with no valid new report is left unchanged.
        stored_df = self.stages.read_once(
            self.stages.scope_of(snapshots_df.select(*GENERATOR_KEY))
        )
        updates_df = find_alerts(
            reports_df.unionByName(stored_df, allowMissingColumns=True),
            with_latest=True,
        )
        updates_df = materialize(
            updates_df.select(*self.alerts.schema.names, "is_latest"), "news"
        )
        self.alerts.append(updates_df.filter(_STAGE_CHANGED), batch_id)
        self.stages.merge(
            updates_df.filter("is_latest").withColumnRenamed("new_stage", "stage"),
            batch_id,
            replacing=stored_df,
        )

    def last_delivery(self) -> int:
        """Return the highest batch ID in use."""
        return self.alerts.last_delivery()

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self.alerts.read()


def find_alerts(reports_df: DataFrame, with_latest: bool = False) -> DataFrame:
    """Return the updates among dated reports whose ``new_stage`` differs from the previous update's (``old_stage``).

    If ``with_latest`` is set, the same pass also keeps each generator's latest update, flagged ``is_latest``.
    """
    # Only the first arrival for a month can be an update, so deduplicate to one row per generator and month.
    first_reports_df = get_top_n_per_group(
        reports_df, [*GENERATOR_KEY, "report_date"], _ARRIVAL_ORDER, 1
    )
    arrival_window = Window.partitionBy(*GENERATOR_KEY).orderBy(*_ARRIVAL_ORDER)
    updates_df = (
        first_reports_df.withColumn(
            "reached", F.max("report_date").over(arrival_window)
        )
        .filter("report_date = reached")
        .withColumns(
            {"old_stage": lag("stage").over(arrival_window), "new_stage": col("stage")}
        )
    )
    if not with_latest:
        return updates_df.filter(_STAGE_CHANGED)
    return updates_df.withColumn(
        "is_latest", lead("report_date").over(arrival_window).isNull()
    ).filter(f"{_STAGE_CHANGED} OR is_latest")


def stream_stage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever an incoming report changes a generator's stage."""
    return replay(
        spark,
        data_dir,
        "generator_snapshots",
        StageAlerts(spark, new_working_path(spark, "alerts")),
    )
