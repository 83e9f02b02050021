"""Select and deduplicate the snapshot rows for each generator.

Registers list every generator each month, so most rows are historical. "Latest" is resolved in two
steps: find each plant's latest report *year*, then each generator's latest report *month* within
that year. A generator last reported in an earlier year than its plant is therefore dropped, while
one last reported earlier in the same year is kept.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    to_date,
    when,
)

from wattledger.functions.columns import prevent_inlining
from wattledger.functions.filenames import life_stage, report_date
from wattledger.operators.joins import with_group_totals
from wattledger.operators.ranking import get_last_row_per_group, is_evenly_distributed
from wattledger.sinks.tables import publish_table
from wattledger.sources.tables import read_table
from wattledger.workspace import materialize, new_working_path

GENERATOR_KEY = ["plant_id", "generator_id"]
REPORT_ORDER = ["report_date", "record_id"]
STATE_COLUMNS = [
    *GENERATOR_KEY,
    "record_id",
    "report_date",
    "stage",
    "status",
    "capacity_mw",
]
HALF_YEARS = (date(2024, 1, 1), date(2024, 7, 1), date(2025, 1, 1), date(2025, 7, 1))


def get_dated_reports(snapshots: DataFrame) -> DataFrame:
    """Return the rows with a plant id, plant name and ``report_date``, adding ``stage`` and ``capacity_mw``."""
    return (
        snapshots.withColumn("report_date", prevent_inlining(report_date("file")))
        .filter(
            "plant_id IS NOT NULL AND plant_name IS NOT NULL AND report_date IS NOT NULL"
        )
        .withColumns(
            {"stage": life_stage("file"), "capacity_mw": col("nameplate_capacity_mw")}
        )
    )


def find_undated_files(snapshots: DataFrame) -> DataFrame:
    """Return each ``file`` with no report date in its name, and the number of ``rows`` dropped as a result."""
    file_row_counts = snapshots.groupBy("file").agg(count("*").alias("rows"))
    return (
        file_row_counts.withColumn("month", prevent_inlining(report_date("file")))
        .filter("month IS NULL")
        .drop("month")
    )


def with_plant_year(latest_reports: DataFrame, *group_keys: str) -> DataFrame:
    """Add ``in_plant_year``, which flags rows from their plant's latest report year in the input.

    Rows with a null generator id also count towards that year. The input is scanned twice.
    """
    return (
        with_group_totals(
            latest_reports,
            [*group_keys, "plant_id"],
            "generator_id",
            plant_report=F.max("report_date"),
        )
        .withColumn("in_plant_year", expr("year(report_date) = year(plant_report)"))
        .drop("plant_report")
    )


def deduplicate_reports(reports: DataFrame, *group_keys: str) -> DataFrame:
    """Return the latest row per generator and ``group_keys``, breaking ties by highest ``record_id``.

    A plant's latest row with a null generator id is also kept, as it counts towards the plant's latest year.
    The input is scanned once and the deduplicated rows are materialized, so pass only the required columns.
    """
    latest_reports = materialize(
        get_last_row_per_group(reports, [*group_keys, *GENERATOR_KEY], REPORT_ORDER),
        "last-reports",
    )
    return (
        with_plant_year(latest_reports, *group_keys)
        .filter("in_plant_year")
        .drop("in_plant_year")
    )


def get_latest_reports_with_ties(snapshots: DataFrame) -> DataFrame:
    """Return all rows at each generator's latest report date, including ties and duplicates."""
    reports = get_dated_reports(snapshots)
    latest_dates = materialize(
        reports.groupBy(*GENERATOR_KEY).agg(F.max("report_date").alias("report_date")),
        "last-dates",
    )
    # Materializing the keys gives Spark their size, so it broadcasts them if small and splits skewed partitions if not.
    # Spark skips skew handling if a later step could reuse the partitioning; joining on a struct prevents that reuse.
    join_key = struct(*GENERATOR_KEY, "report_date")
    latest_keys = (
        with_plant_year(latest_dates)
        .filter("in_plant_year")
        .select(join_key.alias("kept"))
    )
    keyed_reports = reports.filter("generator_id IS NOT NULL")
    return keyed_reports.join(
        materialize(latest_keys, "latest-dates"), join_key == col("kept"), "left_semi"
    )


def build_listings(snapshots: DataFrame, for_timelines: bool = True) -> DataFrame:
    """Deduplicate to one row per generator and report month, keeping the highest ``record_id``.

    If ``for_timelines`` is set, rows are repartitioned by generator so that per-generator windows avoid a
    second shuffle. If the generator key is too skewed for that, they are shuffled by generator and month.
    """
    keyed_snapshots = snapshots.dropna(subset=GENERATOR_KEY)
    reports = get_dated_reports(keyed_snapshots)
    if for_timelines and is_evenly_distributed(keyed_snapshots, GENERATOR_KEY):
        reports = reports.repartition(*GENERATOR_KEY)
    return get_last_row_per_group(
        reports, [*GENERATOR_KEY, "report_date"], ["record_id"]
    )


def generator_timeline_window() -> WindowSpec:
    """Return a window over each generator's listings (at most one per calendar month), ordered by report date."""
    return Window.partitionBy(*GENERATOR_KEY).orderBy("report_date")


def get_generators_as_of(snapshots: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the point-in-time generator list for each of ``days``, using only rows loaded before that day."""
    days = sorted(set(days))
    first_known = coalesce(*(when(to_date("loaded_at") < day, day) for day in days))
    known_reports = (
        get_dated_reports(snapshots)
        .withColumn("first_known", first_known)
        .filter("first_known IS NOT NULL")
    )
    # Deduplicate within each load interval first, so only a generator's latest row is exploded to later as-of dates.
    latest_per_interval = get_last_row_per_group(
        known_reports, ["first_known", *GENERATOR_KEY], REPORT_ORDER
    ).select("first_known", *STATE_COLUMNS)
    reports = (
        materialize(latest_per_interval, "arrivals")
        .withColumn("as_of", explode(lit(days)))
        .filter("as_of >= first_known")
    )
    return (
        deduplicate_reports(reports, "as_of")
        .filter("generator_id IS NOT NULL")
        .select("as_of", *STATE_COLUMNS)
    )


def load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly generator listings from ``data_dir``."""
    return build_listings(read_table(spark, data_dir, "generator_snapshots"))


def latest_generator_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each generator's latest records and list files with no report date in the ``undated_files`` table."""
    snapshots = read_table(spark, data_dir, "generator_snapshots")
    publish_table(
        find_undated_files(snapshots),
        output_dir or new_working_path(spark, "latest"),
        "undated_files",
    )
    return (
        get_latest_reports_with_ties(snapshots)
        .select("record_id", *GENERATOR_KEY, "report_date", "file", "status")
        .distinct()
    )


def inventory_as_of(
    spark: SparkSession, data_dir: str, days: Sequence[date] = HALF_YEARS
) -> DataFrame:
    """Reconstruct the generator list as of past dates, excluding subsequent and late-arriving reports."""
    return get_generators_as_of(
        read_table(spark, data_dir, "generator_snapshots"), days
    )
