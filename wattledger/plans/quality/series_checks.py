"""Data quality checks for the reports-to-series pipeline: averaged, revised and dropped values."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, size

from wattledger.functions.cells import number, valid_year
from wattledger.layouts import METRIC_COLUMNS
from wattledger.operators.joins import broadcast_if_small, with_group_totals
from wattledger.operators.means import (
    compute_distinct_means,
    compute_monthly_distinct_means,
)
from wattledger.operators.reshape import cell_array, aggregate_months, explode_months
from wattledger.plans.inventory.master import load_generators
from wattledger.plans.production.refresh import SMALLEST_REVISION
from wattledger.plans.production.releases import (
    get_latest_year_per_file,
    classify_release_files,
    find_superseded_files,
)
from wattledger.plans.production.series import (
    SENSOR_KEY,
    SERIES_KEY,
    has_monthly_data,
    load_code_lookup,
    load_series_inputs,
    build_sensor_year_rows,
    build_series_year_rows,
    filter_valid_rows,
)
from wattledger.sources.tables import read_table, repartition_to_cores
from wattledger.workspace import materialize


def find_conflicting_readings(reports: DataFrame, code_lookup: DataFrame) -> DataFrame:
    """Find series values averaged from conflicting readings, and label each conflict as within or between files."""
    year_rows = (
        build_sensor_year_rows(reports, code_lookup, keep=["record_id", "file"])
        .drop("parts")
        .distinct()
    )
    # Most sensor-years have a single source row and do not need to be exploded.
    multi_source_rows = with_group_totals(
        year_rows, [*SENSOR_KEY, "year"], "record_id", sources=count("*")
    ).filter("sources > 1")
    readings = explode_months(materialize(multi_source_rows, "shared-readings"))
    means = compute_distinct_means(readings, SERIES_KEY)
    file_stats = readings.groupBy(*SERIES_KEY, "file").agg(
        count("*").alias("readings"),
        F.sum("value").alias("reading_sum"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    series_stats = file_stats.groupBy(*SERIES_KEY).agg(
        F.sum("readings").alias("readings"),
        F.sum("reading_sum").alias("reading_sum"),
        count("*").alias("files"),
        F.min("lowest").alias("min_value"),
        F.max("highest").alias("max_value"),
        expr("IF(any(lowest < highest), 'within_file', 'between_files') AS cause"),
    )
    return (
        means.filter("distinct_values > 1")
        .join(series_stats, SERIES_KEY)
        .select(
            *SERIES_KEY,
            "value",
            "readings",
            "reading_sum",
            "distinct_values",
            "files",
            "min_value",
            "max_value",
            "cause",
        )
    )


def find_revisions(reports: DataFrame, code_lookup: DataFrame) -> DataFrame:
    """Find the latest year's values that changed since the most recent earlier release containing them."""
    releases = (
        classify_release_files(get_latest_year_per_file(reports))
        .filter("release_number IS NOT NULL")
        .drop("verdict")
    )
    latest_year_reports = reports.join(broadcast_if_small(releases), "file").filter(
        valid_year("year") == col("last_year")
    )
    readings = build_sensor_year_rows(
        latest_year_reports, code_lookup, keep=["release_number"]
    ).drop("parts")
    monthly_means = explode_months(
        compute_monthly_distinct_means(readings, [*SENSOR_KEY, "release_number"])
    )
    release_window = Window.partitionBy(*SERIES_KEY).orderBy("release_number")
    return monthly_means.select(
        *SERIES_KEY,
        "release_number",
        "value",
        lag("release_number").over(release_window).alias("previous_release"),
        lag("value").over(release_window).alias("previous_value"),
    ).filter(f"abs(value - previous_value) > {SMALLEST_REVISION}")


def explain_exports(reports: DataFrame, code_lookup: DataFrame) -> DataFrame:
    """Count records, readings and series rows per plant, and classify its export ``outcome``.

    ``data`` and ``header_only`` plants get a file; ``superseded`` and ``no_values`` plants do not.
    """
    superseded_files = find_superseded_files(reports)
    current_reports = reports.join(superseded_files, "file", "left_anti")
    valid_reports = filter_valid_rows(
        repartition_to_cores(current_reports), ["record_id", *METRIC_COLUMNS]
    )
    reading_count = size(
        F.filter(cell_array(METRIC_COLUMNS), lambda cell: number(cell).isNotNull())
    )
    count_dfs = [
        reports.join(
            superseded_files.selectExpr("file", "0 AS current_records"), "file", "left"
        )
        .selectExpr(
            "plant_id",
            "record_id",
            "1 AS records",
            "coalesce(current_records, 1) AS current_records",
        )
        .distinct(),
        valid_reports.select(
            "plant_id", "record_id", reading_count.alias("readings")
        ).distinct(),
        build_series_year_rows(current_reports, code_lookup).selectExpr(
            "plant_id", "size(array_compact(numbers)) AS series_rows"
        ),
        current_reports.filter(has_monthly_data()).selectExpr("plant_id", "1 AS files"),
    ]
    count_columns = ["records", "current_records", "readings", "series_rows"]
    combined_counts = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), count_dfs
    )
    plant_counts = (
        combined_counts.filter("plant_id IS NOT NULL")
        .groupBy("plant_id")
        .agg(
            *(
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in (*count_columns, "files")
            )
        )
    )
    return plant_counts.selectExpr(
        "plant_id",
        *count_columns,
        """CASE WHEN series_rows > 0 THEN 'data' WHEN files > 0 THEN 'header_only'
                WHEN current_records = 0 THEN 'superseded' ELSE 'no_values' END AS outcome""",
    )


def compare_coverage(generators: DataFrame, year_rows: DataFrame) -> DataFrame:
    """Compare each plant's coverage in the generator master and the monthly series."""
    inventory_stats = generators.groupBy("plant_id").agg(
        count("*").alias("generators"),
        expr("count_if(stage = 'operating') AS operating_generators"),
        F.max("report_date").alias("last_report"),
    )
    series_stats = (
        explode_months(aggregate_months(year_rows, ["plant_id"], "max"))
        .groupBy("plant_id")
        .agg(
            count("*").alias("series_months"),
            F.max("measured_on").alias("last_measured"),
        )
    )
    return inventory_stats.join(series_stats, "plant_id", "full").selectExpr(
        "plant_id",
        """CASE WHEN generators IS NULL THEN 'series_only' WHEN series_months IS NULL THEN 'inventory_only'
                ELSE 'both' END AS coverage""",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("generators", "operating_generators", "series_months")
        ),
        "last_report",
        "last_measured",
    )


def series_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report published values that are averages of conflicting readings."""
    return find_conflicting_readings(*load_series_inputs(spark, data_dir))


def release_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how the latest year's monthly values were revised between releases."""
    return find_revisions(
        read_table(spark, data_dir, "production_reports"),
        load_code_lookup(spark, data_dir),
    )


def plant_export_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each plant gets a data file, a header-only file or no file."""
    return explain_exports(
        read_table(spark, data_dir, "production_reports"),
        load_code_lookup(spark, data_dir),
    )


def plant_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which plants are in the generator inventory, the monthly series, or both."""
    return compare_coverage(
        load_generators(spark, data_dir),
        build_series_year_rows(*load_series_inputs(spark, data_dir)),
    )
