"""Build and publish the generator inventory from loaded snapshots, raw sheets or workbooks."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from wattledger.errors import RejectedInputError
from wattledger.functions.months import is_month_null, format_raw_month
from wattledger.layouts import REGISTER_KEYS
from wattledger.operators.lookups import join_all_energy_sources, standardise_state
from wattledger.operators.sheets import build_sheet_errors
from wattledger.plans.ingest.preflight import BLOCKING, UNRANKABLE, stage_registers
from wattledger.plans.ingest.register_sheets import route_sheets, extract_snapshot_rows
from wattledger.plans.inventory.master import SERVICE_MONTHS
from wattledger.plans.inventory.reports import (
    get_latest_reports_with_ties,
    find_undated_files,
)
from wattledger.session import run_concurrently
from wattledger.sinks.tables import publish_csv, publish_tables
from wattledger.sources.locations import read_lookup
from wattledger.sources.tables import read_tables
from wattledger.workspace import new_working_path

# Downstream consumers refer to the energy source and its group as "prime mover".
_REPORTED_COLUMNS = (
    "entity_name AS utility_name",
    "plant_id",
    "plant_name",
    "state",
    "county",
    "balancing_authority_code",
    "sector",
    "unit_code",
    "technology",
    "generator_id",
    "nameplate_capacity_mw",
    "dc_net_capacity_mw",
    "net_summer_capacity_mw",
    "net_winter_capacity_mw",
    "energy_source AS prime_mover",
    "source_group AS prime_mover_group",
    "status",
    "latitude",
    "longitude",
    "report_date AS last_status_date",
    "file",
)


def build_inventory(
    snapshots: DataFrame, energy_codes: DataFrame, state_names: DataFrame
) -> DataFrame:
    """Build the 23-column inventory of each generator's latest status, capacity, location and service months.

    Rows are published as reported, so a generator appears more than once if its latest report has
    conflicting rows for it, or if its energy code has several descriptions. Use the generator master
    for aggregation. The operating month falls back to the planned month only on sheets that lack it.
    """
    decoded_reports = join_all_energy_sources(
        standardise_state(get_latest_reports_with_ties(snapshots), state_names),
        energy_codes,
    )
    internal_columns = [
        "entity_id",
        *(part for parts in SERVICE_MONTHS.values() for part in parts),
    ]
    operating, planned, retirement = SERVICE_MONTHS.values()
    return (
        decoded_reports.selectExpr(*_REPORTED_COLUMNS, *internal_columns)
        .distinct()
        .withColumns(
            {
                "operating_year_month": when(
                    is_month_null(*operating), format_raw_month(*planned)
                ).otherwise(format_raw_month(*operating)),
                "planned_retirement_year_month": format_raw_month(*retirement),
            }
        )
        .drop(*internal_columns)
    )


def require_report_dates(snapshots: DataFrame) -> None:
    """Raise ``RejectedInputError`` if a file lists plants but has no report date to rank it by."""
    first_undated = (
        find_undated_files(snapshots.filter("plant_name IS NOT NULL"))
        .orderBy("file")
        .first()
    )
    if first_undated:
        raise RejectedInputError(
            f"{first_undated.file} lists plants, but is not named <month>_generator<year>."
        )


def publish_from_sheets(
    sheet_rows: DataFrame,
    energy_codes: DataFrame,
    state_names: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write ``errors``, ``generator_snapshots`` and the ``generator_inventory`` CSV, and return the inventory.

    The existing inventory is not overwritten if the input is rejected.
    """
    sheets = route_sheets(sheet_rows)
    snapshots = publish_tables(
        output_dir,
        generator_snapshots=extract_snapshot_rows(sheet_rows, sheets),
        errors=build_sheet_errors(sheets, REGISTER_KEYS),
    )["generator_snapshots"]
    inventory, _ = run_concurrently(
        snapshots.sparkSession,
        lambda: build_inventory(snapshots, energy_codes, state_names),
        lambda: require_report_dates(snapshots),
    )
    return publish_csv(inventory, output_dir, "generator_inventory")


def run_inventory_job(
    spark: SparkSession,
    pages: str,
    workbooks: str,
    lookups: str,
    output_dir: str,
    stop_at: Collection[str] = BLOCKING,
) -> DataFrame:
    """Publish the inventory from the workbooks linked from the index pages, reading each once.

    ``workbooks`` mirrors the publisher's site, so each link is a file path. Any finding listed in
    ``stop_at`` fails the job before it writes to ``output_dir``. Dead links, unreadable workbooks,
    failed sheets and sheets missing a key column are recorded in the ``errors`` table.
    """
    energy_codes, state_names = (
        read_lookup(spark, lookups, name) for name in ("energy_codes", "state_names")
    )
    batch = stage_registers(spark, pages, workbooks)
    inventory, _ = run_concurrently(
        spark,
        lambda: build_inventory(batch.rows, energy_codes, state_names),
        lambda: batch.stop_at(stop_at),
    )
    published_inventory, _ = run_concurrently(
        spark,
        lambda: publish_csv(inventory, output_dir, "generator_inventory"),
        lambda: publish_tables(
            output_dir,
            sheet_rows=batch.scan,
            generator_snapshots=batch.rows,
            errors=batch.errors,
        ),
    )
    return published_inventory


def generator_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each generator's last reported status, capacity and location from the loaded snapshots."""
    tables = read_tables(
        spark, data_dir, "generator_snapshots", "energy_codes", "state_names"
    )
    return publish_csv(
        build_inventory(*tables),
        output_dir or new_working_path(spark, "inventory"),
        "generator_inventory",
    )


def generator_inventory_from_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the generator inventory from raw sheet rows and record failed sheets in ``errors``."""
    tables = read_tables(
        spark, data_dir, "generator_sheet_rows", "energy_codes", "state_names"
    )
    return publish_from_sheets(
        *tables, output_dir or new_working_path(spark, "inventory")
    )


def generator_inventory_from_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the generator inventory from stored index pages and their linked workbooks."""
    return run_inventory_job(
        spark,
        pages=f"{data_dir}/index_pages.parquet",
        workbooks=f"{data_dir}/workbook_files.parquet",
        lookups=data_dir,
        output_dir=output_dir or new_working_path(spark, "inventory"),
        stop_at=UNRANKABLE,
    )
