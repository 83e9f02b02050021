"""Physical plan properties that the queries need in order to scale."""

import re

import pytest

from tests.builders import make_sheet_rows, make_snapshot_row, table, write_tables
from tests.compare import assert_same_rows, physical_plan
from tests.recording import recorded_plans, shuffles
from wattledger.catalog import QUERIES
from wattledger.operators import joins
from wattledger.plans.fleet.history import build_status_periods
from wattledger.plans.ingest.preflight import stage_registers
from wattledger.plans.ingest.register_sheets import route_sheets, extract_snapshot_rows
from wattledger.plans.inventory.publication import build_inventory
from wattledger.plans.inventory.reports import build_listings
from wattledger.plans.production import series
from wattledger.sources.workbooks import read_workbooks, get_readable_rows
from wattledger.streaming.workbook_ingest import WorkbookIngest


@pytest.fixture(scope="module")
def runs_on_empty_tables(spark, tmp_path_factory, check_ahead):
    input_dir = write_tables(tmp_path_factory.mktemp("empty"))

    def check_query(name: str) -> None:
        with recorded_plans() as plans:
            rows = QUERIES[name](spark, input_dir).toArrow()
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", "\n".join(plans)
        )
        # Empty input is missing all five key columns.
        assert len(rows) == (5 if name == "publication_preflight" else 0)

    return check_ahead(check_query)


@pytest.mark.parametrize("name", QUERIES)
def test_query_avoids_cross_joins_and_handles_empty_tables(runs_on_empty_tables, name):
    runs_on_empty_tables[name].result()


def test_series_reports_add_no_extra_shuffles(spark, data_dir):
    baseline_shuffles = physical_plan(series.load_series(spark, data_dir)).count(
        "Exchange hashpartitioning"
    )
    for report in (
        "fill_series_gaps",
        "plant_monthly_totals",
        "generation_trends",
        "fuel_switches",
        "idle_spells",
    ):
        plan = physical_plan(QUERIES[report](spark, data_dir))
        assert plan.count("Exchange hashpartitioning") == baseline_shuffles, report
        assert "SortMergeJoin" not in plan, report


@pytest.mark.parametrize(
    "query, table_name, column, scans, scans_of_column",
    [
        ("monthly_series", "production_reports", "netgen_jan", 2, 1),
        ("generator_master", "generator_snapshots", "status", 1, 1),
        ("generator_inventory", "generator_snapshots", "status", 2, 1),
    ],
)
def test_query_scans_wide_columns_once(
    spark, data_dir, query, table_name, column, scans, scans_of_column
):
    with recorded_plans() as plans:
        QUERIES[query](spark, data_dir).toArrow()
    file_scans = re.findall(rf"FileScan.*/{table_name}\.parquet.*", "\n".join(plans))
    assert (len(file_scans), sum(column in scan for scan in file_scans)) == (
        scans,
        scans_of_column,
    )


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_workbook_bytes_are_never_shuffled(
    spark, data_dir, tmp_path, session_settings, monkeypatch, broadcast_rows
):
    pages_path = f"{data_dir}/index_pages.parquet"
    files_path = f"{data_dir}/workbook_files.parquet"
    expected_df = stage_registers(spark, pages_path, files_path).scan
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    ingest = WorkbookIngest(spark, str(tmp_path))
    with recorded_plans(shuffles) as plans:
        assert_same_rows(
            stage_registers(spark, pages_path, files_path).scan, expected_df
        )
        ingest.apply(spark.read.parquet(files_path), 0)
    assert_same_rows(
        ingest.sheet_rows(),
        get_readable_rows(read_workbooks(spark.read.parquet(files_path))),
    )
    shuffled_columns = {
        column for plan in plans for columns in plan for column in columns
    }
    assert "path" in shuffled_columns and "content" not in shuffled_columns


def test_scan_prunes_columns_to_requested_metric(spark, data_dir):
    [read_schema] = re.findall(
        "ReadSchema: (.*)", physical_plan(series.load_generation(spark, data_dir))
    )
    assert "netgen_jan" in read_schema
    assert not re.search("grossgen|mmbtu|quantity|plant_name", read_schema)


def test_plant_filter_is_pushed_down_to_scan(spark, data_dir):
    pushed_filters = re.findall(
        "PushedFilters: (.*)",
        physical_plan(series.single_plant_series(spark, data_dir, plant_id=42)),
    )
    assert pushed_filters and all(
        "EqualTo(plant_id,42)" in scan_filters for scan_filters in pushed_filters
    )


def test_generators_are_partially_deduplicated_before_shuffle(spark, data_dir):
    with recorded_plans() as plans:
        QUERIES["owner_concentration"](spark, data_dir).toArrow()
    plan = "\n".join(plans)
    assert "row_number(), 1, Partial" in plan
    assert "latitude" not in plan


@pytest.mark.parametrize("corrections, shuffles", [(10, 1), (5_000, 2)])
def test_status_periods_add_second_shuffle_only_for_skewed_generator(
    spark, corrections, shuffles
):
    rows = [
        make_snapshot_row(1, "G", status=str(revision))
        for revision in range(corrections)
    ]
    periods_df = build_status_periods(
        build_listings(table(spark, "generator_snapshots", rows))
    )
    assert physical_plan(periods_df).count("Exchange hashpartitioning") == shuffles
    assert [period.status for period in periods_df.collect()] == [str(corrections - 1)]


@pytest.fixture
def large_join_settings(session_settings):
    """Use Spark's default join handling with size thresholds lowered to a few thousand rows."""
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


def test_duplicate_snapshots_use_skew_join(spark, large_join_settings):
    rows = [make_snapshot_row(0, "G")] * 100_000 + [
        make_snapshot_row(plant_id, "G") for plant_id in range(1, 9)
    ]
    lookups = table(spark, "energy_codes"), table(spark, "state_names")
    inventory_df = build_inventory(table(spark, "generator_snapshots", rows), *lookups)
    assert len(inventory_df.collect()) == 9
    assert "skew=true" in physical_plan(inventory_df)


def test_repeatedly_ingested_sheet_uses_skew_join(spark, large_join_settings):
    sheet_rows_df = table(
        spark,
        "generator_sheet_rows",
        make_sheet_rows("a", 0, "Operating", ["Entity ID"], ["1"]) * 20_000,
    )
    snapshots_df = extract_snapshot_rows(
        sheet_rows_df, route_sheets(sheet_rows_df)
    ).select("entity_id")
    assert len(snapshots_df.collect()) == 20_000
    assert "skew=true" in physical_plan(snapshots_df)
