"""Tests for the generator inventory against hand-computed results."""

from datetime import date, datetime

import pytest

from tests.builders import make_snapshot_row, table
from tests.compare import assert_same_rows
from wattledger.plans.inventory.publication import build_inventory
from wattledger.plans.inventory.reports import (
    get_generators_as_of,
    get_latest_reports_with_ties,
    find_undated_files,
)
from wattledger.plans.quality.register_checks import quarantine_records
from wattledger.sinks.tables import publish_csv


@pytest.fixture
def lookups(spark):
    return table(spark, "energy_codes"), table(spark, "state_names")


def test_latest_reports_are_selected_by_plant_year_then_generator_month(spark):
    snapshots = table(
        spark,
        "generator_snapshots",
        [
            make_snapshot_row(1, "G1", "december 2024", status="earlier year"),
            make_snapshot_row(1, "G1", "september 2025", status="earlier month"),
            make_snapshot_row(1, "G1", "october 2025", status="kept"),
            make_snapshot_row(1, "G1", "oct 2025", "_retired", status="kept as a tie"),
            make_snapshot_row(
                1, "G2", "december 2024", status="left behind by its plant"
            ),
            make_snapshot_row(
                1, "G3", "september 2025", status="kept in its plant's year"
            ),
            make_snapshot_row(
                2, "G1", "december 2024", status="kept for want of a later year"
            ),
            make_snapshot_row(
                2, "G1", "october 2025", plant_name=None, status="no name"
            ),
            make_snapshot_row(2, "G1", "draft 2026", status="no date"),
            make_snapshot_row(
                3, None, "october 2025", status="no id, but sets the year"
            ),
            make_snapshot_row(
                3, "G1", "december 2024", status="left behind by the row above"
            ),
            make_snapshot_row(None, "G1", "october 2025", status="no plant"),
        ],
    )
    assert_same_rows(
        get_latest_reports_with_ties(snapshots).select("status"),
        snapshots.filter("status LIKE 'kept%'").select("status"),
    )
    assert_same_rows(
        find_undated_files(snapshots), [("/reports/draft_generator2026.xlsx_op", 1)]
    )


def test_operating_month_falls_back_to_planned_only_when_actual_is_missing(
    spark, lookups
):
    cases = {
        ("2020", "3", "2026", "11"): "2020-3-01",
        (None, None, "2026", "11"): "2026-11-01",
        (" ", " ", "2026", "11"): None,
        (None, None, " ", " "): None,
        (None, None, None, None): None,
        ("2020", None, "2026", "11"): "2020-nan-01",
        (" ", "88", None, None): " -88-01",
    }
    date_columns = [
        "operating_year",
        "operating_month",
        "planned_operation_year",
        "planned_operation_month",
    ]
    snapshots = table(
        spark,
        "generator_snapshots",
        [
            make_snapshot_row(n, "G", **dict(zip(date_columns, case)))
            for n, case in enumerate(cases)
        ],
    )
    assert_same_rows(
        build_inventory(snapshots, *lookups).select("plant_id", "operating_year_month"),
        enumerate(cases.values()),
    )


def test_inventory_removes_exact_duplicates_but_keeps_rows_with_different_owners(
    spark, lookups
):
    rows = [
        make_snapshot_row(1, "G", entity_id=5),
        make_snapshot_row(1, "G", entity_id=5),
        make_snapshot_row(2, "G", entity_id=5),
        make_snapshot_row(2, "G", entity_id=6),
    ]
    assert_same_rows(
        build_inventory(table(spark, "generator_snapshots", rows), *lookups).select(
            "plant_id"
        ),
        [(1,), (2,), (2,)],
    )


def test_as_of_query_excludes_rows_loaded_at_midnight_on_as_of_date(spark):
    snapshots = table(
        spark,
        "generator_snapshots",
        [
            make_snapshot_row(
                1,
                "G",
                "april 2024",
                status="first",
                loaded_at=datetime(2024, 6, 30, 23, 59, 59),
            ),
            make_snapshot_row(
                1, "G", "may 2024", status="second", loaded_at=datetime(2024, 7, 1)
            ),
        ],
    )
    dates = [date(2024, 7, 2), date(2024, 6, 30), date(2024, 7, 1)]
    assert_same_rows(
        get_generators_as_of(snapshots, dates).select("as_of", "status"),
        [(dates[2], "first"), (dates[0], "second")],
    )


def test_each_record_is_written_once_to_clean_or_quarantine(spark, lookups, tmp_path):
    valid_row = make_snapshot_row(1, "G", plant_state="Aldmyre")
    invalid_row = make_snapshot_row(2, None, latitude=4.0)
    violations = quarantine_records(
        table(spark, "generator_snapshots", [valid_row, invalid_row] * 2),
        *lookups,
        str(tmp_path),
    )
    assert_same_rows(violations.select("rule"), [("missing_key",), ("bad_position",)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/records/outcome=clean").drop("broken_rules"),
        table(spark, "generator_snapshots", [valid_row]),
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/records/outcome=quarantine").drop(
            "broken_rules"
        ),
        table(spark, "generator_snapshots", [invalid_row]),
    )


def test_published_csv_round_trips_edge_case_strings(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " x ",
        "a,b",
        '"',
        '""',
        'a"b',
        "\\",
        'a\\"',
        "\n",
        "\r",
        "a\r\nb",
        "#x",
        "\ufeffx",
        "\0",
        "null",
        "😀" * 50_000,
    ]
    rows = [
        (first, number, last)
        for first in texts
        for last in texts
        for number in (None, 1.2345678e-7)
    ]
    df = spark.createDataFrame(rows, "first string, number double, last string")
    assert_same_rows(publish_csv(df, str(tmp_path), "texts"), rows, tolerance=0)
