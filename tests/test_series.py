"""Tests for the monthly series and per-plant files, using hand-calculated expected results."""

import random
from datetime import date
from pathlib import Path

import pytest

from tests.builders import (
    SOLAR_FUEL_SERIES,
    SOLAR_GENERATION_SERIES,
    make_code_book,
    make_production_row,
    table,
    write_files,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows
from wattledger.catalog import QUERIES
from wattledger.errors import RejectedInputError
from wattledger.layouts import month_columns
from wattledger.operators import joins
from wattledger.plans.production.releases import get_validated_current_rows
from wattledger.plans.production.series import (
    publish_series,
    build_plant_series,
    single_plant_table,
)
from wattledger.sources.plant_files import read_plant_series

PRODUCTION_ROWS = [
    make_production_row(
        1, netgen_jan="10", netgen_feb=".", tot_mmbtu_jan="34", nuclear_unit_id="."
    ),
    make_production_row(1, file="b_2024.xlsx", netgen_jan="10.0", tot_mmbtu_jan="34"),
    make_production_row(
        1, file="c_2024.xlsx", netgen_jan="40", netgen_feb="-5", netgen_mar="W"
    ),
    make_production_row(1, "2025", "M_9_2025.xlsx", netgen_jan="99", netgen_feb="99"),
    make_production_row(
        1,
        "2025",
        "M_10_2025.xlsx",
        netgen_jan="0",
        tot_mmbtu_jan="0",
        tot_mmbtu_mar="12345678",
    ),
    make_production_row(2, "2024", "M_9_2025.xlsx", netgen_jan="7"),
    make_production_row(
        3, codes=("GAS", "ST", "NUC"), nuclear_unit_id="2", netgen_jan="0.0005"
    ),
    make_production_row(4, codes=("SUN", "ZZ", "SUN"), netgen_jan="1"),
    make_production_row(5, netgen_jan="."),
    make_production_row(6, codes=("   ", "PV", "SUN"), netgen_jan="1"),
    make_production_row(7, codes=(None, "PV", "SUN"), netgen_jan="1"),
    make_production_row(8, ".", netgen_jan="1"),
    make_production_row(9, None, quantity_dec="W"),
    make_production_row(None, netgen_jan="1"),
]


def read_output_files(output_dir: str) -> list[tuple[str, str]]:
    return sorted(
        (file.name, file.read_bytes().decode())
        for file in Path(output_dir).glob("[!._]*")
    )


def test_reads_files_named_by_plant_id(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {
            "12.csv": 'measured_on,"a, b",c\r\n2012-08-01,497.673,\r\n',
            "13.csv": "measured_on\n",
            "notes.txt": "a,b\nc,d",
        },
    )
    assert_same_rows(
        read_plant_series(spark, input_dir), [(12, date(2012, 8, 1), "a, b", 497.673)]
    )


def test_unparseable_cells_are_counted_and_excluded(spark, tmp_path):
    reports_df = table(
        spark,
        "production_reports",
        [
            make_production_row(
                1, netgen_jan="1,234", netgen_feb=".", grossgen_jan=" ", netgen_mar="3"
            )
        ],
    )
    assert_same_rows(
        publish_series(reports_df, make_code_book(spark), str(tmp_path)),
        [(1, date(2024, 3, 1), SOLAR_GENERATION_SERIES, 3.0)],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/unreadable_cells"), [("a_2024.xlsx", 2)]
    )


@pytest.mark.parametrize("plant_id", [2, 404, None])
def test_superseded_unknown_or_null_plant_has_no_series(spark, plant_id):
    assert build_plant_series(
        table(spark, "production_reports", PRODUCTION_ROWS),
        make_code_book(spark),
        plant_id,
    ).isEmpty()


def test_plant_table_matches_file_values_when_pivot_limit_is_exceeded(
    spark, tmp_path, session_settings
):
    session_settings({"spark.sql.pivotMaxValues": "1"})
    wide_df = single_plant_table(
        spark, write_tables(tmp_path, production_reports=PRODUCTION_ROWS)
    )
    assert wide_df.columns == [
        "plant_id",
        "measured_on",
        SOLAR_GENERATION_SERIES,
        SOLAR_FUEL_SERIES,
    ]
    assert_same_rows(
        wide_df,
        [
            (1, date(2024, 1, 1), 25.0, 34.0),
            (1, date(2024, 2, 1), -5.0, None),
            (1, date(2025, 1, 1), 0.0, 0.0),
            (1, date(2025, 3, 1), None, 12345678.0),
        ],
    )


def test_release_number_is_required_only_for_latest_year_files(spark):
    assert (
        get_validated_current_rows(
            table(spark, "production_reports", PRODUCTION_ROWS)
        ).count()
        == len(PRODUCTION_ROWS) - 2
    )
    with pytest.raises(RejectedInputError, match="addendum.xlsx"):
        get_validated_current_rows(
            table(
                spark,
                "production_reports",
                [*PRODUCTION_ROWS, make_production_row(None, "2025", "addendum.xlsx")],
            )
        )


@pytest.mark.parametrize(
    "name",
    [
        "monthly_series",
        "sensor_catalog",
        "release_revisions",
        "unmatched_codes",
        "generator_inventory",
        "plant_export_outcomes",
        "generation_trends",
    ],
)
def test_results_match_sql_with_broadcast_joins_disabled(
    spark, awkward_dir, session_settings, monkeypatch, name
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_matches_sql(QUERIES[name](spark, awkward_dir), awkward_dir, name)


@pytest.mark.parametrize("repeats", [0, 10_000])
def test_offsetting_readings_average_to_exactly_zero_regardless_of_duplicates(
    spark, tmp_path, repeats
):
    netgen_columns = month_columns("netgen")[:9]
    rows = [
        make_production_row(
            1,
            **{
                column: f"{tenths * month_number / 10:.1f}"
                for month_number, column in enumerate(netgen_columns, 1)
            },
        )
        for tenths in (4, -1, -3)
    ]
    rows += rows[:1] * repeats
    random.Random(repeats).shuffle(rows)
    input_dir = write_tables(tmp_path, production_reports=rows)
    for name in ("monthly_series", "series_collisions"):
        assert_same_rows(
            QUERIES[name](spark, input_dir).select("value"), [(0.0,)] * 9, tolerance=0
        )
    assert_same_rows(
        QUERIES["sensor_catalog"](spark, input_dir).select("months", "zero_months"),
        [(9, 9)],
    )
    assert_same_rows(
        QUERIES["idle_spells"](spark, input_dir).select("plant_id", "months"), [(1, 9)]
    )
