"""Tests for header detection, failed sheet handling and column alignment."""

from tests.builders import make_sheet_rows, table
from tests.compare import assert_same_rows
from wattledger.layouts import RETIRED_STATUS
from wattledger.operators import sheets
from wattledger.plans.ingest.header_suggestions import (
    suggest_header_mappings,
    suggest_mappings,
)
from wattledger.plans.ingest.production_sheets import (
    select_generation_sheets,
    extract_report_rows,
)
from wattledger.plans.ingest.register_sheets import route_sheets, extract_snapshot_rows

REGISTER_ROWS = (["Entity ID", "Plant ID"], ["1", "2"])


def test_sheet_failure_skips_only_later_routes(spark):
    routed_df = route_sheets(
        table(
            spark,
            "generator_sheet_rows",
            [
                *make_sheet_rows("a", 0, "Retired", *REGISTER_ROWS),
                *make_sheet_rows("a", 1, "Planned", ["no marker"]),
                *make_sheet_rows("a", 2, "Operating", ["Title"], *REGISTER_ROWS),
                *make_sheet_rows("a", 3, "Retired_PR", "cut short"),
                *make_sheet_rows("a", 4, "operating", *REGISTER_ROWS),
                *make_sheet_rows("b", 0, "Retired", *REGISTER_ROWS),
            ],
        )
    )
    assert_same_rows(
        routed_df.select("path", "sheet_index", "header_row", "verdict"),
        [
            ("a", 0, 0, "skipped"),
            ("a", 1, None, "no_marker"),
            ("a", 2, 1, "loaded"),
            ("a", 3, None, "skipped"),
            ("a", 4, None, "unrouted"),
            ("b", 0, 0, "loaded"),
        ],
    )
    assert_same_rows(
        sheets.get_failed_sheets(routed_df), [("a", "Planned", "no_marker", None)]
    )


def test_retired_sheets_are_aligned_before_header_normalization(spark):
    cell_rows = (
        ["Entity ID", "Status", "Retirement Year", "\nRetirement Month"],
        ["1", "(OP)", "2020", "3"],
    )
    sheet_rows_df = table(
        spark,
        "generator_sheet_rows",
        [
            *make_sheet_rows("a", 0, "Retired", *cell_rows),
            *make_sheet_rows("a", 1, "Operating", *cell_rows),
        ],
    )
    assert_same_rows(
        extract_snapshot_rows(sheet_rows_df, route_sheets(sheet_rows_df)).select(
            "file", "status", "planned_retirement_year", "planned_retirement_month"
        ),
        [("a_retired", RETIRED_STATUS, "2020", None), ("a_op", "(OP)", None, None)],
    )


def test_large_sheet_preserves_all_rows_when_joined_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(sheets, "ROWS_PER_BLOCK", 7)
    sheet_rows_df = table(
        spark,
        "generator_sheet_rows",
        make_sheet_rows(
            "a", 0, "Operating", REGISTER_ROWS[0], *(["1", str(n)] for n in range(200))
        ),
    )
    assert_same_rows(
        extract_snapshot_rows(sheet_rows_df, route_sheets(sheet_rows_df)).select(
            "plant_id"
        ),
        [(n,) for n in range(200)],
    )


def test_reads_first_generation_sheet_below_header_marker_in_second_column(spark):
    sheet_rows_df = table(
        spark,
        "production_sheet_rows",
        [
            *make_sheet_rows("x/a.xlsx", 0, "Notes", "cut short"),
            *make_sheet_rows(
                "x/a.xlsx",
                1,
                "Generation A",
                ["Plant Id"],
                ["Notice", "PLANT ID", "Reserved", "Reserved\n"],
                [None, "7.0", "left", "right"],
            ),
            *make_sheet_rows("x/a.xlsx", 2, "generation B", ["Plant Id"], ["8"]),
            *make_sheet_rows("x/b.xlsx", 0, "Generation", ["no marker"]),
            *make_sheet_rows("x/b.xlsx", 1, "Generation 2", ["Plant Id"], ["9"]),
            *make_sheet_rows("x/c.xlsx", 0, "Stocks", ["Plant Id"], ["9"]),
        ],
    )
    selected_df = select_generation_sheets(sheet_rows_df)
    assert_same_rows(
        selected_df.select("file", "verdict"),
        [("a.xlsx", "loaded"), ("b.xlsx", "no_marker"), ("c.xlsx", "no_sheet")],
    )
    assert_same_rows(
        extract_report_rows(sheet_rows_df, selected_df).select(
            "plant_id", "reserved", "year"
        ),
        [(7, "left", None)],
    )


def test_renamed_columns_are_matched_by_spelling_or_by_position_and_values(spark):
    def make_workbook_rows(path: str, *headers: str) -> list[tuple]:
        return make_sheet_rows(
            path,
            0,
            "Generation",
            ["Plant Id", *headers, "Year"],
            ["1", "North Weir", "12.5", "2024"],
        )

    production_df = table(
        spark,
        "production_sheet_rows",
        [
            *make_workbook_rows("usual", "Plant Name", "Netgen Jan"),
            *make_workbook_rows("misspelt", "Plant Nmae", "Netgen Jan"),
            *make_workbook_rows("reworded", "Plant Name", "Output in first month"),
            *make_sheet_rows(
                "extra",
                0,
                "Generation",
                ["Plant Id", "Year", "Checked"],
                ["1", "2024", "+/-"],
            ),
        ],
    )
    suggestions_df = suggest_mappings(
        table(spark, "generator_sheet_rows", []), production_df
    )
    assert_same_rows(
        suggestions_df.select("header", "suggestion"),
        [
            ("PLANT NMAE", "PLANT NAME"),
            ("OUTPUT IN FIRST MONTH", "NETGEN JAN"),
            ("CHECKED", None),
        ],
    )


def test_suggests_mappings_only_for_misnamed_headers(spark, large_data_dir):
    suggestions_df = suggest_header_mappings(spark, large_data_dir).filter(
        "suggestion IS NOT NULL"
    )
    assert_same_rows(
        suggestions_df.select("header", "suggestion"),
        [
            ("PlantName", "Plant Name"),
            ("Technology ", "Technology"),
            ("Retirement Month", "Planned Retirement Month"),
        ],
    )


def test_alias_applies_only_when_standard_header_is_missing(spark):
    sheet_rows_df = table(
        spark,
        "production_sheet_rows",
        [
            *make_sheet_rows(
                "both",
                0,
                "Generation",
                ["Plant Id", "Old Sector Number", "Sector Number"],
                ["1", "99", "2"],
            ),
            *make_sheet_rows(
                "alias",
                0,
                "Generation",
                ["Plant Id", "Any Sector Number", "Old Sector Number"],
                ["1", "7", "99"],
            ),
        ],
    )
    reports_df = extract_report_rows(
        sheet_rows_df,
        select_generation_sheets(sheet_rows_df),
        aliases={"OLD SECTOR NUMBER": "SECTOR NUMBER"},
    )
    assert_same_rows(
        reports_df.select("path", "sector_number"), [("both", "2"), ("alias", "99")]
    )
