"""Tests for each report on small synthetic edge cases, using hand-calculated expected results."""

from collections.abc import Callable, Sequence
from datetime import date

import pytest

from tests.builders import (
    LOOKUPS,
    SOLAR_GENERATION_SERIES,
    make_production_row,
    make_snapshot_row,
    write_tables,
)
from tests.compare import assert_same_rows
from wattledger.catalog import QUERIES
from wattledger.layouts import month_columns

NUCLEAR = ("NUC", "ST", "NUC")
SOLAR = ("Solar", "Photovoltaic")

# Maps each report name to a function that returns its input tables and expected rows.
CASES: dict[str, Callable[[], tuple[dict, list]]] = {}


def case(function: Callable) -> Callable:
    CASES[function.__name__] = function
    return function


def month(year: int, month_number: int) -> date:
    return date(year, month_number, 1)


def make_month_cells(metric: str, values: Sequence) -> dict:
    """Map a metric's monthly columns to string values, starting in January and skipping None."""
    return {
        column: str(value)
        for column, value in zip(month_columns(metric), values)
        if value is not None
    }


def output(plant_id: int, year: int, values: Sequence, **columns) -> dict:
    """Build a production row with monthly net generation starting in January."""
    return make_production_row(
        plant_id, str(year), **make_month_cells("netgen", values), **columns
    )


def make_date_parts(prefix: str, year: int, month_number: int) -> dict:
    return {f"{prefix}_year": str(year), f"{prefix}_month": str(month_number)}


def production(*rows: dict) -> dict:
    return {"production_reports": rows}


def register(*rows: dict) -> dict:
    return {"generator_snapshots": rows}


@case
def sensor_catalog():
    tables = production(output(1, 2024, [0, None, -1, "-0"], nuclear_unit_id="2"))
    return tables, [
        (
            1,
            f"{SOLAR_GENERATION_SERIES} Unit 2",
            *SOLAR,
            "Solar",
            "Generation",
            "2",
            month(2024, 1),
            month(2024, 4),
            3,
            2,
        ),
    ]


@case
def monthly_readings():
    row = output(
        1, 2024, [".", " 1e1 ", "W"], codes=(None, "ZZ", "SUN"), nuclear_unit_id="."
    )
    tables = production(
        row, row, output(1, 2024, [1], codes=("   ", "PV", "SUN")), output(1, 1899, [1])
    )
    return tables, [
        (
            row["record_id"],
            "generation",
            month(2024, 2),
            1,
            None,
            "ZZ",
            "SUN",
            "",
            row["file"],
            10.0,
        )
    ]


@case
def plant_monthly_totals():
    tables = production(
        output(1, 2024, [10]),
        output(1, 2024, [40]),
        output(1, 2024, [-5], codes=NUCLEAR, tot_mmbtu_jan="0"),
    )
    return tables, [(1, month(2024, 1), 20.0, None, None, 0.0, 3)]


@case
def series_gaps():
    tables = production(
        output(1, 2023, [None] * 9 + [0, -1]), output(1, 2024, [None, 5])
    )
    return tables, [(1, SOLAR_GENERATION_SERIES, month(2023, 12), month(2024, 1), 2)]


@case
def fill_series_gaps():
    values = [0.0, 1.0, 2.0, 3.0, 4.0, None, None, None, None, 9.0]
    origins = [
        "observed",
        *["interpolated"] * 3,
        "observed",
        *["missing"] * 4,
        "observed",
    ]
    tables = production(output(1, 2024, [0, *[None] * 3, 4, *[None] * 4, 9]))
    return tables, [
        (1, month(2024, n + 1), SOLAR_GENERATION_SERIES, values[n], origins[n])
        for n in range(10)
    ]


@case
def idle_spells():
    tables = production(
        output(1, 2023, [0, 0, 1, 0, 0, None, 0, 1, 1, 1, 0, -1]),
        output(1, 2024, [0, 1, 0, 0, 0]),
        output(2, 2024, [-9, -9, -9]),
        output(2, 2024, [None, 1], codes=NUCLEAR),
    )
    return tables, [
        (1, month(2023, 11), month(2024, 1), 3, True),
        (1, month(2024, 3), month(2024, 5), 3, False),
    ]


@case
def generation_trends():
    tables = production(
        output(1, 2023, [2, 1, 0] + [1] * 9), output(1, 2024, [3, None, 5])
    )
    return tables, [
        *(
            (1, month(2023, n), {1: 2.0, 3: 0.0}.get(n, 1.0), None, None, n, None)
            for n in range(1, 12)
        ),
        (1, month(2023, 12), 1.0, None, None, 12, 12.0),
        (1, month(2024, 1), 3.0, 2.0, 1.5, 12, 13.0),
        (1, month(2024, 3), 5.0, 0.0, None, 11, None),
    ]


@case
def seasonal_profiles():
    tables = production(
        output(1, 2020, [1] + [0] * 11),
        output(1, 2021, [500, 500] + [0] * 10),
        output(1, 2022, [1] * 11),
        output(1, 2023, [-1] + [1] * 11),
        output(1, 2024, [0] * 12),
    )
    return tables, [(1, n, {1: 0.75, 2: 0.25}.get(n, 0.0), 2) for n in range(1, 13)]


@case
def generation_outliers():
    values_by_year = zip(
        [9, 10, 10, 11, 15.2],
        [9, 10, 10, 11, 15.1],
        [9, 10, None, 11, 99],
        [10, 10, 10, 10, 99],
    )
    tables = production(
        *(output(1, year, values) for year, values in enumerate(values_by_year, 2020))
    )
    return tables, [
        (1, month(2024, 1), SOLAR_GENERATION_SERIES, 15.2, 10.0, 1.0, 3.5074)
    ]


@case
def output_degradation():
    tables = production(
        output(1, 2023, [100] * 12),
        output(1, 2024, [90] * 6 + [100] * 6),
        output(2, 2023, [100] * 12),
        output(2, 2024, [0] + [90] * 11),
    )
    return tables, [
        (1, SOLAR_GENERATION_SERIES, 12, 0.95, month(2023, 1), month(2024, 12))
    ]


@case
def plant_heat_rates():
    tables = production(
        output(1, 2024, [1, 3, 0, 5], **make_month_cells("elec_mmbtu", [20, 20, 9])),
        output(2, 2024, [1], elec_mmbtu_jan="20"),
    )
    return tables, [
        (1, 2024, *SOLAR, 2, 4.0, 40.0, 10.0, 15.0),
        (2, 2024, *SOLAR, 1, 1.0, 20.0, 20.0, 15.0),
    ]


@case
def fuel_use_curves():
    fuel_cells = make_month_cells("elec_mmbtu", [15, 25] * 6)
    tables = production(
        output(1, 2024, [1, 2] * 6, **fuel_cells),
        output(2, 2024, ([1, 2] * 6)[:11], **fuel_cells),
        output(3, 2024, [1, 1.5] * 6, **fuel_cells),
    )
    return tables, [(1, *SOLAR, 12, 10.0, 5.0, 1.0)]


@case
def station_own_use():
    tables = production(
        output(1, 2024, [4, 11, 7, 7], **make_month_cells("grossgen", [10, 10, 0]))
    )
    return tables, [(1, 2024, *SOLAR, 2, 20.0, 15.0, 1, 0.25)]


@case
def state_fuel_mix():
    tables = production(
        output(1, 2024, [10, 2]),
        output(1, 2024, [-2], codes=NUCLEAR),
        output(2, 2024, [0]),
    )
    return tables | register(make_snapshot_row(1, "G", plant_state="ALD")), [
        ("Aldmyre", 2024, "Solar", 12.0, 1, 1.2),
        ("Aldmyre", 2024, "Nuclear", -2.0, 1, -0.2),
        (None, 2024, "Solar", 0.0, 1, None),
    ]


@case
def top_plants_by_fuel():
    tables = production(
        *(output(n, 2024, [f"5.000{n % 5}"]) for n in range(1, 11)),
        output(11, 2024, [5, 0.001]),
    )
    tied_rows = [(2024, "Solar", n + 1, n, 5 + n % 5 / 10_000, 1) for n in range(1, 10)]
    return tables, [(2024, "Solar", 1, 11, 5.001, 2), *tied_rows]


@case
def fuel_switches():
    tables = production(
        make_production_row(1, "2020", tot_mmbtu_jan="8"),
        make_production_row(1, "2021", codes=NUCLEAR, tot_mmbtu_jan="0"),
        make_production_row(1, "2023", tot_mmbtu_jan="5.0002"),
        make_production_row(1, "2023", codes=NUCLEAR, tot_mmbtu_jan="4.9998"),
    )
    return tables, [(1, 2023, "Nuclear", 0.49998, 2020, "Solar", 1.0)]


@case
def allocate_annual_totals():
    solar_row = make_production_row(1, net_generation_mwh="100")
    nuclear_row = make_production_row(1, codes=NUCLEAR, net_generation_mwh="24")
    donor_rows = (
        output(2, 2024, [3, 1] + [0] * 10),
        output(3, 2024, [9] * 11),
        output(4, 2024, [0] * 12, codes=NUCLEAR),
    )
    return production(solar_row, nuclear_row, *donor_rows), [
        *(
            (
                solar_row["record_id"],
                month(2024, n),
                1,
                {1: 75.0, 2: 25.0}.get(n, 0.0),
                "donors",
            )
            for n in range(1, 13)
        ),
        *(
            (nuclear_row["record_id"], month(2024, n), 1, 2.0, "even")
            for n in range(1, 13)
        ),
    ]


@case
def allocate_generation_to_generators():
    solar_fields = {
        "energy_source_code": "SUN",
        **make_date_parts("operating", 2024, 2),
    }
    generators = register(
        make_snapshot_row(1, "A", **solar_fields),
        make_snapshot_row(1, "C", suffix="_planned", **solar_fields),
        make_snapshot_row(
            1,
            "B",
            suffix="_retired",
            nameplate_capacity_mw=3.0,
            **solar_fields,
            **make_date_parts("planned_retirement", 2024, 2),
        ),
    )
    return generators | production(output(1, 2024, [8, -8, 8])), [
        (1, month(2024, 1), "Solar", None, 8.0),
        (1, month(2024, 2), "Solar", "A", -2.0),
        (1, month(2024, 2), "Solar", "B", -6.0),
        (1, month(2024, 3), "Solar", "A", 8.0),
    ]


@case
def plant_capacity_factors():
    generators = register(
        make_snapshot_row(1, "A", "february 2024"),
        make_snapshot_row(1, "A", "april 2024", "_retired"),
    )
    return generators | production(output(1, 2024, [1, 348, 1488, 5])), [
        (1, month(2024, 2), 348.0, month(2024, 2), 1.0, 0.5),
        (1, month(2024, 3), 1488.0, month(2024, 2), 1.0, 2.0),
        (1, month(2024, 4), 5.0, month(2024, 4), 0.0, None),
    ]


@case
def generation_outside_service():
    retired_fields = {
        "suffix": "_retired",
        **make_date_parts("operating", 2024, 2),
        **make_date_parts("planned_retirement", 2024, 3),
    }
    generators = register(
        make_snapshot_row(1, "A", **retired_fields),
        make_snapshot_row(2, "A", **retired_fields),
        make_snapshot_row(2, "B"),
    )
    return generators | production(
        output(1, 2024, [1, 1, 1, 1, 0]), output(2, 2024, [1] * 4)
    ), [
        (1, month(2024, 1), 1.0, "before_start", month(2024, 2)),
        (1, month(2024, 4), 1.0, "after_retirement", month(2024, 3)),
    ]


@case
def capacity_rollup():
    tables = register(
        make_snapshot_row(1, "A", energy_source_code="SUN"),
        make_snapshot_row(1, "B", nameplate_capacity_mw=None),
    )
    return tables, [
        (3, "operating", None, "Renewable", 1, 1, 1.0),
        (3, "operating", None, None, 1, 1, 0.0),
        (2, "operating", None, None, 2, 1, 1.0),
        (1, "operating", None, None, 2, 1, 1.0),
        (0, None, None, None, 2, 1, 1.0),
    ]


@case
def capacity_additions_retirements():
    tables = register(
        make_snapshot_row(
            1,
            "A",
            **make_date_parts("operating", 2000, 1),
            **make_date_parts("planned_retirement", 2030, 1),
        ),
        make_snapshot_row(
            1,
            "B",
            suffix="_planned",
            nameplate_capacity_mw=5.0,
            **make_date_parts("planned_operation", 2030, 6),
        ),
        make_snapshot_row(
            1, "C", suffix="_cancel", **make_date_parts("planned_operation", 2030, 6)
        ),
        make_snapshot_row(1, "D"),
    )
    return tables, [
        (None, 2000, 1, 0, 1.0, 0.0, 1.0, 0.0),
        (None, 2030, 1, 1, 5.0, 1.0, 6.0, 1.0),
    ]


@case
def generator_status_history():
    monthly_statuses = [
        ("january", None),
        ("march", None),
        ("april", None),
        ("april", "OP"),
        ("may", None),
    ]
    return register(
        *(
            make_snapshot_row(1, "A", f"{month_name} 2025", status=status)
            for month_name, status in monthly_statuses
        )
    ), [
        (1, "A", 1, "operating", None, month(2025, 1), month(2025, 4), 2),
        (1, "A", 2, "operating", "OP", month(2025, 4), month(2025, 5), 1),
        (1, "A", 3, "operating", None, month(2025, 5), None, 1),
    ]


@case
def generator_change_feed():
    tables = register(
        make_snapshot_row(1, "A", "may 2023"),
        make_snapshot_row(1, "A", "june 2023"),
        make_snapshot_row(
            1, "A", "may 2025", plant_name="PLANT", nameplate_capacity_mw=None
        ),
    )
    return tables, [
        (1, "A", month(2025, 5), month(2023, 6), False, True, False, True, 1.0, None)
    ]


@case
def plant_operator_history():
    operator_records = [
        (2018, "9", "Nine"),
        (2018, "10", "Ten"),
        (2020, "10", None),
        (2021, ".", "None"),
        (2022, "9", None),
    ]
    tables = production(
        *(
            make_production_row(
                1, str(year), operator_id=operator_id, operator_name=name
            )
            for year, operator_id, name in operator_records
        )
    )
    return tables, [
        (1, 2018, 2020, "10", "Ten", 2, False),
        (1, 2022, 2022, "9", None, 1, True),
    ]


@case
def owner_concentration():
    owner_capacities = [(7, 4.9998), (8, 5.0002), (9, 0.0), (None, 50.0)]
    tables = register(
        *(
            make_snapshot_row(
                n,
                "A",
                entity_id=owner_id,
                nameplate_capacity_mw=capacity_mw,
                balancing_authority_code="X",
            )
            for n, (owner_id, capacity_mw) in enumerate(owner_capacities)
        )
    )
    return tables, [("X", 10.0, 2, 5000.000008, 7, 0.49998)]


@case
def owner_networks():
    ownership_edges = [
        (1, 30),
        (1, 20),
        (2, 20),
        (2, 10),
        (3, 40),
        (None, 40),
        (None, 10),
    ]
    tables = register(
        *(
            make_snapshot_row(plant_id, "A", entity_id=owner_id)
            for plant_id, owner_id in ownership_edges
        )
    )
    return tables, [
        (10, 10, 3, 2, 1),
        (20, 10, 3, 2, 2),
        (30, 10, 3, 2, 1),
        (40, 40, 1, 1, 1),
    ]


@case
def ownership_transfers():
    monthly_owners = [("march", 7), ("april", None), ("may", 8), ("june", 8)]
    tables = register(
        *(
            make_snapshot_row(1, generator_id, f"{month_name} 2025", entity_id=owner_id)
            for month_name, owner_id in monthly_owners
            for generator_id in "AB"
        )
    )
    return tables, [(month(2025, 5), 7, 8, 2, 1, 2.0)]


@case
def planned_start_slippage():
    planned_starts = [("january", 9), ("february", 88), ("march", 9), ("april", 7)]
    tables = register(
        *(
            make_snapshot_row(
                1,
                "A",
                f"{month_name} 2024",
                "_planned",
                **make_date_parts("planned_operation", 2024, n),
            )
            for month_name, n in planned_starts
        ),
        make_snapshot_row(
            1, "A", "march 2025", **make_date_parts("operating", 2025, 1)
        ),
        make_snapshot_row(1, "A", "april 2025"),
    )
    return tables, [(1, "A", month(2024, 9), month(2024, 7), 1, -2, month(2025, 1), 4)]


@case
def project_cohort_outcomes():
    tables = register(
        make_snapshot_row(1, "A", "may 2023", "_planned"),
        make_snapshot_row(1, "A", technology="Later", nameplate_capacity_mw=9.0),
        make_snapshot_row(1, "B", "june 2023", "_planned", nameplate_capacity_mw=None),
        make_snapshot_row(1, "C"),
    )
    return tables, [
        (None, 2023, "operating", 1, 1.0, 0.5),
        (None, 2023, "planned", 1, 0.0, 0.5),
    ]


@case
def inventory_key_conflicts():
    tables = register(
        make_snapshot_row(1, "A", entity_id=1, status="OP"),
        make_snapshot_row(1, "A", entity_id=2, status="OP"),
        make_snapshot_row(1, "A", suffix="_planned", nameplate_capacity_mw=None),
        make_snapshot_row(1, "B"),
        make_snapshot_row(1, "B"),
    )
    return tables, [(1, "A", 3, 2, 2, 1, 0, 2.0, 1.0)]


@case
def vanished_generators():
    tables = register(
        make_snapshot_row(1, "A", "december 2024"),
        make_snapshot_row(1, "B", "january 2025"),
        make_snapshot_row(1, "C", "march 2025"),
    )
    return tables, [
        (1, "A", month(2024, 12), 3, "operating", 1.0, "dropped"),
        (1, "B", month(2025, 1), 2, "operating", 1.0, "stale"),
    ]


@case
def generator_rule_violations():
    valid_row = make_snapshot_row(
        1,
        "A",
        latitude=-90.0,
        longitude=180.0,
        plant_state="Aldmyre",
        operating_year=" ",
        operating_month=" ",
    )
    invalid_row = make_snapshot_row(
        1,
        None,
        "draft 2025",
        plant_state="ald",
        energy_source_code="sun",
        nameplate_capacity_mw=0.0,
        latitude=1.0,
        planned_operation_year="2020",
        **make_date_parts("operating", 2020, 2),
        **make_date_parts("planned_retirement", 2020, 1),
    )
    rules = (
        "missing_key",
        "undated_file",
        "unknown_state",
        "unknown_source",
        "bad_capacity",
        "bad_position",
        "bad_month",
        "retired_before_start",
    )
    return register(valid_row, invalid_row, invalid_row), [
        (invalid_row["record_id"], rule, invalid_row["file"]) for rule in rules
    ]


@case
def register_completeness():
    sheets = [
        ("north", "june", 4),
        ("north", "july", 2),
        ("north", "august", 5),
        ("north", "september", 2),
    ]
    sheets.append(("south", "july", 1))
    tables = register(
        *(
            make_snapshot_row(
                n, "A", file=f"/{district}/{month_name}_generator2025.xlsx_op"
            )
            for district, month_name, row_count in sheets
            for n in range(row_count)
        )
    )
    expected = [
        ("north", 6, 4, None, "ok"),
        ("north", 7, 2, 4, "ok"),
        ("north", 8, 5, 2, "ok"),
        ("north", 9, 2, 5, "short"),
        ("south", 7, 1, None, "ok"),
        ("south", 8, 0, 1, "missing"),
        ("south", 9, 0, 1, "missing"),
    ]
    return tables, [
        (district, "operating", month(2025, n), *rest)
        for district, n, *rest in expected
    ]


@case
def remote_register_completeness():
    tables, expected = register_completeness()
    return {"remote_snapshots": tables["generator_snapshots"]}, expected


@case
def unmatched_codes():
    tables = production(
        make_production_row(1, codes=(" sun", "ST", None)),
        make_production_row(None, codes=(" sun", "PV", "SUN")),
    )
    return tables | {"mover_codes": [*LOOKUPS["mover_codes"], (3, "ST", None)]}, [
        ("fuel", " sun", "unknown", 2, 1, "SUN"),
        ("mover", "ST", "no_description", 1, 1, None),
        ("mer", None, "null_code", 1, 1, None),
    ]


@case
def measure_cell_profile():
    row = output(1, 2024, [".", "-0", " -1e1 ", "3", "1,234", " "])
    empty_metrics = ("quantity", "tot_mmbtu", "elec_mmbtu", "grossgen")
    return production(row, row), [
        (row["file"], "netgen", 6, 1, 3, 2, 1, 1, -10.0, 3.0),
        *(
            (row["file"], metric, 12, 0, 0, 0, 0, 0, None, None)
            for metric in empty_metrics
        ),
    ]


@case
def annual_total_mismatches():
    mismatched_row = output(1, 2024, [0.1, 2.2], net_generation_mwh="8.301")
    rows_at_tolerance = (
        output(1, 2024, values, net_generation_mwh="8.3")
        for values in ([0.1, 2.2], [2.3])
    )
    tables = production(*rows_at_tolerance, mismatched_row)
    return tables, [
        (
            mismatched_row["record_id"],
            "netgen",
            1,
            mismatched_row["file"],
            2,
            2.3,
            8.301,
        )
    ]


@case
def plant_export_outcomes():
    tables = production(
        output(1, 2025, [1], file="M_2_2025"),
        output(1, 2025, [2], file="M_2_2025"),
        output(2, 2024, ["W"]),
        output(3, 2025, [1], file="M_1_2025"),
        output(4, 2024, ["."]),
    )
    return tables, [
        (1, 2, 2, 2, 1, "data"),
        (2, 1, 1, 0, 0, "header_only"),
        (3, 1, 0, 0, 0, "superseded"),
        (4, 1, 1, 0, 0, "no_values"),
    ]


@case
def series_collisions():
    tables = production(
        output(1, 2024, [10, 1, 7]),
        output(1, 2024, ["10.0", 2]),
        output(1, 2024, [40, None, 7], file="b"),
    )
    return tables, [
        (
            1,
            month(2024, 1),
            SOLAR_GENERATION_SERIES,
            25.0,
            3,
            60.0,
            2,
            2,
            10.0,
            40.0,
            "between_files",
        ),
        (
            1,
            month(2024, 2),
            SOLAR_GENERATION_SERIES,
            1.5,
            2,
            3.0,
            2,
            1,
            1.0,
            2.0,
            "within_file",
        ),
    ]


@case
def release_revisions():
    releases = {8: [1, 1, 1], 9: [None, 1.0000005], 10: [2, 1, None, 5]}
    tables = production(
        *(output(1, 2025, values, file=f"M_{n}_2025") for n, values in releases.items())
    )
    return tables, [(1, month(2025, 1), SOLAR_GENERATION_SERIES, 10, 2.0, 8, 1.0)]


@case
def plant_coverage():
    generators = register(
        make_snapshot_row(1, "A"),
        make_snapshot_row(1, "B", suffix="_planned"),
        make_snapshot_row(2, "A"),
    )
    return generators | production(
        output(1, 2024, [1, 1], tot_mmbtu_jan="1"), output(3, 2024, [0])
    ), [
        (1, "both", 2, 1, 2, month(2025, 10), month(2024, 2)),
        (2, "inventory_only", 1, 1, 0, month(2025, 10), None),
        (3, "series_only", 0, 0, 1, None, month(2024, 1)),
    ]


@case
def plant_identity_conflicts():
    generators = register(
        make_snapshot_row(1, "A", plant_name="Red-Hill", plant_state="ALD", entity_id=7)
    )
    reports = production(
        make_production_row(
            1, "2024", plant_name="RED HILL", state="Aldmyre", operator_id="8"
        ),
        make_production_row(1, "2023", plant_name="Old"),
    )
    return generators | reports, [(1, "owner", "7", "8")]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, check_ahead):
    cases_dir = tmp_path_factory.mktemp("cases")
    cases = {name: build_case() for name, build_case in CASES.items()}

    def check_report(name: str) -> None:
        tables, expected = cases[name]
        assert_same_rows(
            QUERIES[name](spark, write_tables(cases_dir / name, **tables)),
            expected,
            tolerance=1e-9,
        )

    return check_ahead(check_report)


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_rows(results, name):
    results[name].result()
