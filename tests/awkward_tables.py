"""Synthetic tables with frequent edge cases: ties, nulls, duplicates, and unusual number formats and names."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.builders import (
    make_production_row,
    make_sheet_rows,
    make_snapshot_row,
    write_tables,
)
from wattledger.layouts import (
    ANNUAL_TOTALS,
    COLUMN_FAMILIES,
    MONTH_NAMES,
    REGISTER_FIELDS,
    REGISTER_ROUTES,
    month_columns,
)

# Deliberately corrupted cells.
EDGE_CASE_CELLS = [
    None,
    ".",
    " ",
    "",
    "W",
    "1,234",
    "NaN",
    "Infinity",
    "12d",
    "0x10",
    "\t7",
    "7\n",
    "1e999",
    "--",
    "٣",
    "0",
    "-0",
    "0.0",
    "-3.5",
    " 12 ",
    "+8",
    "1.25E+2",
    "5.",
    ".5",
    "007",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    ".",
    'a "b", c',
    "line\nbreak",
    "cr\r\nlf",
    " padded ",
    "Côte\\",
    "#1",
    "😀",
]

# ("A - B", "C") and ("A", "B - C") concatenate to the same sensor name.
LOOKUPS = {
    "energy_codes": [
        (1, "F1", "old", "G1"),
        (5, "F1", "A - B", "G1"),
        (2, "F2", "A", None),
        (3, "F3", 'Oil, "heavy"\nblend', "G2"),
        (4, "F4", None, "G2"),
        (6, None, "not stated", "G3"),
        (7, "   ", "blank", "G3"),
        (8, "F5", "A", "G1"),
    ],
    "mover_codes": [
        (1, "M1", "C"),
        (2, "M2", "B - C"),
        (3, "M3", "gone"),
        (4, "M3", None),
        (5, None, "none"),
    ],
    "mer_codes": [(1, "R1", "é"), (2, "R2", "Z")],
    "state_names": [("ALD", "Aldmyre"), ("ald", "Aldmyre"), ("DUN", None)],
}
_VALID_CODES = [
    ("F1", "M1", "R1"),
    ("F2", "M2", "R1"),
    ("F5", "M2", "R1"),
    ("F3", "M1", "R2"),
    ("F2", "M1", "R2"),
]
_INVALID_CODES = [
    ("F4", "M1", "R1"),
    ("   ", "M1", "R1"),
    (None, "M3", None),
    (" f1", "m3 ", "R9"),
    ("F1", None, "R1"),
]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write edge-case data for the tables the SQL statements can read, and return the directory path."""
    rng = random.Random(seed)
    tables = {
        "generator_snapshots": _snapshots(rng),
        "production_reports": _generate_production_rows(rng),
        "generator_sheet_rows": _generate_register_sheets(rng),
        "production_sheet_rows": _generate_production_sheets(rng),
    }
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
    paths = [
        "extracts/a/b/x.xlsx",
        "extracts/a/b/~$x.xlsx",
        "extracts/~$a/b/~$x.xlsx",
        "extracts/a/b/~$y.xlsx",
        "extracts/a/b/~~$$x.xlsx",
        "extracts/a/x.xlsx",
        "extracts/a/b/c/x.xls.bak",
        "extracts/a/b/c/d/x.xlsx",
        "extracts/a/.b/x.xlsx",
        "extracts/a/b/.x.xlsx",
        "extracts/a/b/~$.x.xlsx",
        "extracts/a/b/x.XLSX",
        "extracts/a.xls/b/x",
        "extracts/x.xlsx",
        "/extracts/a/b/x.xlsx",
        "extracts2/a/b/x.xlsx",
    ]
    files = [(path, datetime(2025, 1, 1), b"same") for path in paths]
    files += [
        (f"extracts/{n}/b/x.xlsx", datetime(2025, 1, n), b"same" * (n % 2))
        for n in range(2, 6)
    ]
    return write_tables(data_dir, **tables, **LOOKUPS, workbook_files=files)


def _maybe_edge_case(
    rng: random.Random, default: object, edge_cases: list, edge_case_rate: float = 0.1
) -> object:
    return rng.choice(edge_cases) if rng.random() < edge_case_rate else default


def _generate_production_rows(rng: random.Random) -> list[dict]:
    releases = [
        "M_9_2025",
        "x_M_09_2025",
        "M_8_2025",
        "M_10_2025",
        "M_12_2024_M_10_2025",
        "m_11_2025",
        "extra",
    ]
    rows = []
    for plant_id in [None, -1, *range(1, 13)]:
        code_combinations = (
            rng.sample(_VALID_CODES, 2) if plant_id != 12 else [_INVALID_CODES[0]]
        )
        years = range(2018, 2026) if plant_id != 11 else [2025]
        for year in (
            year
            for year in years
            for _ in range(3 if year == 2025 else rng.choice([0, 1, 1, 1, 2]))
        ):
            for codes in code_combinations:
                edge_case_rate = rng.choice([0, 0, 0.1, 0.5])
                value_pool = rng.choice([range(1, 900)] * 5 + [[0, 0, 0, -1, 4], ["."]])
                cells = {
                    column: _maybe_edge_case(
                        rng,
                        str(rng.choice(value_pool)),
                        EDGE_CASE_CELLS,
                        edge_case_rate,
                    )
                    for family in COLUMN_FAMILIES
                    for column in month_columns(family)
                }
                for family, column in ANNUAL_TOTALS.items():
                    total = sum(
                        int(cells[month])
                        for month in month_columns(family)
                        if str(cells[month]).isdecimal()
                    )
                    cells[column] = _maybe_edge_case(
                        rng,
                        str(total + rng.choice([0, 6, -6, 6.5, 70])),
                        EDGE_CASE_CELLS,
                    )
                file = _maybe_edge_case(
                    rng,
                    f"final{year}",
                    [*releases, "preview"],
                    1 if year == 2025 else 0.2,
                )
                edge_case_years = [
                    None,
                    ".",
                    "FY21",
                    "1899",
                    "2101",
                    f"{year}.0",
                    f" {year}",
                    f"{year}.5",
                ]
                offset_seconds = rng.choice(
                    [0, 1] if "M_10" in file else [-1, -1, -1, 0]
                )
                rows.append(
                    make_production_row(
                        plant_id,
                        _maybe_edge_case(rng, str(year), edge_case_years),
                        file if plant_id != 11 else "M_8_2025",
                        _maybe_edge_case(rng, codes, _INVALID_CODES),
                        nuclear_unit_id=_maybe_edge_case(
                            rng, ".", [None, "", "1", " "], 0.2
                        ),
                        operator_id=_maybe_edge_case(
                            rng, "7", [None, ".", "07", "10", "9"], 0.4
                        ),
                        operator_name=rng.choice(EDGE_CASE_TEXTS),
                        loaded_at=datetime(2025, 12, 1)
                        + timedelta(seconds=offset_seconds),
                        **cells,
                    )
                )
    return rows


def _snapshots(rng: random.Random) -> list[dict]:
    def generate_year_month(prefix: str) -> dict:
        valid = (str(rng.randint(2017, 2026)), str(rng.randint(1, 12)))
        edge_cases = [
            (None, None),
            (" ", " "),
            ("2020", None),
            (" ", None),
            ("2020", "88"),
            ("2021.0", " 03"),
            ("1899", "1"),
        ]
        return dict(
            zip(
                (f"{prefix}_year", f"{prefix}_month"),
                _maybe_edge_case(rng, valid, edge_cases, 0.3),
            )
        )

    names = [
        "North Ridge Solar",
        "NORTH-RIDGE solar!",
        "North Ridge Solar 2",
        "Côte Bleue II",
        "Cote Bleue II",
        "ab",
        "AB",
        "--",
    ]
    edge_case_coords = [
        (None, None),
        (0.0, 0.0),
        (0.0, 0.001),
        (91.0, 0.0),
        (None, 5.0),
        (10.0, 179.999),
        (10.0, -180.0),
        (90.0, 3.0),
        (90.0, 80.0),
    ]
    suffixes = [route.suffix for route in REGISTER_ROUTES] + [
        "_op",
        "_op",
        "_retired",
        "",
        "_OP",
    ]
    rows = []
    for plant_id in [None, *range(-1, 30)]:
        name = rng.choice(names)
        last_month = rng.choice([20, 33, 33])
        coords = _maybe_edge_case(
            rng, (45 + rng.random() / 20, 7 + rng.random() / 20), edge_case_coords, 0.5
        )
        for generator_id in rng.sample(
            [None, "1", "01", "G", "g", ""], rng.choice([1, 1, 4])
        ):
            suffix = rng.choice(suffixes)
            capacity = rng.choice([1.5, 10.0, 10.0, 250.25])
            months = rng.choices(
                range(last_month - 12, last_month + 1), k=rng.randint(1, 12)
            )
            for month in sorted(months) * rng.choice([1, 1, 2]):
                suffix = _maybe_edge_case(rng, suffix, suffixes, 0.3)
                year = 2023 + month // 12
                month_name = MONTH_NAMES[month % 12]
                month_name = _maybe_edge_case(
                    rng,
                    month_name.lower(),
                    [month_name, month_name[:3].title(), "sept", "draft"],
                    0.2,
                )
                latitude, longitude = _maybe_edge_case(rng, coords, edge_case_coords)
                rows.append(
                    make_snapshot_row(
                        plant_id,
                        generator_id,
                        f"{month_name} {_maybe_edge_case(rng, year, [2101, 25], 0.02)}",
                        suffix,
                        plant_name=_maybe_edge_case(rng, name, EDGE_CASE_TEXTS),
                        entity_name=rng.choice(EDGE_CASE_TEXTS),
                        entity_id=_maybe_edge_case(
                            rng, plant_id, [None, (plant_id or 0) + 1]
                        ),
                        plant_state=_maybe_edge_case(
                            rng, "ALD", [None, "ald", "DUN", "Aldmyre", "XX"], 0.5
                        ),
                        balancing_authority_code=rng.choice([None, "B", "B", "b"]),
                        technology=rng.choice([None, "T"]),
                        status=_maybe_edge_case(rng, "OP", [None, "op"], 0.3),
                        energy_source_code=rng.choice(
                            ["F1", "F2", "F3", "F4", "F5", None, "f1"]
                        ),
                        nameplate_capacity_mw=_maybe_edge_case(
                            rng, capacity, [None, 0.0, -2.0, 1.2345e7]
                        ),
                        latitude=latitude,
                        longitude=longitude,
                        loaded_at=datetime(year, month % 12 + 1, 1)
                        + timedelta(
                            days=rng.choice([0, 31, 62, 63, 200]),
                            seconds=-rng.randint(0, 1),
                        ),
                        **generate_year_month("operating"),
                        **generate_year_month("planned_operation"),
                        **generate_year_month("planned_retirement"),
                    )
                )
    return rows


def _maybe_corrupt_sheet(rng: random.Random, header: list, rows: list[list]) -> list:
    preamble = [["Title"]] * rng.randint(0, 2)
    corrupt_sheets = [
        [*preamble, *rows],
        [header, *rows, "cut short"],
        [[*header[:2], None, *header[3:]], *rows],
        [["x"] * 99, header, *rows],
    ]
    return _maybe_edge_case(
        rng, [*preamble, header, *rows, header, ["A footnote"]], corrupt_sheets, 0.15
    )


def _generate_register_sheets(rng: random.Random) -> list[tuple]:
    rows = []
    for month_index, month in enumerate(MONTH_NAMES):
        sheet_names = rng.sample(
            [route.sheet_name for route in REGISTER_ROUTES] + ["planned", "Notes"], 6
        )
        for sheet_index, sheet_name in enumerate(sheet_names):
            columns = [field.header for field in REGISTER_FIELDS[1:]] + [
                "Retirement Month",
                "Retirement Year",
                "Status",
            ]
            columns = ["Entity ID", *rng.sample(columns, len(columns) - 1)]
            padding_formats = ["\n {}", "\xa0{}", "{}\n", "{} ", "\u3000\t{}"]
            header = [
                columns[0],
                *(
                    _maybe_edge_case(rng, "{}", padding_formats, 0.2).format(column)
                    for column in columns[1:]
                ),
            ]
            data_rows = [
                [
                    _maybe_edge_case(
                        rng,
                        str(rng.randint(1, 6)),
                        EDGE_CASE_CELLS + EDGE_CASE_TEXTS,
                        0.2,
                    )
                    for _ in columns[: rng.choice([9, 99, 99])]
                ]
                for _ in range(6)
            ]
            path = f"/r/{month.lower()}_generator{2024 + month_index % 2}.xlsx"
            rows += make_sheet_rows(
                path,
                sheet_index,
                sheet_name,
                *_maybe_corrupt_sheet(rng, header, data_rows),
            )
    return rows


def _generate_production_sheets(rng: random.Random) -> list[tuple]:
    headers = [
        "Plant Name",
        "Plant State",
        "State",
        "Reserved",
        "Reserved\n",
        "Reserved  ",
        "Combined Heat &\nPower Plant",
        "Nuclear Unit I.D.",
        "AER\nFuel Type Code",
        "Netgen\nJanuary",
        "Elec_MMBtuSeptember",
        "ELEC_MMBTUS_SEP",
        "Electric_MMBtuMay",
        "MMBtuPer_Unit_March",
        "Netgen and Tot_MMBtu",
        "Grossgen June",
        "Sector Number",
    ]
    workbooks = [(f"extracts/d{n}/y/M_{n % 3 + 8}_2025.xlsx", 2025) for n in range(8)]
    workbooks += [(f"extracts/a/b/{year}.xlsx", year) for year in range(2008, 2025)]
    rows = []
    for path, year in workbooks:
        for sheet_index, sheet_name in enumerate(
            rng.sample(["Stocks", "Notes", "GENERATION", "Page 1 Generation"], 2)
        ):
            leading_columns = rng.choice(
                [["Plant Id"], ["PLANT ID"], ["A notice", "plant id"]]
            )
            header = [*leading_columns, "Year", *rng.sample(headers, 12)]
            data_rows = [
                [
                    *(
                        _maybe_edge_case(rng, "5", EDGE_CASE_CELLS, 0.5)
                        for _ in leading_columns
                    ),
                    str(year - rng.randint(0, 1)),
                    *rng.choices(EDGE_CASE_TEXTS, k=12),
                ]
                for _ in range(5)
            ]
            false_header_rows = (
                [["Plant Id", "is in the next column"]]
                if len(leading_columns) == 2
                else []
            )
            rows += make_sheet_rows(
                path,
                sheet_index,
                sheet_name,
                *false_header_rows,
                *_maybe_corrupt_sheet(rng, header, data_rows),
            )
    return rows
