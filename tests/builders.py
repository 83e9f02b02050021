"""Builders for small test inputs. All plants, owners and files are synthetic."""

import io
import itertools
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattledger.operators.lookups import build_code_lookup
from wattledger.sources.tables import SCHEMAS

LOOKUPS = {
    "energy_codes": [
        (1, "SUN", "Solar", "Renewable"),
        (2, "NUC", "Nuclear", "Fission"),
        (3, "GAS", 'Gas, "piped"', None),
    ],
    "mover_codes": [(1, "PV", "Photovoltaic"), (2, "ST", "Steam Turbine")],
    "mer_codes": [(1, "SUN", "Solar"), (2, "NUC", "Nuclear")],
    "state_names": [("ALD", "Aldmyre"), ("DUN", None)],
}
SOLAR_GENERATION_SERIES = "Solar - Photovoltaic - Solar - Generation"
SOLAR_FUEL_SERIES = "Solar - Photovoltaic - Solar - Total Fuel Consumed"

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

_record_ids = itertools.count(1)


def make_snapshot_row(
    plant_id: int | None,
    generator_id: str | None,
    report_month: str = "october 2025",
    suffix: str = "_op",
    **overrides,
) -> dict:
    """Build a generator snapshot row with an auto-incrementing record ID."""
    return {
        "record_id": next(_record_ids),
        "plant_id": plant_id,
        "generator_id": generator_id,
        "plant_name": "Plant",
        "nameplate_capacity_mw": 1.0,
        "file": f"/reports/{report_month.replace(' ', '_generator')}.xlsx{suffix}",
        "loaded_at": datetime(2025, 11, 20),
        **overrides,
    }


def make_production_row(
    plant_id: int | None,
    year: str | None = "2024",
    file: str = "a_2024.xlsx",
    codes: Sequence = ("SUN", "PV", "SUN"),
    **overrides,
) -> dict:
    """Build a wide production row with an auto-incrementing record ID. ``codes`` is (fuel, prime mover, fuel class)."""
    fuel, mover, mer = codes
    return {
        "record_id": next(_record_ids),
        "plant_id": plant_id,
        "year": year,
        "file": file,
        "reported_fuel_type_code": fuel,
        "reported_prime_mover": mover,
        "mer_fuel_type_code": mer,
        "loaded_at": datetime(2025, 11, 20),
        **overrides,
    }


def make_sheet_rows(
    path: str, sheet_index: int, sheet_name: str, *rows: Sequence | str
) -> list[tuple]:
    """Build the raw rows of one worksheet. A row passed as a string represents a read error."""
    return [
        (
            path,
            sheet_index,
            sheet_name,
            row_index,
            *((None, row) if isinstance(row, str) else (list(row), None)),
        )
        for row_index, row in enumerate(rows)
    ]


def make_arrow_table(name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Columns missing from a mapping are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(
    spark: SparkSession, name: str, rows: Iterable[Mapping | tuple] | None = None
) -> DataFrame:
    """Create a DataFrame with the named table's schema. ``rows`` defaults to ``LOOKUPS[name]``."""
    rows = LOOKUPS[name] if rows is None else rows
    return spark.createDataFrame(
        make_arrow_table(name, rows), StructType.fromDDL(SCHEMAS[name])
    )


def make_code_book(spark: SparkSession) -> DataFrame:
    """Build the combined code lookup from the default lookup tables."""
    return build_code_lookup(
        *(table(spark, name) for name in ("energy_codes", "mover_codes", "mer_codes"))
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all tables as Parquet and return the directory path. Omitted tables use ``LOOKUPS`` or are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, LOOKUPS.get(name, []))),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def write_files(output_dir: Path, files: Mapping[str, bytes | str]) -> str:
    """Write raw files, keyed by relative path, and return the directory path."""
    for name, content in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(output_dir)


def make_workbook(sheets: Mapping[str, Sequence[Sequence]]) -> bytes:
    """Build an .xlsx file with string and numeric cells."""

    def render_cell(value: object) -> str:
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return make_raw_workbook(
        {
            name: "".join(
                f"<row>{''.join(map(render_cell, row))}</row>" for row in rows
            )
            for name, rows in sheets.items()
        }
    )


def make_raw_workbook(sheets: Mapping[str, str], shared_strings: str = "") -> bytes:
    """Build an .xlsx file from each sheet's row XML. Worksheet parts are numbered in reverse order."""

    def render_relationships(targets: Mapping[str, str]) -> str:
        entries = (
            f'<Relationship Id="{target}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for target, rel_type in targets.items()
        )
        return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(entries)}</Relationships>'

    parts = {
        name: f"worksheets/sheet{len(sheets) - index}.xml"
        for index, name in enumerate(sheets)
    }
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="{part}"/>' for name, part in parts.items()
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            "_rels/.rels", render_relationships({"xl/workbook.xml": "officeDocument"})
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            render_relationships(
                {
                    "/xl/strings.xml": "sharedStrings",
                    **dict.fromkeys(parts.values(), "worksheet"),
                }
            ),
        )
        archive.writestr(
            "xl/strings.xml", f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>'
        )
        for name, part in parts.items():
            archive.writestr(
                f"xl/{part}",
                f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{sheets[name]}</sheetData></worksheet>',
            )
    return buffer.getvalue()
