"""Tests for reading binary .xls workbooks. All files are synthetic, and some are deliberately corrupted."""

import struct
from collections import defaultdict
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_workbook, write_tables
from tests.compare import assert_same_rows
from tests.legacy_files import (
    make_cell_record,
    make_legacy_workbook,
    part,
    make_raw_legacy_workbook,
    make_record,
)
from wattledger.layouts import MISSING_MARKERS
from wattledger.plans.ingest.files import scan_legacy_workbooks, scan_workbooks
from wattledger.sources import xls
from wattledger.sources.workbooks import (
    read_workbooks,
    get_readable_rows,
    get_unreadable_files,
)

CONTINUE_RECORD = 0x3C


def read(content: bytes) -> list[tuple]:
    """Assemble sheet rows from the records of an .xls file without using Spark."""
    shared_strings, rows = {}, defaultdict(dict)
    for *row_key, column, shared_index, text in xls.read_records(content):
        if column is None:
            shared_strings[shared_index] = text
        elif (
            text := shared_strings.get(shared_index, text)
        ) and text not in MISSING_MARKERS:
            rows[tuple(row_key)][column] = text
    return [
        (*row_key, [texts.get(column) for column in range(max(texts) + 1)])
        for row_key, texts in sorted(rows.items())
    ]


def make_cell_from_hex(record_type: int, hex_payload: str) -> bytes:
    return make_cell_record(record_type, 2, 1, bytes.fromhex(hex_payload))


CELL_CASES = [
    (make_cell_from_hex(0x203, "00 00 00 00 00 00 28 40"), ["12"]),
    (make_cell_from_hex(0x203, "00 00 00 00 00 00 F8 BF"), ["-1.5"]),
    (make_cell_from_hex(0x27E, "00 00 F0 3F"), ["1"]),
    (make_cell_from_hex(0x27E, "01 00 F0 3F"), ["0.01"]),
    (make_cell_from_hex(0x27E, "46 56 4B 00"), ["1234321"]),
    (make_cell_from_hex(0x27E, "47 56 4B 00"), ["12343.21"]),
    (make_cell_from_hex(0xBD, "FE FF FF FF  00 00 1E 00 00 00  02 00"), ["-1", "7"]),
    (make_cell_from_hex(0x204, "03 00 00 30 31 E9"), ["01é"]),
    (make_cell_from_hex(0x204, "03 00 00 4E 2F 41"), []),
    (make_cell_from_hex(0x205, "01 00"), ["True"]),
    (make_cell_from_hex(0x205, "07 01"), []),
    (make_cell_from_hex(0x06, "00 00 00 00 00 00 28 40"), ["12"]),
    (make_cell_from_hex(0x06, "01 00 00 00 00 00 FF FF"), ["False"]),
    (make_cell_from_hex(0x06, "02 00 07 00 00 00 FF FF"), []),
    (
        make_cell_from_hex(0x06, "00 00 00 00 00 00 FF FF")
        + make_record(0x4BC, bytes(10))
        + make_record(0x207, b"\2\0\0 a"),
        [" a"],
    ),
    (
        part(0x20, make_cell_record(0x205, 0, 0, b"\1\0"))
        + make_cell_from_hex(0x205, "00 00"),
        ["False"],
    ),
]


@pytest.mark.parametrize("records, texts", CELL_CASES)
def test_cell_records_decode_to_text(records, texts):
    expected = [(1, "Données", 2, [None, *texts])] if texts else []
    assert (
        read(make_raw_legacy_workbook({"Empty": b"", "Données": records})) == expected
    )


def test_shared_strings_support_encoding_changes_and_formatting_across_continue_records():
    rich_text_header = struct.pack("<HBHI", 4, 8 | 4, 1, 3)
    shared_string_records = (
        make_record(0xFC, bytes(8) + rich_text_header + b"ab")
        + make_record(CONTINUE_RECORD, b"\1" + "ΩΩ".encode("utf-16-le") + bytes(2))
        + make_record(CONTINUE_RECORD, bytes(5) + b"\2\0\0")
        + make_record(CONTINUE_RECORD, b"\0cd")
        + make_record(CONTINUE_RECORD, b"\1\0\0e")
    )
    cells = b"".join(
        make_cell_record(0xFD, 0, index, struct.pack("<I", index)) for index in range(3)
    )
    assert read(make_raw_legacy_workbook({"S": cells}, shared_string_records)) == [
        (0, "S", 0, ["abΩΩ", "cd", "e"])
    ]


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(st.text(min_size=1), st.sampled_from([1, 300])), min_size=1))
def test_arbitrary_strings_round_trip(text_repeats):
    texts = [f"[{text * count}]" for text, count in text_repeats]
    assert read(make_legacy_workbook({"S": {7: texts}})) == [(0, "S", 7, texts)]


def test_reads_file_with_more_fat_sectors_than_header_can_list():
    rows = {index: [f"{index} " + "x" * 30_000, index + 0.25] for index in range(600)}
    assert read(make_legacy_workbook({"S": rows})) == [
        (0, "S", index, [text, str(n)]) for index, (text, n) in rows.items()
    ]


def test_decoder_preserves_shared_string_references_and_missing_markers():
    assert list(xls.read_records(make_legacy_workbook({"S": {3: ["N/A", 2.0]}}))) == [
        (None, None, None, None, 0, "N/A"),
        (0, "S", 3, 0, 0, None),
        (0, "S", 3, 1, None, "2"),
    ]


def test_read_workbooks_assembles_rows_independently_per_file(spark):
    cases = [
        *CELL_CASES,
        (
            make_cell_from_hex(0x205, "01 00")
            + make_cell_from_hex(0x205, "00 00")
            + make_cell_from_hex(0x204, "02 00 00 4E 41"),
            ["False"],
        ),
    ]
    files = [
        (str(index), make_raw_legacy_workbook({"S": records}))
        for index, (records, _) in enumerate(cases)
    ]
    files += [
        ("same", make_legacy_workbook({"S": {0: [text, "N/A", "", text, "null"]}}))
        for text in "aab"
    ]
    files += [
        (
            "dangling",
            make_raw_legacy_workbook(
                {
                    "S": make_cell_from_hex(0x205, "01 00")
                    + make_cell_from_hex(0xFD, "00 00 00 00")
                }
            ),
        )
    ]
    scan = read_workbooks(
        spark.createDataFrame(files, "path string, content binary"), legacy=True
    )
    assert_same_rows(
        get_readable_rows(scan).selectExpr(
            "path", "row_index", "array_join(cells, ',', '-')"
        ),
        [
            *(
                (str(index), 2, ",".join(["-", *texts]))
                for index, (_, texts) in enumerate(cases)
                if texts
            ),
            *(("same", 0, f"{text},-,-,{text}") for text in "aab"),
        ],
    )
    assert_same_rows(get_unreadable_files(scan).select("path"), [("dangling",)])


def test_legacy_scan_reads_valid_files_and_reports_unreadable_files(spark, tmp_path):
    valid_workbook = make_legacy_workbook({"S": {1: ["a" * 5000, None, 12.0]}})
    files = {
        "good.xls": valid_workbook,
        "misnamed.xlsx": valid_workbook,
        "modern.xls": make_workbook({"S": [["b"]]}),
        "cut.xls": valid_workbook[:2000],
        "looping.xls": valid_workbook[:-512] + bytes(512),
        "encrypted.xls": make_raw_legacy_workbook(
            {"S": b""}, make_record(0x2F, bytes(6))
        ),
    }
    file_rows = [
        (path, datetime(2005, 1, 1), content) for path, content in files.items()
    ]
    input_dir = write_tables(
        tmp_path / "data",
        legacy_workbook_files=file_rows[:1],
        workbook_files=file_rows[1:],
    )
    assert_same_rows(
        scan_legacy_workbooks(spark, input_dir, f"{tmp_path}/out"),
        [
            (path, 0, "S", 1, *cell)
            for path in ("good.xls", "misnamed.xlsx")
            for cell in [(0, "a" * 5000), (2, "12")]
        ],
    )
    errors = spark.read.parquet(f"{tmp_path}/out/errors")
    assert_same_rows(
        errors.select("path"), [("cut.xls",), ("looping.xls",), ("encrypted.xls",)]
    )
    assert_same_rows(scan_workbooks(spark, input_dir).select("path"), [("modern.xls",)])
