"""Tests for reading workbooks, HTML index pages and lookup files."""

import io
import zipfile
from datetime import datetime
from urllib.parse import urlsplit

import pytest

from tests import plain_readers
from tests.builders import make_raw_workbook, table, make_workbook, write_tables
from tests.compare import assert_same_rows
from tests.plain_readers import read_stored_rows
from wattledger.layouts import MISSING_MARKERS
from wattledger.plans.ingest import files
from wattledger.sources import xlsx
from wattledger.sources.workbooks import (
    read_workbooks,
    get_readable_rows,
    get_unreadable_files,
)

NOW = datetime(2025, 1, 1)

# Synthetic pages, several of them deliberately malformed.
EDGE_CASE_PAGES = [
    None,
    "",
    "<A HREF=/bare.xlsx>x</A><a\nhref = '/single.xlsx' title='a > b'>",
    '<a title="href=\'/no.xlsx\'" href="/after.xlsx">',
    '<a data-href="/no.xlsx"><abbr href="/no.xlsx"><link href="/no.xlsx"><a href><a href=""><a name=top>list.xlsx</a>',
    '<a href="xlsx"><a href="/help/xlsx-files"><a href="/UP.XLSX"><a href="/a.xlsx"/><a href="/a.xlsx">',
    '<!-- <a href="/no.xlsx"> --><SCRIPT type=x>"<a href=/no.xlsx>"</script ><a href=/yes.xlsx>',
    "<style><a href=/no.xlsx></style><a href=/yes.xlsx>",
    '<img alt="<a href=/no.xlsx>"><p title="<!--">1 < 2, it\'s <a href="/yes.xlsx">',
    '<a href="/a&#46;xls&#x78;?b=1&amp;c=2&amp;amp;"><a href="&sol;b&period;xlsx&nosuch;&#0;">',
    '<a href="/first.xlsx" href="/second.xlsx"><a href="/it\'s.xlsx"class=x><a href=/x.xlsx?a=b>',
    '<a href="/before.xlsx"><!-- never closed <a href="/no.xlsx">',
    "<p "
    + "a='b' " * 20_000
    + ">"
    + "words " * 100_000
    + '<a href="/last.xlsx"><a href="/cut.xlsx',
]

# Synthetic lookup files, several of them deliberately malformed.
EDGE_CASE_LOOKUPS = [
    (
        "mer",
        '\ufeffdescription,x,fuel_code,fuel_code\r\n\r\n"a,\r\n""b""",1,007,no\r\n'
        ' 5" pipe\\ ,2, A\nshort\nN/A,,007\n,,NA\n""\n',
    ),
    (
        "mover",
        '\nPrime Mover Code,Prime Mover Description\nA,never closed: "x\nB,"open',
    ),
    ("energy", "Energy Source Code,Energy Source Description\nA,no group column\n"),
    ("mer", "fuel_code, description\nA,padded header\n"),
    ("mer", "fuel_code,description"),
    ("mer", ""),
    (
        "states",
        '\n {"a": "1", "A": " NA ", "a": null,\r\n "\\u00e9\\"\\\\": "\\ud83d\\ude00\\n", "": ""} ',
    ),
    ("states", "{" + ", ".join(f'"key {n}": "value"' for n in range(20_000)) + "}"),
    *(
        ("states", body)
        for body in (
            "{}",
            "",
            "null",
            '["a"]',
            '{"a": 1}',
            '{"a": {}}',
            '{"a": "b",}',
            "{'a': 'b'}",
            '{"a": "b"} x',
            '{"a": "b',
        )
    ),
]


@pytest.fixture(scope="module", params=["ordinary", "odd"])
def folder(request, spark, data_dir, tmp_path_factory):
    if request.param == "ordinary":
        return data_dir
    return write_tables(
        tmp_path_factory.mktemp("odd-sources"),
        index_pages=[
            (page_id, "https://host.example:8443?page=/x", NOW, html)
            for page_id, html in enumerate(EDGE_CASE_PAGES)
        ],
        workbook_files=[("/a.xlsx", NOW, b"")],
        lookup_files=[
            (f"file{index}", kind, body)
            for index, (kind, body) in enumerate(EDGE_CASE_LOOKUPS)
        ],
    )


def test_workbook_links_match_html_parser(spark, folder):
    stored_paths = {file["path"] for file in read_stored_rows(folder, "workbook_files")}
    expected = [
        (
            page["page_id"],
            link_number,
            href,
            "{0.scheme}://{0.netloc}".format(urlsplit(page["url"])) + href,
            href in stored_paths,
        )
        for page in read_stored_rows(folder, "index_pages")
        for link_number, href in enumerate(
            plain_readers.extract_workbook_hrefs(page["html"]), 1
        )
    ]
    assert_same_rows(files.workbook_links(spark, folder), expected)


def test_query_parameters_are_not_decoded_as_html_entities(spark):
    # The HTML standard requires this for attributes; Python's built-in parser only complies in newer versions.
    href = "/a.xlsx?b=1&region=3&copy=4"
    pages_df = table(
        spark, "index_pages", [(1, "https://host.example/", NOW, f'<a href="{href}">')]
    )
    assert_same_rows(files.get_linked_paths(pages_df), [(href,)])


def test_code_tables_match_csv_module(spark, folder):
    code_files = [
        file
        for file in read_stored_rows(folder, "lookup_files")
        if file["kind"] != "states"
    ]
    assert_same_rows(
        files.read_code_tables(spark, folder),
        [
            row
            for file in code_files
            for row in plain_readers.parse_code_list_rows(**file)
        ],
    )


def test_state_mappings_match_json_module(spark, folder):
    mapping_files = [
        file
        for file in read_stored_rows(folder, "lookup_files")
        if file["kind"] == "states"
    ]
    expected = [
        row
        for file in mapping_files
        for row in plain_readers.parse_state_mapping_rows(file["path"], file["body"])
    ]
    assert_same_rows(files.read_state_mappings(spark, folder), expected)


def test_invalid_lookup_files_are_reported(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "data",
        lookup_files=[
            ("good.csv", "mer", "fuel_code,description\n"),
            ("bad.csv", "energy", "Energy Source Code\nA\n"),
            ("good.json", "states", "{}"),
            ("bad.json", "states", '{"a": 1}'),
        ],
    )
    files.read_code_tables(spark, input_dir, f"{tmp_path}/codes")
    files.read_state_mappings(spark, input_dir, f"{tmp_path}/states")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/codes/errors"),
        [("bad.csv", "missing_column", "Energy Source Description, Grouping")],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/states/errors").drop("detail"),
        [("bad.json", "not_a_flat_object")],
    )


def test_scanned_cells_match_reference_parser(spark, data_dir, tmp_path):
    cells_by_path = {
        file["path"]: plain_readers.parse_workbook_cells(file["content"])
        for file in read_stored_rows(data_dir, "workbook_files")
    }
    assert_same_rows(
        files.scan_workbooks(spark, data_dir, str(tmp_path)),
        [(path, *cell) for path in cells_by_path for cell in cells_by_path[path] or []],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/errors").select("path"),
        [(path,) for path in cells_by_path if cells_by_path[path] is None],
    )


@pytest.mark.parametrize(
    "xml, text",
    [
        ('<c t="s"><v>1</v></c>', "two runs "),
        ('<c t="s"><v>0</v></c>', None),
        ('<c t="inlineStr"><is><t> </t></is></c>', " "),
        ('<c t="inlineStr"><is><t>01</t></is></c>', "01"),
        ('<c t="str"><f>A1</f><v>12.0</v></c>', "12.0"),
        ("<c><f>A1</f><v>12.0</v></c>", "12"),
        ("<c><v>1E+3</v></c>", "1000"),
        ("<c><v>-0.0</v></c>", "0"),
        ("<c><v>9007199254740993</v></c>", "9007199254740993"),
        ('<c t="n"><v>1.50E-3</v></c>', "1.50E-3"),
        ('<c t="b"><v>1</v></c>', "True"),
        ('<c t="b"><v>0</v></c>', "False"),
        ('<c t="e"><v>#DIV/0!</v></c>', None),
        ("<c><f>A1</f></c>", None),
    ],
)
def test_parses_cell_xml_to_text(xml, text):
    shared_strings = "<si><t>N/A</t></si><si><r><t>two</t></r><r><rPr/><t> runs </t></r><rPh><t>guide</t></rPh></si>"
    content = make_raw_workbook(
        {"S": f"<row>{xml}<c><v>1</v></c></row>"}, shared_strings
    )
    assert list(xlsx.read_rows(content, MISSING_MARKERS)) == [(0, "S", 0, [text, "1"])]


def test_indexes_account_for_empty_sheets_rows_and_columns():
    rows_xml = (
        '<row r="2"><c r="C2"><v>1</v></c><c r="D2"/></row>'
        '<row r="5"><c r="A5"/></row>'
        '<row><c r="AB6"><v>2</v></c></row>'
    )
    assert list(
        xlsx.read_rows(
            make_raw_workbook({"Empty": "", "A & B": rows_xml}), MISSING_MARKERS
        )
    ) == [
        (1, "A & B", 1, [None, None, "1"]),
        (1, "A & B", 5, [None] * 27 + ["2"]),
    ]


def test_corrupt_workbook_returns_error_and_no_rows(spark):
    valid_workbook = make_workbook({"S": [["a", 1]]})
    empty_archive = io.BytesIO()
    zipfile.ZipFile(empty_archive, "w").close()
    # Deliberately corrupted files.
    corrupt_files = {
        "empty": b"",
        "cut": valid_workbook[:300],
        "legacy": b"\xd0\xcf\x11\xe0" + bytes(60),
        "archive": empty_archive.getvalue(),
        "second sheet": make_raw_workbook(
            {"A": "<row><c><v>1</v></c></row>", "B": "<row><c>"}
        ),
        "unknown string": make_raw_workbook({"A": '<row><c t="s"><v>3</v></c></row>'}),
        "far column": make_raw_workbook(
            {"A": '<row><c r="ZZZZZZZ1"><v>3</v></c></row>'}
        ),
    }
    scan_df = read_workbooks(
        table(
            spark,
            "workbook_files",
            [
                (path, NOW, content)
                for path, content in {**corrupt_files, "good": valid_workbook}.items()
            ],
        )
    )
    assert_same_rows(
        get_readable_rows(scan_df), [("good", 0, "S", 0, ["a", "1"], None)]
    )
    errors_by_path = {
        row.path: row.detail for row in get_unreadable_files(scan_df).collect()
    }
    assert errors_by_path.keys() == corrupt_files.keys()
    assert "legacy .xls" in errors_by_path["legacy"]
