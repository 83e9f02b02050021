"""Single-file reference readers used to validate the Spark sources."""

import csv
import html
import io
import json
import re
import zipfile
from html.parser import HTMLParser

import pyarrow.parquet as pq

from wattledger.layouts import CODE_LIST_HEADERS, MISSING_MARKERS


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def extract_workbook_hrefs(page_html: str | None) -> list[str]:
    hrefs = []

    class AnchorParser(HTMLParser):
        def handle_starttag(self, tag, attributes):
            if tag == "a":
                hrefs.append(dict(attributes).get("href") or "")

    AnchorParser().feed(page_html or "")
    return [href for href in hrefs if "xlsx" in href[1:]]


def parse_code_list_rows(path: str, kind: str, body: str) -> list[tuple]:
    lines = io.StringIO(body.removeprefix("\ufeff"), newline="")
    header, *records = [record for record in csv.reader(lines) if record] or [[]]
    if not set(CODE_LIST_HEADERS[kind]) <= set(header):
        return []
    column_indices = [header.index(name) for name in CODE_LIST_HEADERS[kind]]

    def get_field(record: list[str], index: int) -> str | None:
        return (
            record[index]
            if index < len(record) and record[index] not in MISSING_MARKERS
            else None
        )

    entries = [
        [*(get_field(record, index) for index in column_indices), None]
        for record in records
    ]
    last_ordinals = {
        entry[0]: ordinal
        for ordinal, entry in enumerate(entries, 1)
        if entry[0] is not None
    }
    return [
        (path, kind, ordinal, *entry[:3], last_ordinals.get(entry[0]) == ordinal)
        for ordinal, entry in enumerate(entries, 1)
    ]


def parse_state_mapping_rows(path: str, body: str) -> list[tuple]:
    try:
        mapping = json.loads(body)
    except ValueError:
        return []
    is_flat = isinstance(mapping, dict) and all(
        isinstance(value, str | None) for value in mapping.values()
    )
    return [(path, *entry) for entry in mapping.items()] if is_flat else []


def parse_workbook_cells(content: bytes) -> list[tuple] | None:
    """Extract cells with regexes that assume the test workbooks' layout. Return None if the content is not a ZIP archive."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml: str) -> str:
        return html.unescape("".join(re.findall(r"<[tv](?: [^>]*)?>([^<]*)<", xml)))

    shared_strings = [
        extract_text(item)
        for item in re.findall(
            r"(?s)<si>.*?</si>", parts.get("xl/sharedStrings.xml", "")
        )
    ]
    targets = dict(
        re.findall(
            r'Id="(\w+)" Type="[^"]*" Target="([^"]*)"',
            parts["xl/_rels/workbook.xml.rels"],
        )
    )
    cells = []
    sheets = re.findall(
        r'<sheet name="([^"]*)"[^>]* r:id="(\w+)"', parts["xl/workbook.xml"]
    )
    for sheet_index, (name, relationship_id) in enumerate(sheets):
        sheet = parts[f"xl/{targets[relationship_id]}"]
        for letters, row, kind, xml in re.findall(
            r'(?s)<c r="([A-Z]+)(\d+)"(?: t="(\w+)")?>(.*?)</c>', sheet
        ):
            text = (
                shared_strings[int(extract_text(xml))]
                if kind == "s"
                else extract_text(xml)
            )
            if not kind and text and float(text) % 1 == 0:
                text = str(int(float(text)))
            if kind != "e" and text not in MISSING_MARKERS:
                column = (
                    sum(
                        26**power * (ord(letter) - 64)
                        for power, letter in enumerate(reversed(letters))
                    )
                    - 1
                )
                cells.append(
                    (sheet_index, html.unescape(name), int(row) - 1, column, text)
                )
    return cells


def parse_workbook_sheet_rows(path: str, content: bytes) -> list[tuple]:
    rows = {}
    for *row_key, column, text in parse_workbook_cells(content) or []:
        rows.setdefault(tuple(row_key), {})[column] = text
    return [
        (path, *row_key, [cells.get(column) for column in range(max(cells) + 1)], None)
        for row_key, cells in rows.items()
    ]
