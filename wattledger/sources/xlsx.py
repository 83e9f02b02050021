"""Parse cell text from an .xlsx file. Runs inside Spark tasks and needs only the standard library."""

import io
import posixpath
import zipfile
from collections.abc import Container, Iterator
from decimal import Decimal
from functools import cache
from xml.etree import ElementTree

SheetRow = tuple[int, str, int, list[str | None]]

_LEGACY_SIGNATURE = b"\xd0\xcf\x11\xe0"
_CHUNK_BYTES = 64 * 1024


def read_rows(content: bytes, missing_markers: Container[str]) -> Iterator[SheetRow]:
    """Yield ``(sheet_index, sheet_name, row_index, cells)`` for each non-empty row; raise on any corruption."""
    if content.startswith(_LEGACY_SIGNATURE):
        raise ValueError(
            "legacy .xls or encrypted workbook, where a plain .xlsx is expected"
        )
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        [workbook_part] = (
            part
            for rel_type, part in _read_relationships(archive, "").values()
            if rel_type == "officeDocument"
        )
        relationships = _read_relationships(archive, workbook_part)
        shared_strings = [
            _read_rich_text(item, namespace)
            for rel_type, part in relationships.values()
            if rel_type == "sharedStrings"
            for namespace, item in _iter_elements(archive, part, "si")
        ]
        sheets = [
            (sheet.attrib["name"], relationships[rel_id][1])
            for _, sheet in _iter_elements(archive, workbook_part, "sheets/sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        ]
        if not sheets:
            raise ValueError("the file lists no sheets")
        for sheet_index, (name, part) in enumerate(sheets):
            for row_index, cells in _iter_sheet_rows(
                archive, part, shared_strings, missing_markers
            ):
                yield sheet_index, name, row_index, cells


def _iter_elements(
    archive: zipfile.ZipFile, part: str, path: str
) -> Iterator[tuple[str, ElementTree.Element]]:
    """Stream ``(namespace, element)`` pairs at ``path`` under a part's root, releasing each element after use."""
    *parents, name = path.split("/")
    builder = ElementTree.TreeBuilder()
    # The parser builds the tree under this wrapper element, so completed children can be consumed incrementally.
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while True:
            chunk = stream.read(_CHUNK_BYTES)
            parser.feed(chunk)
            if not chunk:
                parser.close()
            for parent in document.findall(
                "/".join(["*", *(f"{{*}}{tag}" for tag in parents)])
            ):
                completed = parent[:-1] if chunk else parent[:]
                del parent[: len(completed)]
                for element in completed:
                    if element.tag.rpartition("}")[2] == name:
                        yield element.tag[: -len(name)], element
            if not chunk:
                return


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Map each relationship ID of ``part`` to its type and target path in the archive."""
    folder, name = posixpath.split(part)
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for _, rel in _iter_elements(
            archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
        )
    }


def _iter_sheet_rows(
    archive: zipfile.ZipFile,
    part: str,
    shared_strings: list[str],
    missing_markers: Container[str],
) -> Iterator[tuple[int, list[str | None]]]:
    row_number = 0
    cached_column_index = cache(_column_index)
    for namespace, row in _iter_elements(archive, part, "sheetData/row"):
        row_number = int(row.get("r", row_number + 1))
        text_by_column, column = {}, -1
        for cell in row.findall(namespace + "c"):
            address = cell.get("r")
            column = (
                cached_column_index(address.rstrip("0123456789"))
                if address
                else column + 1
            )
            text = _read_cell_text(cell, namespace, shared_strings)
            if text and text not in missing_markers:
                text_by_column[column] = text
        if text_by_column:
            yield row_number - 1, [
                text_by_column.get(index) for index in range(max(text_by_column) + 1)
            ]


def _column_index(letters: str) -> int:
    if len(letters) > 3 or not (letters.isascii() and letters.isupper()):
        raise ValueError(f"bad column {letters!r}")
    index = 0
    for letter in letters:
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def _read_cell_text(
    cell: ElementTree.Element, namespace: str, shared_strings: list[str]
) -> str | None:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(
            _read_rich_text(item, namespace) for item in cell.findall(namespace + "is")
        )
    raw_value = cell.findtext(namespace + "v")
    if not raw_value or cell_type == "e":
        return None
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return str(raw_value in ("1", "true"))
    if cell_type == "n" and float(raw_value).is_integer():
        return str(
            int(
                raw_value
                if raw_value.isdigit()
                else Decimal(raw_value).to_integral_value()
            )
        )
    return raw_value


def _read_rich_text(item: ElementTree.Element, namespace: str) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic runs."""
    return "".join(
        element.findtext(namespace + "t", "")
        for element in (item, *item.findall(namespace + "r"))
    )
