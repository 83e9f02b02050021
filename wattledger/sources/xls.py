"""Parse cell and shared string records from a binary .xls file (Excel 97 or later). Runs inside Spark tasks.

Only values are read, following the published specifications [MS-CFB] and [MS-XLS].
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from decimal import Decimal
from itertools import accumulate
from struct import iter_unpack, pack, unpack, unpack_from

SIGNATURE = b"\xd0\xcf\x11\xe0"

# BIFF record types: structural records first, then cell value records.
_BEGIN = 0x809
_END = 0x0A
_CONTINUE = 0x3C
_PASSWORD = 0x2F
_SHEET = 0x85
_SHARED_TEXTS = 0xFC
_SHARED_TEXT = 0xFD
_TEXT = 0x204
_DOUBLE = 0x203
_PACKED = 0x27E
_PACKED_RUN = 0xBD
_BOOLEAN = 0x205
_FORMULA, _FORMULA_TEXT = 0x06, 0x207

_BIFF8_VERSION = 0x600
_END_OF_CHAIN = -2


def read_records(content: bytes) -> Iterator[tuple]:
    """Yield ``(sheet_index, sheet_name, row_index, column_index, shared_index, text)``; raise on any corruption.

    Shared strings have no sheet or cell coordinates. A cell has either inline text or a shared string index.
    """
    stream = _read_workbook_stream(content)
    sheets, shared_count = [], 0
    for record_type, fragments in _iter_records(stream, 0):
        if record_type == _PASSWORD:
            raise ValueError("the workbook is encrypted")
        if record_type == _SHEET:
            start, length = unpack_from("<I2xB", fragments[0])
            sheets.append(
                (next(_iter_strings([pack("<H", length) + fragments[0][7:]], 0)), start)
            )
        elif record_type == _SHARED_TEXTS:
            for text in _iter_strings(fragments, 8):
                yield None, None, None, None, shared_count, text
                shared_count += 1
    for sheet_index, (name, start) in enumerate(sheets):
        for row_index, column, value in _iter_cells(stream, start):
            if isinstance(value, str):
                yield sheet_index, name, row_index, column, None, value
            elif value < shared_count:
                yield sheet_index, name, row_index, column, value, None
            else:
                raise ValueError(
                    "a cell refers to a shared text that the workbook lacks"
                )


def _read_workbook_stream(content: bytes) -> bytes:
    """Reassemble the ``Workbook`` stream from its sector chain in the compound file."""
    (
        sector_shift,
        directory_start,
        mini_cutoff,
        mini_fat_start,
        difat_sector,
        difat_count,
    ) = unpack_from("<H16xi4xIi4xiI", content, 30)
    if sector_shift not in (9, 12) or difat_count > len(content) >> sector_shift:
        raise ValueError("the legacy .xls container is damaged")
    sector_size = 1 << sector_shift
    sectors = _split_chunks(content[sector_size:], sector_size)
    fat_sector_ids = _unpack_int32s(content[76:512])
    for _ in range(difat_count):
        *difat_entries, difat_sector = _unpack_int32s(sectors[difat_sector])
        fat_sector_ids += difat_entries
    fat = _unpack_int32s(
        b"".join(sectors[index] for index in fat_sector_ids if index >= 0)
    )
    root, *entries = _split_chunks(
        _read_sector_chain(sectors, fat, directory_start), 128
    )
    for entry in entries:
        if entry[:18].decode("utf-16-le", "replace").lower() == "workbook\0":
            start, length = unpack_from("<iI", entry, 116)
            if length < mini_cutoff:
                mini_sectors = _split_chunks(
                    _read_sector_chain(sectors, fat, *unpack_from("<i", root, 116)), 64
                )
                sectors, fat = mini_sectors, _unpack_int32s(
                    _read_sector_chain(sectors, fat, mini_fat_start)
                )
            return _read_sector_chain(sectors, fat, start)[:length]
    raise ValueError("the file is encrypted, older than 1997 or no workbook")


def _read_sector_chain(
    sectors: Sequence[bytes], fat: Sequence[int], sector_id: int
) -> bytes:
    chain = []
    while sector_id != _END_OF_CHAIN:
        if sector_id < 0 or len(chain) == len(sectors):
            raise ValueError("a chain of sectors does not end")
        chain.append(sectors[sector_id])
        sector_id = fat[sector_id]
    return b"".join(chain)


def _iter_records(stream: bytes, position: int) -> Iterator[tuple[int, list[bytes]]]:
    """Yield the type and data fragments of each record in the substream at ``position``, skipping embedded charts."""
    if unpack_from("<H2xH", stream, position) != (_BEGIN, _BIFF8_VERSION):
        raise ValueError("a part of the workbook is damaged or older than 1997")
    depth, pending_type, fragments = 0, None, []
    while True:
        record_type, length = unpack_from("<HH", stream, position)
        position += 4 + length
        if record_type != _CONTINUE:
            if depth == 1:
                yield pending_type, fragments
            depth += (record_type == _BEGIN) - (record_type == _END)
            if depth == 0:
                return
            pending_type, fragments = record_type, []
        fragments.append(stream[position - length : position])


def _iter_cells(stream: bytes, start: int) -> Iterator[tuple[int, int, str | int]]:
    formula_coords = None
    for record_type, fragments in _iter_records(stream, start):
        data = fragments[0]
        coords = unpack_from("<HH", data.ljust(4))
        if record_type == _SHARED_TEXT:
            yield *coords, unpack_from("<I", data, 6)[0]
        elif record_type == _TEXT:
            yield *coords, next(_iter_strings(fragments, 6))
        elif record_type in (_PACKED, _PACKED_RUN):
            rk_values = iter_unpack(
                "<2xi", data[4:-2] if record_type == _PACKED_RUN else data[4:]
            )
            for column, (rk,) in enumerate(rk_values, coords[1]):
                value = rk >> 2 if rk & 2 else unpack("<d", pack("<4xi", rk & ~3))[0]
                yield coords[0], column, _format_number(value / (100 if rk & 1 else 1))
        elif (
            record_type == _DOUBLE
            or record_type == _FORMULA
            and data[12:14] != b"\xff\xff"
        ):
            yield *coords, _format_number(unpack_from("<d", data, 6)[0])
        elif record_type == _BOOLEAN and not data[7]:
            yield *coords, str(bool(data[6]))
        elif record_type == _FORMULA:
            formula_coords = coords
            if data[6] == 1:
                yield *coords, str(bool(data[8]))
        elif record_type == _FORMULA_TEXT:
            yield *formula_coords, next(_iter_strings(fragments, 0))


def _iter_strings(fragments: Sequence[bytes], position: int) -> Iterator[str]:
    """Yield strings starting at ``position``. A string split across fragments redeclares its character width in each."""
    data = b"".join(fragments)
    fragment_ends = list(accumulate(map(len, fragments)))
    while position < len(data):
        length, flags = unpack_from("<HB", data, position)
        position = position + 3
        formatting_size = 0
        utf16_bytes = b""
        if flags & 8:
            formatting_size = 4 * unpack_from("<H", data, position)[0]
            position = position + 2
        if flags & 4:
            formatting_size = formatting_size + unpack_from("<I", data, position)[0]
            position = position + 4
        while True:
            remaining_bytes = (length - len(utf16_bytes) // 2) * (2 if flags & 1 else 1)
            chunk = data[
                position : min(
                    position + remaining_bytes,
                    fragment_ends[bisect_left(fragment_ends, position)],
                )
            ]
            utf16_bytes += (
                chunk if flags & 1 else chunk.decode("latin-1").encode("utf-16-le")
            )
            position += len(chunk)
            if len(utf16_bytes) >= 2 * length:
                break
            flags, position = data[position], position + 1
        position += formatting_size
        yield utf16_bytes.decode("utf-16-le", "replace")


def _format_number(value: float) -> str:
    return (
        str(int(Decimal(repr(value))))
        if value.is_integer()
        else format(Decimal(repr(value)), "f")
    )


def _split_chunks(data: bytes, size: int) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]


def _unpack_int32s(data: bytes) -> list[int]:
    return [value for (value,) in iter_unpack("<i", data)]
