"""Builders for synthetic binary .xls files, based on the published [MS-CFB] and [MS-XLS] specifications."""

from collections.abc import Iterable, Mapping
from struct import pack

_MAX_RECORD_BYTES = 8224
_FREE = -1
_END_OF_CHAIN = -2
_LINK_SECTOR = -3
_INDEX_SECTOR = -4


def make_record(record_type: int, data: bytes = b"") -> bytes:
    """Build one BIFF record of a workbook stream."""
    return pack("<HH", record_type, len(data)) + data


def make_cell_record(record_type: int, row: int, column: int, value: bytes) -> bytes:
    """Build a record that starts with a cell's row, column and format index."""
    return make_record(record_type, pack("<HHH", row, column, 0) + value)


def part(substream_type: int, records: bytes) -> bytes:
    """Wrap records in BOF and EOF records to form a workbook globals, worksheet or chart substream."""
    return (
        make_record(0x809, pack("<HH12x", 0x600, substream_type))
        + records
        + make_record(0x0A)
    )


def make_legacy_workbook(sheets: Mapping[str, Mapping[int, Iterable]]) -> bytes:
    """Build an .xls file of shared strings and doubles from each sheet's rows, keyed by row index."""
    shared_strings = {}

    def encode_cell(row: int, column: int, value: str | float) -> bytes:
        if isinstance(value, str):
            return make_cell_record(
                0xFD,
                row,
                column,
                pack("<I", shared_strings.setdefault(value, len(shared_strings))),
            )
        return make_cell_record(0x203, row, column, pack("<d", value))

    def encode_rows(rows: Mapping[int, Iterable]) -> bytes:
        cells = (
            (row, *entry) for row, values in rows.items() for entry in enumerate(values)
        )
        return b"".join(encode_cell(*cell) for cell in cells if cell[2] is not None)

    records = {name: encode_rows(rows) for name, rows in sheets.items()}
    return make_raw_legacy_workbook(
        records, _make_shared_string_table(list(shared_strings))
    )


def make_raw_legacy_workbook(
    sheets: Mapping[str, bytes], global_records: bytes = b""
) -> bytes:
    """Build an .xls file from each sheet's BIFF records."""

    def make_globals_substream(offsets: Iterable[int]) -> bytes:
        names = (name.encode("utf-16-le") for name in sheets)
        boundsheet_records = (
            make_record(0x85, pack("<I2xBB", offset, len(name) // 2, 1) + name)
            for offset, name in zip(offsets, names)
        )
        return part(0x05, b"".join(boundsheet_records) + global_records)

    substreams = [part(0x10, records) for records in sheets.values()]
    globals_size = len(make_globals_substream([0] * len(substreams)))
    return _make_compound_file(
        make_globals_substream(
            globals_size + sum(map(len, substreams[:index]))
            for index in range(len(substreams))
        )
        + b"".join(substreams)
    )


def _make_shared_string_table(strings: list[str]) -> bytes:
    chunks = [bytearray(pack("<II", len(strings), len(strings)))]
    for text in strings:
        char_width = 1 if text.isascii() else 2
        remaining = text.encode("ascii" if char_width == 1 else "utf-16-le")
        if len(chunks[-1]) + 5 > _MAX_RECORD_BYTES:
            chunks.append(bytearray())
        chunks[-1] += pack("<HB", len(remaining) // char_width, char_width - 1)
        while len(remaining) > (
            free_bytes := (_MAX_RECORD_BYTES - len(chunks[-1]))
            // char_width
            * char_width
        ):
            chunks[-1] += remaining[:free_bytes]
            chunks.append(bytearray([char_width - 1]))
            remaining = remaining[free_bytes:]
        chunks[-1] += remaining
    return b"".join(
        make_record(0x3C if index else 0xFC, chunk)
        for index, chunk in enumerate(chunks)
    )


def _make_compound_file(stream: bytes) -> bytes:
    """Wrap the stream in a compound file with 512-byte sectors. Streams under 4096 bytes use 64-byte mini sectors."""
    sectors, fat = [], []

    def pack_sector_ids(sector_ids: list[int], pad_multiple: int) -> bytes:
        sector_ids = sector_ids + [_FREE] * (-len(sector_ids) % pad_multiple)
        return pack(f"<{len(sector_ids)}i", *sector_ids)

    def allocate_chain(data: bytes) -> int:
        start = len(sectors)
        sectors.extend(
            data[offset : offset + 512].ljust(512, b"\0")
            for offset in range(0, len(data), 512)
        )
        fat.extend([*range(start + 1, len(sectors)), _END_OF_CHAIN])
        return start

    def pack_directory_entry(
        name: str, object_type: int, child_id: int, start: int, size: int
    ) -> bytes:
        return pack(
            "<64sHBB3i36xiQ",
            name.encode("utf-16-le"),
            2 * len(name) + 2,
            object_type,
            1,
            -1,
            -1,
            child_id,
            start,
            size,
        )

    start = allocate_chain(stream)
    num_mini_sectors = -(-len(stream) // 64) if len(stream) < 4096 else 0
    mini_fat_start = (
        allocate_chain(
            pack_sector_ids([*range(1, num_mini_sectors), _END_OF_CHAIN], 128)
        )
        if num_mini_sectors
        else _END_OF_CHAIN
    )
    root_entry = pack_directory_entry(
        "Root Entry",
        5,
        1,
        start if num_mini_sectors else _END_OF_CHAIN,
        64 * num_mini_sectors,
    )
    directory_start = allocate_chain(
        root_entry + pack_directory_entry("Workbook", 2, _FREE, start, len(stream))
    )

    # The header lists the first 109 FAT sectors; each DIFAT sector lists up to 127 more.
    fat_sectors = list(range(len(sectors), len(sectors) + len(sectors) // 126 + 1))
    difat_chunks = [
        fat_sectors[offset : offset + 127]
        for offset in range(109, len(fat_sectors), 127)
    ]
    difat_sectors = [
        *range(fat_sectors[-1] + 1, fat_sectors[-1] + 1 + len(difat_chunks)),
        _END_OF_CHAIN,
    ]
    header = pack(
        "<8s16x5H6x9i",
        bytes.fromhex("D0CF11E0A1B11AE1"),
        0x3E,
        3,
        0xFFFE,
        9,
        6,
        0,
        len(fat_sectors),
        directory_start,
        0,
        4096,
        mini_fat_start,
        bool(num_mini_sectors),
        difat_sectors[0],
        len(difat_chunks),
    )
    return b"".join(
        [
            header,
            pack_sector_ids(fat_sectors[:109], 109),
            *sectors,
            pack_sector_ids(
                fat
                + [_LINK_SECTOR] * len(fat_sectors)
                + [_INDEX_SECTOR] * len(difat_chunks),
                128 * len(fat_sectors),
            ),
            *(
                pack_sector_ids(chunk, 127) + pack("<i", next_sector)
                for chunk, next_sector in zip(difat_chunks, difat_sectors[1:])
            ),
        ]
    )
