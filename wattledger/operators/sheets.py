"""Parse raw rows from many sheets into named columns.

Headers are treated as data. A single aggregation finds every sheet's header, header text is processed
once per sheet, and cells are then selected by index. No sheet is collected into a single task, and
there is no per-file loop.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_size,
    coalesce,
    collect_set,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    lower,
    struct,
    transform,
    when,
)

from wattledger.functions.cells import number, whole_number
from wattledger.layouts import Field
from wattledger.operators.joins import SALTS, join_summary, add_salt, collect_salts

SHEET_KEY = ["path", "sheet_index"]
FAILED_CONDITION = "verdict IN ('read_error', 'no_marker', 'bad_header')"
ROWS_PER_BLOCK = 5_000

_PARSERS = {"bigint": whole_number, "double": number}


def find_headers(
    sheet_rows: DataFrame,
    marker: str,
    columns: Sequence[int],
    ignore_case: bool = False,
) -> DataFrame:
    """Return one row per sheet with its ``header_row``, ``headers``, ``marker_column``, ``error`` and ``verdict``.

    The header is the first row with ``marker`` in the first of ``columns``; a later column is tried
    only if no row has it in an earlier one. ``verdict`` is the load status: ``read_error``, ``no_marker``,
    ``bad_header`` (a header cell is empty, or some row is wider than the header) or ``loaded``.
    """
    normalize_case = lower if ignore_case else lambda text: text
    header = coalesce(
        *(
            when(
                normalize_case(get("cells", column)) == normalize_case(lit(marker)),
                expr(
                    f"struct({priority} AS preference, row_index, {column} AS marker_column, cells)"
                ),
            )
            for priority, column in enumerate(columns)
        )
    )
    rows = (
        _salt_by_row_block(sheet_rows)
        .withColumns({"header": header, "width": array_size("cells")})
        .drop("cells")
    )
    sheets = rows.groupBy(*SHEET_KEY, "sheet_name").agg(
        F.min("header").alias("header"),
        F.max("width").alias("width"),
        F.min("error").alias("error"),
        collect_salts(),
    )
    return sheets.selectExpr(
        *SHEET_KEY,
        "sheet_name",
        "error",
        SALTS,
        "header.row_index AS header_row",
        "header.marker_column",
        "header.cells AS headers",
        """CASE WHEN error IS NOT NULL THEN 'read_error'
                WHEN header IS NULL THEN 'no_marker'
                WHEN size(array_compact(header.cells)) < width THEN 'bad_header'
                ELSE 'loaded' END AS verdict""",
    )


def data_rows(
    sheet_rows: DataFrame, sheets: DataFrame, *metadata_columns: Column | str
) -> DataFrame:
    """Return the rows below the header of each loaded sheet, with that sheet's ``metadata_columns``."""
    loaded = sheets.filter("verdict = 'loaded'").select(
        *SHEET_KEY, SALTS, "header_row", *metadata_columns
    )
    return (
        join_summary(_salt_by_row_block(sheet_rows), loaded, SHEET_KEY)
        .filter("row_index > header_row")
        .drop("header_row")
    )


def count_data_rows(sheet_rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Add a ``data_rows`` count to ``sheets``. A row that was read twice counts once."""
    distinct_rows = data_rows(
        sheet_rows.select(*SHEET_KEY, "row_index").distinct(), sheets
    )
    counts = distinct_rows.groupBy(*SHEET_KEY).agg(count("*").alias("data_rows"))
    return sheets.join(counts, SHEET_KEY, "left").fillna({"data_rows": 0})


def extract_fields(
    sheet_rows: DataFrame,
    sheets: DataFrame,
    fields: Sequence[Field],
    *metadata_columns: str,
) -> DataFrame:
    """Extract the data rows of all loaded sheets into a common typed schema.

    ``sheets`` holds each sheet's cleaned headers as ``names``. Each field is read from the
    leftmost column matching its header, and is null if the sheet has no such column.
    """
    field_headers = lit([field.header for field in fields])
    column_indices = transform(
        field_headers, lambda header: (array_position("names", header) - 1).cast("int")
    )
    field_exprs = (
        f"get(picked, {index}) AS {field.name}" for index, field in enumerate(fields)
    )
    extracted = (
        data_rows(sheet_rows, sheets, column_indices.alias("places"), *metadata_columns)
        .withColumn("picked", expr("transform(places, place -> get(cells, place))"))
        .selectExpr("path", *metadata_columns, "row_index", *field_exprs)
    )
    typed_columns = {
        field.name: _PARSERS[field.type](field.name)
        for field in fields
        if field.type in _PARSERS
    }
    return extracted.withColumns(typed_columns)


def get_failed_sheets(sheets: DataFrame) -> DataFrame:
    """Return an error record for each sheet that failed to load."""
    return sheets.filter(FAILED_CONDITION).selectExpr(
        "path", "sheet_name", "verdict AS problem", "error AS detail"
    )


def build_sheet_errors(
    sheets: DataFrame, keys: Sequence[Field], *file_errors: DataFrame
) -> DataFrame:
    """Build an error table from failed sheets, loaded sheets missing a key column, and any ``file_errors``."""
    missing_keys = _check_key_column_presence(sheets, keys).filter("NOT present")
    errors = get_failed_sheets(sheets).union(
        missing_keys.selectExpr("path", "sheet_name", "'missing_column'", "name")
    )
    for extra_errors in file_errors:
        errors = errors.unionByName(extra_errors, allowMissingColumns=True)
    return errors


def find_missing_key_columns(sheets: DataFrame, keys: Sequence[Field]) -> DataFrame:
    """Return the ``name`` of each key column missing from every loaded sheet."""
    found_keys = (
        _check_key_column_presence(sheets, keys)
        .filter("present")
        .select(collect_set("name").alias("names"))
    )
    return found_keys.select(
        explode(array_except(lit([key.name for key in keys]), "names")).alias("name")
    )


def _check_key_column_presence(sheets: DataFrame, keys: Sequence[Field]) -> DataFrame:
    checks = [
        struct(lit(key.name).alias("name"), array_contains("names", key.header))
        for key in keys
    ]
    loaded = sheets.filter("verdict = 'loaded'")
    return loaded.select(
        "path", "sheet_name", inline(array(*checks)).alias("name", "present")
    )


def _salt_by_row_block(sheet_rows: DataFrame) -> DataFrame:
    return add_salt(sheet_rows, expr(f"row_index DIV {ROWS_PER_BLOCK}"))
