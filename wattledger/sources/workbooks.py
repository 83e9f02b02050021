"""Parse workbook files into sheet rows, parallelized by file."""

import uuid
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    max_by,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattledger.layouts import MISSING_MARKERS
from wattledger.operators.joins import try_collect_for_broadcast
from wattledger.sources import xls, xlsx
from wattledger.sources.folders import with_content
from wattledger.sources.tables import SHEET_ROWS_SCHEMA
from wattledger.workspace import materialize

# Pickle the parser modules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xls)
cloudpickle.register_pickle_by_value(xlsx)

_ROWS_PER_BATCH = 10_000

# ``file_id`` distinguishes files with the same path. ``cells`` holds .xlsx rows, which need no assembly.
_RECORDS_SCHEMA = """
    path string, file_id string, position bigint, sheet_index int, sheet_name string, row_index bigint,
    column_index int, shared_index bigint, text string, cells array<string>, error string
"""


def read_workbooks(files_df: DataFrame, legacy: bool = False) -> DataFrame:
    """Parse the .xlsx files in a table or file listing into sheet rows. ``legacy`` adds binary .xls support.

    A file with any parse error produces a single row with null sheet columns and the reason in ``error``, so
    one pass serves both :func:`get_readable_rows` and :func:`get_unreadable_files`. Materialize the result
    before reusing it. With ``legacy``, files are decoded eagerly into an intermediate table.
    """
    missing_markers = frozenset(MISSING_MARKERS)

    def parse_records(content: bytes) -> Iterator[tuple]:
        if not content.startswith(xls.SIGNATURE):
            return (
                (None, None, *row_key, None, None, None, cells)
                for *row_key, cells in xlsx.read_rows(content, missing_markers)
            )
        file_id = uuid.uuid4().hex
        return (
            (file_id, position, *record, None)
            for position, record in enumerate(xls.read_records(content))
        )

    if legacy:
        return _assemble_rows(
            materialize(
                _decode_files(files_df, _RECORDS_SCHEMA, parse_records),
                "workbook-records",
            )
        )
    return _decode_files(
        files_df,
        SHEET_ROWS_SCHEMA,
        lambda content: xlsx.read_rows(content, missing_markers),
    )


def read_workbooks_by_path(files_df: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Run :func:`read_workbooks` on the files in the materialized ``paths_df``, without shuffling file content.

    A file listing is filtered before any file is opened. For a table, either the included or the excluded paths
    are broadcast to the scan; if both sets are too large, all files are parsed and the rows are filtered afterwards.
    """
    if "content" not in files_df.columns:
        return read_workbooks(files_df.join(paths_df, "path", "left_semi"))
    if included_df := try_collect_for_broadcast(paths_df):
        return read_workbooks(files_df.join(included_df, "path", "left_semi"))
    if excluded_df := try_collect_for_broadcast(
        files_df.select("path").join(paths_df, "path", "left_anti")
    ):
        return read_workbooks(files_df.join(excluded_df, "path", "left_anti"))
    return read_workbooks(files_df).join(paths_df, "path", "left_semi")


def filter_legacy_files(files_df: DataFrame) -> DataFrame:
    """Return the files whose ``content`` starts with the binary .xls signature, regardless of extension."""
    return files_df.where(
        col("content").substr(1, len(xls.SIGNATURE)) == lit(xls.SIGNATURE)
    )


def get_readable_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the sheet rows of successfully parsed files."""
    return parsed_df.where("sheet_index IS NOT NULL")


def get_unreadable_files(parsed_df: DataFrame) -> DataFrame:
    """Return one error table row for each file that failed to parse."""
    failed_df = parsed_df.where("sheet_index IS NULL")
    return failed_df.selectExpr(
        "path", "sheet_name", "'unreadable' AS problem", "error AS detail"
    )


def _decode_files(
    files_df: DataFrame, schema_ddl: str, parse: Callable[[bytes], Iterator[tuple]]
) -> DataFrame:
    """Apply ``parse`` to each file's content, adding ``path`` as the first column and ``error`` as the last."""
    schema = StructType.fromDDL(schema_ddl)
    row_type = pa.struct(to_arrow_schema(schema))
    null_fields = [None] * (len(schema) - 2)

    def to_record_batches(rows: Iterator[tuple]) -> list[pa.RecordBatch]:
        chunks = iter(lambda: list(islice(rows, _ROWS_PER_BATCH)), [])
        return [
            pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))
            for chunk in chunks
        ]

    # Buffer a file's rows in compact Arrow batches until the whole file has been parsed.
    def read_file(path: str, content: bytes) -> list[pa.RecordBatch]:
        try:
            return to_record_batches((path, *row, None) for row in parse(content))
        except MemoryError:
            raise
        except Exception as error:
            # A corrupt file can fail at the archive, XML or cell level, each with different exception types.
            return to_record_batches(
                iter([(path, *null_fields, f"{type(error).__name__}: {error}")])
            )

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield from read_file(path.as_py(), content.as_py())

    return with_content(files_df).mapInArrow(read_batches, schema)


def _assemble_rows(records_df: DataFrame) -> DataFrame:
    """Build sheet rows from records: resolve shared strings, drop missing markers and keep each cell's last value."""
    row_keys = ["file_id", "path", "sheet_index", "sheet_name", "row_index"]
    join_keys = ["file_id", "shared_index"]
    cells_df = records_df.where("column_index IS NOT NULL")
    shared_strings_df = records_df.where("column_index IS NULL").select(
        *join_keys, "text"
    )
    resolved_df = cells_df.where("shared_index IS NULL").unionByName(
        cells_df.drop("text").join(shared_strings_df, join_keys)
    )
    values_df = resolved_df.where(~col("text").isin("", *MISSING_MARKERS)).repartition(
        *row_keys
    )
    last_values_df = values_df.groupBy(*row_keys, "column_index").agg(
        max_by("text", "position").alias("text")
    )
    xls_rows_df = (
        last_values_df.groupBy(*row_keys)
        .agg(
            map_from_entries(collect_list(struct("column_index", "text"))).alias(
                "texts"
            ),
            F.max("column_index").alias("last_column"),
        )
        .select(
            *row_keys[1:],
            expr(
                "transform(sequence(0, last_column), i -> try_element_at(texts, i))"
            ).alias("cells"),
        )
    )
    passthrough_df = records_df.where("file_id IS NULL").select(
        *row_keys[1:], "cells", "error"
    )
    return passthrough_df.unionByName(xls_rows_df, allowMissingColumns=True)
