"""Parse the raw sheets of monthly registers into one table of generator snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    expr,
    lit,
    nullifzero,
    transform,
    try_element_at,
    when,
)

from wattledger.functions.headers import align_retirement_header, clean_register_header
from wattledger.layouts import (
    REGISTER_FIELDS,
    REGISTER_HEADER_MARKER,
    REGISTER_ROUTES,
    RETIRED_STATUS,
)
from wattledger.operators.sheets import (
    FAILED_CONDITION,
    count_data_rows,
    get_failed_sheets,
    find_headers,
    extract_fields,
)
from wattledger.sinks.tables import publish_tables
from wattledger.sources.tables import read_table
from wattledger.workspace import materialize, new_working_path


def route_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Assign every register sheet a load ``verdict``, and routed sheets a ``file`` and cleaned header ``names``.

    Sheets are matched by exact name; all others are ``unrouted``. A workbook is loaded in route
    order up to its first failed sheet, and the remaining sheets are ``skipped``.
    """
    sheet_names, suffixes, stages = (
        lit(list(values)) for values in zip(*REGISTER_ROUTES)
    )
    sheets = find_headers(sheet_rows, REGISTER_HEADER_MARKER, [0]).withColumn(
        "route", nullifzero(array_position(sheet_names, col("sheet_name"))).cast("int")
    )
    routed_sheets = sheets.withColumns(
        {
            "file": concat("path", try_element_at(suffixes, "route")),
            "retired": try_element_at(stages, "route") == "retired",
            "first_failure": F.min(expr(f"IF({FAILED_CONDITION}, route, NULL)")).over(
                Window.partitionBy("path")
            ),
        }
    )
    # Retirement headers are matched on their raw text, so align them before cleaning.
    aligned_headers = when(
        col("retired"), transform("headers", align_retirement_header)
    ).otherwise(col("headers"))
    classified_sheets = routed_sheets.withColumns(
        {
            "names": transform(aligned_headers, clean_register_header),
            "header_row": expr("IF(route IS NULL, NULL, header_row)"),
            "verdict": expr(
                "CASE WHEN route IS NULL THEN 'unrouted' WHEN route > first_failure THEN 'skipped' ELSE verdict END"
            ),
        }
    )
    return materialize(
        classified_sheets.drop("route", "first_failure"), "register-sheets"
    )


def extract_snapshot_rows(sheet_rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Extract typed rows from the sheets that :func:`route_sheets` marks as loaded, without deduplicating."""
    status = when(col("retired"), RETIRED_STATUS).otherwise(col("status"))
    snapshots = extract_fields(sheet_rows, sheets, REGISTER_FIELDS, "file", "retired")
    return snapshots.withColumn("status", status).drop("path", "retired")


def route_generator_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each register sheet's header row and whether the sheet loads, fails or is skipped."""
    sheet_rows = read_table(spark, data_dir, "generator_sheet_rows")
    return count_data_rows(sheet_rows, route_sheets(sheet_rows)).select(
        "path",
        "sheet_index",
        "sheet_name",
        "file",
        "header_row",
        "verdict",
        "data_rows",
    )


def stage_generator_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine all register sheets into one typed snapshot table and record each workbook's first failed sheet."""
    output_dir = output_dir or new_working_path(spark, "snapshots")
    sheet_rows = read_table(spark, data_dir, "generator_sheet_rows")
    sheets = route_sheets(sheet_rows)
    snapshots = extract_snapshot_rows(sheet_rows.distinct(), sheets)
    published_tables = publish_tables(
        output_dir, generator_snapshots=snapshots, errors=get_failed_sheets(sheets)
    )
    return published_tables["generator_snapshots"]
