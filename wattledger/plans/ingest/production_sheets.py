"""Parse the raw sheets of yearly production reports into one wide table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    lower,
    map_from_arrays,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from wattledger.functions.columns import prevent_inlining
from wattledger.functions.filenames import base_name
from wattledger.functions.headers import (
    clean_production_header,
    extract_header_month,
    header_role,
    metric_label,
    rewrite_header,
)
from wattledger.layouts import (
    HEADER_ALIASES,
    METRICS,
    PRODUCTION_FIELDS,
    PRODUCTION_HEADER_MARKER,
    PRODUCTION_SHEET_KEYWORD,
    production_header,
)
from wattledger.operators.ranking import get_top_n_per_group
from wattledger.operators.sheets import (
    count_data_rows,
    get_failed_sheets,
    find_headers,
    extract_fields,
)
from wattledger.sinks.tables import publish_tables
from wattledger.sources.tables import read_table
from wattledger.workspace import materialize, new_working_path


def select_generation_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Return each workbook's first generation sheet with its load ``verdict`` and normalised header ``names``.

    The second column is searched for the header marker before the first, which sometimes holds a
    notice. A workbook without a generation sheet gets the verdict ``no_sheet``.
    """
    # Collapse all other sheets into one null placeholder, so that every workbook appears in the result.
    is_generation_sheet = lower("sheet_name").contains(PRODUCTION_SHEET_KEYWORD)
    masked_columns = {
        name: when(is_generation_sheet, col(name))
        for name in ("sheet_index", "sheet_name", "cells")
    }
    sheets = find_headers(
        sheet_rows.withColumns(masked_columns),
        PRODUCTION_HEADER_MARKER,
        [1, 0],
        ignore_case=True,
    )
    selected_sheets = get_top_n_per_group(
        sheets, ["path"], [asc_nulls_last("sheet_index")], 1
    ).withColumns(
        {
            "file": base_name("path"),
            "names": transform(
                "headers",
                lambda header: rewrite_header(clean_production_header(header)),
            ),
            "verdict": expr("IF(sheet_index IS NULL, 'no_sheet', verdict)"),
        }
    )
    return materialize(selected_sheets.drop("rank"), "production-sheets")


def build_column_metadata() -> Column:
    """Build an array of (``column_index``, ``name``, ``role``, ``metric``, ``month``), deduplicated by name."""
    columns = transform(
        "names",
        lambda name, index: struct(
            index.alias("column_index"),
            name.alias("name"),
            header_role(name).alias("role"),
            metric_label(name).alias("metric"),
            extract_header_month(name).alias("month"),
        ),
    )
    return F.filter(
        columns,
        lambda column, index: array_position("names", column["name"]) == index + 1,
    )


def extract_report_rows(
    sheet_rows: DataFrame,
    sheets: DataFrame,
    aliases: Mapping[str, str] = HEADER_ALIASES,
) -> DataFrame:
    """Extract wide rows from the sheets that :func:`select_generation_sheets` marks as loaded, without deduplicating.

    A measure column is identified by the metric in its name and its month suffix. When several columns map to
    the same canonical name, the standard header takes precedence, then the leftmost. Each additional measure
    column produces an extra row with the same descriptive fields, so that no reading is lost.
    """

    def lookup(mapping: Mapping[str, str], key: Column) -> Column:
        keys, values = (
            lit(list(strings)).cast("array<string>")
            for strings in (mapping, mapping.values())
        )
        return try_element_at(map_from_arrays(keys, values), key)

    def resolve_canonical_name(name: Column) -> Column:
        family_header = lookup(
            {metric.label: production_header(metric.family) for metric in METRICS},
            metric_label(name),
        )
        measure_header = when(
            extract_header_month(name).isNotNull(),
            concat(family_header, lit(" "), substring(name, -3, 3)),
        )
        return coalesce(measure_header, lookup(aliases, name), name)

    # `turns` holds each column's zero-based rank among the distinct headers with the same canonical name (`meanings`).
    ranks_sql = """transform(names, (name, index) -> IF(name = meanings[index], 0, size(filter(names, (other, at) ->
        meanings[at] = meanings[index] AND other != name AND array_position(names, other) = at + 1
        AND (other = meanings[at] OR at + 1 < array_position(names, name))
    ))))"""
    names_at_rank_sql = """transform(meanings, (meaning, index) ->
        IF(turns[index] = IF(roles[index] = 'descriptive', 0, turn), meaning, NULL)
    )"""
    max_rank_sql = "array_max(zip_with(turns, roles, (turn, role) -> IF(role = 'measure', turn, 0)))"
    sheets_by_rank = (
        sheets.filter("verdict = 'loaded'")
        .withColumn(
            "meanings", prevent_inlining(transform("names", resolve_canonical_name))
        )
        .withColumn("roles", prevent_inlining(transform("meanings", header_role)))
        .withColumn("turns", prevent_inlining(expr(ranks_sql)))
        .withColumn("turn", expr(f"explode(sequence(0, {max_rank_sql}))"))
        .withColumn("names", prevent_inlining(expr(names_at_rank_sql)))
    )
    return extract_fields(sheet_rows, sheets_by_rank, PRODUCTION_FIELDS, "file")


def list_headers(sheets: DataFrame) -> DataFrame:
    """Return one row per header cell of each loaded sheet. ``kept`` flags the leftmost column with each name."""
    return (
        sheets.filter("verdict = 'loaded'")
        .selectExpr(
            "path", "headers", "names", "posexplode(names) AS (column_index, name)"
        )
        .selectExpr(
            "path",
            "column_index",
            "headers[column_index] AS raw_header",
            "name",
            "array_position(names, name) = column_index + 1 AS kept",
        )
    )


def summarise_schema_drift(sheets: DataFrame) -> DataFrame:
    """Report each normalised column's coverage across loaded workbooks, spelling count and index range."""
    workbook_count = sheets.filter("verdict = 'loaded'").selectExpr("count(*)").scalar()
    column_stats = (
        list_headers(sheets)
        .filter("kept")
        .groupBy("name")
        .agg(
            count("*").alias("workbooks"),
            count_distinct("raw_header").alias("spellings"),
            F.min("column_index").alias("min_index"),
            F.max("column_index").alias("max_index"),
        )
    )
    return column_stats.select(
        "name",
        "workbooks",
        (workbook_count - col("workbooks")).alias("missing_in"),
        "spellings",
        "min_index",
        "max_index",
        metric_label(col("name")).alias("metric"),
    )


def locate_production_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each production workbook's generation sheet and find its header row below the preamble."""
    sheet_rows = read_table(spark, data_dir, "production_sheet_rows")
    return count_data_rows(sheet_rows, select_generation_sheets(sheet_rows)).select(
        "path",
        "sheet_index",
        "sheet_name",
        "header_row",
        "marker_column",
        "verdict",
        "data_rows",
    )


def normalise_production_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the raw production headers of all years and flag duplicate columns."""
    return list_headers(
        select_generation_sheets(read_table(spark, data_dir, "production_sheet_rows"))
    )


def resolve_measure_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each production workbook's measure columns by name and report which columns produce no readings."""
    sheets = select_generation_sheets(
        read_table(spark, data_dir, "production_sheet_rows")
    )
    return sheets.filter("verdict = 'loaded'").select(
        "path", inline(build_column_metadata())
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift across production workbooks: changes in column presence, position and spelling."""
    return summarise_schema_drift(
        select_generation_sheets(read_table(spark, data_dir, "production_sheet_rows"))
    )


def stage_production_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine the generation sheets of all years into one wide table and record failed sheets in ``errors``."""
    output_dir = output_dir or new_working_path(spark, "reports")
    sheet_rows = read_table(spark, data_dir, "production_sheet_rows")
    sheets = select_generation_sheets(sheet_rows)
    reports = extract_report_rows(sheet_rows.distinct(), sheets)
    return publish_tables(
        output_dir, production_reports=reports, errors=get_failed_sheets(sheets)
    )["production_reports"]
