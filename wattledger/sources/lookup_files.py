"""Parse code lists and state names from raw file contents, resolving CSV columns from each file's header."""

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    isnotnull,
    lit,
    max_by,
    try_element_at,
)

from wattledger.functions.cells import null_if_missing
from wattledger.functions.csv_text import split_fields, split_records
from wattledger.layouts import CODE_LIST_HEADERS

_CODE_LIST_COLUMNS = ("code", "description", "source_group")

# Spark's JSON parser coerces numbers and nested values to strings and ignores trailing content, so the
# structure of a mapping file is validated first.
_JSON_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_ENTRY_PATTERN = rf"{_JSON_STRING_PATTERN}{_JSON_WHITESPACE_PATTERN}:{_JSON_WHITESPACE_PATTERN}(?:{_JSON_STRING_PATTERN}|null){_JSON_WHITESPACE_PATTERN}"
_FLAT_JSON_OBJECT_PATTERN = rf"\A{_JSON_WHITESPACE_PATTERN}\{{{_JSON_WHITESPACE_PATTERN}(?:{_JSON_ENTRY_PATTERN}(?:,{_JSON_WHITESPACE_PATTERN}{_JSON_ENTRY_PATTERN})*+)?+\}}{_JSON_WHITESPACE_PATTERN}\z"


def parse_code_lists(files: DataFrame) -> DataFrame:
    """Parse CSV code lists into one row per record, skipping files that lack a column required for their ``kind``.

    ``ordinal`` is the 1-based record number within a file, and ``effective`` flags the file's last record per code.
    Absent fields and missing-value markers become null; values are not trimmed.
    """
    records = (
        _locate_columns(files)
        .selectExpr(
            "*",
            "posexplode(IF(array_contains(places, 0), NULL, records)) AS (ordinal, record)",
        )
        .filter("ordinal > 0")
        .withColumn("fields", split_fields("record"))
        .select(
            "path",
            "kind",
            "ordinal",
            *(
                null_if_missing(
                    expr(f"try_element_at(fields, get(places, {index}))")
                ).alias(name)
                for index, name in enumerate(_CODE_LIST_COLUMNS)
            ),
        )
    )
    is_last = col("ordinal") == F.max("ordinal").over(
        Window.partitionBy("path", "code")
    )
    return records.withColumn("effective", isnotnull("code") & is_last)


def incomplete_code_lists(files: DataFrame) -> DataFrame:
    """Find code lists that lack required columns. Return ``path``, ``problem`` and the missing headers in ``detail``."""
    return (
        _locate_columns(files)
        .filter("array_contains(places, 0)")
        .selectExpr(
            "path",
            "'missing_column' AS problem",
            "array_join(array_except(required, headers), ', ') AS detail",
        )
    )


def parse_state_mappings(files: DataFrame) -> DataFrame:
    """Parse each flat JSON object of state names into one row per key, keeping the last value of duplicate keys."""
    return (
        files.filter("kind = 'states'")
        .filter(col("body").rlike(_FLAT_JSON_OBJECT_PATTERN))
        .selectExpr("path", "posexplode(from_json(body, 'map<string, string>'))")
        .groupBy("path", col("key").alias("raw_state"))
        .agg(max_by("value", "pos").alias("standard_state"))
    )


def malformed_state_mappings(files: DataFrame) -> DataFrame:
    """Find state mapping files that are not a single JSON object of string or null values."""
    return (
        files.filter("kind = 'states'")
        .filter(~col("body").rlike(_FLAT_JSON_OBJECT_PATTERN))
        .selectExpr(
            "path",
            "'not_a_flat_object' AS problem",
            "'expected one JSON object of strings and nulls' AS detail",
        )
    )


def _locate_columns(files: DataFrame) -> DataFrame:
    """Add each file's ``records`` and the 1-based positions of its required columns as ``places`` (0 if absent)."""
    headers_by_kind = from_json(
        lit(json.dumps(CODE_LIST_HEADERS)), "map<string, array<string>>"
    )
    return (
        files.filter(col("kind").isin(*CODE_LIST_HEADERS))
        .withColumns(
            {
                "records": split_records("body"),
                "required": try_element_at(headers_by_kind, "kind"),
            }
        )
        .withColumn("headers", split_fields(expr("coalesce(get(records, 0), '')")))
        .withColumn(
            "places",
            expr("transform(required, header -> int(array_position(headers, header)))"),
        )
    )
