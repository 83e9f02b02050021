"""Normalise and classify column headers for each workbook type."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    lit,
    nullifzero,
    regexp_replace,
    replace,
    substring_index,
    translate,
    upper,
    when,
)

from wattledger.layouts import (
    DIMENSION_FIELDS,
    HEADER_REWRITES,
    METRICS,
    MONTHS,
    RETIREMENT_HEADERS,
    TOTAL_FIELDS,
    YEAR_FIELD,
    production_header,
)


def align_retirement_header(header: Column) -> Column:
    """Map a retired sheet's actual retirement headers to the planned retirement headers used by other sheets."""
    return when(
        header.isin(*RETIREMENT_HEADERS), concat(lit("Planned "), header)
    ).otherwise(header)


def clean_register_header(header: Column) -> Column:
    """Remove newlines and any leading Unicode whitespace from the header."""
    return regexp_replace(header, r"\A[\p{IsWhite_Space}\x1c-\x1f]+|\n", "")


def clean_production_header(header: Column) -> Column:
    """Uppercase the header and replace newlines and underscores with spaces."""
    return upper(translate(header, "\n_", "  "))


def rewrite_header(
    header: Column, rewrites: Iterable[tuple[str, str]] = HEADER_REWRITES
) -> Column:
    """Apply literal substring replacements in order."""
    for old, new in rewrites:
        header = replace(header, lit(old), lit(new))
    return header


def metric_label(header: Column) -> Column:
    """Return the metric label for a normalised header. If several metrics match, use the last in ``METRICS``."""
    return coalesce(
        *(
            when(header.contains(production_header(metric.family)), metric.label)
            for metric in reversed(METRICS)
        )
    )


def extract_header_month(header: Column) -> Column:
    """Extract the month number (1-12) from the last word of a normalised header, or return null."""
    return nullifzero(
        array_position(lit(list(MONTHS)), substring_index(header, " ", -1))
    ).cast("int")


def header_role(header: Column) -> Column:
    """Classify a header as ``descriptive``, ``annual_total``, ``measure``, ``undated`` (no month) or ``other``."""
    return (
        when(
            header.isin([field.header for field in (*DIMENSION_FIELDS, YEAR_FIELD)]),
            "descriptive",
        )
        .when(header.isin([field.header for field in TOTAL_FIELDS]), "annual_total")
        .when(metric_label(header).isNull(), "other")
        .when(extract_header_month(header).isNull(), "undated")
        .otherwise("measure")
    )
