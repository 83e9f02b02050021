"""Parse text cells into typed values. Invalid input returns null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    nanvl,
    substring_index,
    try_element_at,
    when,
)

from wattledger.functions.columns import as_column
from wattledger.layouts import FIRST_YEAR, LAST_YEAR, MISSING_MARKERS, PLACEHOLDER

_NUMBER_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_INTEGER_PATTERN = r"^ *+[+-]?+[0-9]++(?:\.0*+)?+ *+\z"


def number(cell: Column | str) -> Column:
    """Parse a finite decimal number as a double, ignoring surrounding spaces. Negative zero becomes zero.

    A plain cast would also accept ``NaN``, ``Infinity`` and ``12d``, and incurs exception overhead for
    every invalid cell.
    """
    text = as_column(cell)
    # Modulo infinity preserves finite values and returns NaN for values that overflow, such as 1e999.
    finite_value = nanvl(text.try_cast("double") % math.inf, lit(None))
    return when(text.rlike(_NUMBER_PATTERN), finite_value + 0.0)


def whole_number(cell: Column | str) -> Column:
    """Parse an integer value as a bigint: ``12``, ``12.0`` and ``1.2e1`` all return 12."""
    text = as_column(cell)
    value = number(text)
    integer_part = substring_index(text, ".", 1).try_cast("bigint")
    return when(text.rlike(_INTEGER_PATTERN), integer_part).when(
        value % 1 == 0, value.try_cast("bigint")
    )


def valid_year(cell: Column | str) -> Column:
    """Parse an integer year from 1900 to 2100, returning null otherwise."""
    return _parse_int_in_range(cell, FIRST_YEAR, LAST_YEAR)


def valid_month(cell: Column | str) -> Column:
    """Parse an integer month from 1 to 12, returning null otherwise."""
    return _parse_int_in_range(cell, 1, 12)


def is_populated(cell: Column | str) -> Column:
    """Check whether the cell is neither null nor the placeholder."""
    return coalesce(cell, lit(PLACEHOLDER)) != PLACEHOLDER


def is_distinct_from(cell: Column | str, sentinel: str) -> Column:
    """Check null-safe inequality with a sentinel. Unlike ``!=``, this returns true for a null cell."""
    return ~as_column(cell).eqNullSafe(sentinel)


def text_or_empty(cell: Column | str) -> Column:
    """Replace null and the placeholder with an empty string."""
    return when(is_populated(cell), as_column(cell)).otherwise("")


def null_if_missing(cell: Column | str) -> Column:
    """Replace missing-value markers such as ``N/A`` with null."""
    text = as_column(cell)
    return when(~text.isin(*MISSING_MARKERS), text)


def _parse_int_in_range(cell: Column | str, min_value: int, max_value: int) -> Column:
    # A map lookup parses the cell once; separate range and integer checks would parse it four times.
    allowed = f"sequence({min_value}, {max_value})"
    return try_element_at(
        expr(f"map_from_arrays(cast({allowed} AS array<double>), {allowed})"),
        number(cell),
    )
