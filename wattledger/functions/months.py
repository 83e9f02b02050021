"""Column expressions for calendar months. Each month is represented by its first day."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    dayofmonth,
    equal_null,
    isnull,
    last_day,
    lit,
    make_date,
    month,
    when,
    year,
)

from wattledger.functions.cells import valid_month, valid_year
from wattledger.layouts import BLANK_DATE_PART


def month_start(year_col: str, month_col: str) -> Column:
    """Build a first-of-month date from year and month string columns, or return null if either is invalid."""
    return make_date(valid_year(year_col), valid_month(month_col), lit(1))


def month_index(date: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(date) * 12 + month(date)


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, negative if ``end`` is earlier."""
    return month_index(end) - month_index(start)


def hours_in_month(date: Column | str) -> Column:
    """Return the number of hours in the month, assuming 24-hour days."""
    return dayofmonth(last_day(date)) * 24


def is_month_null(year_col: str, month_col: str) -> Column:
    """Check whether year and month are both null, as when a sheet lacks these columns."""
    return isnull(coalesce(year_col, month_col))


def is_month_unspecified(year_col: str, month_col: str) -> Column:
    """Check whether year and month are both null or both a single space."""
    blank = lit(BLANK_DATE_PART)
    return is_month_null(year_col, month_col) | (
        equal_null(year_col, blank) & equal_null(month_col, blank)
    )


def format_raw_month(year_col: str, month_col: str) -> Column:
    """Format the raw values as ``<year>-<month>-01``, or return null if the month is unspecified.

    Values are not padded or validated, and a single null part is rendered as ``nan``, so consumers of the
    inventory see what was reported.
    """
    null_marker = lit("nan")
    text = concat_ws(
        "-",
        coalesce(year_col, null_marker),
        coalesce(month_col, null_marker),
        lit("01"),
    )
    return when(~is_month_unspecified(year_col, month_col), text)
