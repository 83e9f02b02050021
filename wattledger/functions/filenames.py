"""Extract metadata from file names: report month, lifecycle stage and release number."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    find_in_set,
    lit,
    make_date,
    replace,
    substring_index,
    upper,
    when,
)

from wattledger.functions.columns import as_column
from wattledger.layouts import MONTH_NAMES, MONTHS, REGISTER_ROUTES

LOCK_FILE_PREFIX = "~$"

_REPORT_NAME_PATTERN = r"^[A-Za-z]++_generator(?:19[0-9][0-9]|20[0-9][0-9]|2100)\z"


def base_name(path: Column | str) -> Column:
    """Return the file name without its directory."""
    return substring_index(path, "/", -1)


def strip_lock_file_prefix(path: Column | str) -> Column:
    """Convert a spreadsheet lock file path to the path of its workbook."""
    return replace(path, lit(LOCK_FILE_PREFIX))


def report_date(file: Column | str) -> Column:
    """The month that a register such as ``october_generator2025.xlsx`` reports on, else null.

    The month may be written in full or in three letters, in any case.
    """
    stem = substring_index(base_name(file), ".", 1)
    month_pos = find_in_set(
        upper(substring_index(stem, "_", 1)), lit(",".join(MONTH_NAMES + MONTHS))
    )
    year = substring_index(stem, "_generator", -1).try_cast("int")
    return when(
        (month_pos > 0) & stem.rlike(_REPORT_NAME_PATTERN),
        make_date(year, (month_pos - 1) % 12 + 1, lit(1)),
    )


def life_stage(file: Column | str) -> Column:
    """Map the sheet suffix to ``operating``, ``planned``, ``canceled``, ``retired`` or ``unknown``."""
    name = as_column(file)
    stages = [
        when(name.endswith(route.suffix), route.stage) for route in REGISTER_ROUTES
    ]
    return coalesce(*stages, lit("unknown"))


def extract_release_number(file: Column | str, year: Column | str) -> Column:
    """Extract ``n`` from the first ``M_<n>_<year>`` in a production file name, or return null if absent."""
    pattern = concat(lit("M_([0-9]+)_"), as_column(year).cast("string"))
    return call_function("regexp_extract", as_column(file), pattern, lit(1)).try_cast(
        "bigint"
    )
