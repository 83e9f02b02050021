"""Column expressions for parsing and formatting CSV text.

Spark's CSV reader and writer apply one schema to a whole directory. These expressions support
directories in which each file has its own schema.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from wattledger.functions.columns import as_column

# A quote is special only at the start of a field. Possessive quantifiers avoid stack overflow on long fields.
_QUOTED_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_PATTERN}"?+)?+[^,\r\n]*+'

# Enough optional decimal places to represent the smallest double.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 340


def split_records(text: Column | str) -> Column:
    """Split CSV text into an ordered array of records, dropping blank lines and a leading byte-order mark."""
    body = regexp_replace(text, "\\A\ufeff", "")
    return regexp_extract_all(
        body, lit(rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"), 0
    )


def split_fields(record: Column | str) -> Column:
    """Split a CSV record into an ordered array of unquoted fields, preserving whitespace."""
    fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return transform(fields, _unquote)


def quote_if_needed(field: Column) -> Column:
    """Quote and escape a field only if it contains a comma, a quote or a line break."""
    quote = lit('"')
    quoted = concat(quote, replace(field, quote, lit('""')), quote)
    return when(field.rlike(r'[",\r\n]'), quoted).otherwise(field)


def plain_decimal(value: Column | str) -> Column:
    """Format a double as a string that round-trips exactly, with no exponent and at least one decimal place."""
    text = as_column(value).cast("string")
    fixed_point = call_function(
        "format_number", as_column(value), lit(_PLAIN_DECIMAL_FORMAT)
    )
    return when(text.contains("E"), fixed_point).otherwise(text)


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({_QUOTED_PATTERN})"?+', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)
