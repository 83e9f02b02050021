"""Text normalisation and trigram extraction for fuzzy matching."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
)


def normalise_text(text: Column | str) -> Column:
    """Lowercase the text and join its alphanumeric tokens with single spaces. Accents are preserved."""
    return trim(regexp_replace(lower(text), r"[^\p{L}\p{N}]+", " "))


def trigrams(text: Column | str) -> Column:
    """Return the distinct code point trigrams after :func:`normalise_text`, or an empty array if too short."""
    return array_distinct(
        regexp_extract_all(normalise_text(text), lit("(?=(...))."), 1)
    )
