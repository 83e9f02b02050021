"""Helpers for building document keys, joining per-document attributes and updating text columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_string(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, treating null as an empty string."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def text_bytes(column: str = "text") -> Column:
    """Return :func:`text_string` as UTF-8 bytes."""
    return text_string(column).cast("binary")


def document_key() -> Column:
    """Build the ``document`` key from ``doc_id`` and a text hash that distinguishes rows with the same id.

    The key is never null, and sorts by id with null ids first.
    """
    return struct(
        "doc_id", xxhash64(coalesce("text", lit(""))).alias("text_hash")
    ).alias("document")


def quoted_column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_document_attributes(
    docs: DataFrame, attributes: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join ``attributes`` on the ``document`` key as one struct column. Return the result and the column name."""
    attributes_col = unique_column_name(docs, "facts")
    struct_df = attributes.select(struct("*").alias(attributes_col))
    return (
        docs.join(struct_df, document_key() == col(attributes_col)["document"], "left"),
        attributes_col,
    )


def replace_text(docs: DataFrame, text: Column | str) -> DataFrame:
    """Replace ``text``, preserving nulls. If ``n_chars`` exists, recompute it for rows whose text changed."""
    text = when(col("text").isNotNull(), col(text) if isinstance(text, str) else text)
    updates = {"text": text}
    if "n_chars" in docs.columns:
        length = F.length(text).try_cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(text != col("text"), length).otherwise(col("n_chars"))
    return docs.withColumns(updates)


def cut_spans(text: str, spans: Iterable[Mapping[str, int]]) -> str:
    """Remove ``spans`` from the text. Spans must be sorted ``[start, end)`` ranges of code point offsets."""
    segments, offset = [], 0
    for span in spans:
        segments.append(text[offset : span["start"]])
        offset = span["end"]
    return "".join(segments) + text[offset:]
