"""Substring deduplication: keep only the first occurrence of each passage that repeats in the corpus.

Texts are split into units, which are normalised, hashed to 128 bits and grouped across the corpus. Each task
keeps only its first occurrence of a digest before the shuffle, so even a very common unit costs one row per
task. The first-occurrence spans are joined back to their documents, where any text outside them is a duplicate.

Units are paragraphs, lines, or lines split further into sentences. Only sentences can detect a passage pasted
into the middle of a line, so they are the default. Long sentences are chunked by winnowing (Schleimer,
Wilkerson and Aiken, 2003). A passage therefore gets the same boundaries wherever it appears, except within
``MAX_CHUNK_WORDS`` words of either end, and the default settings find every exact duplicate of more than 50 words.
"""

import re
import unicodedata
import zlib
from collections import deque
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, collect_list, explode

from wattledger.functions.columns import as_column
from wattledger.llm.batches import flatten_struct, with_udf_column
from wattledger.llm.documents import (
    cut_spans,
    document_key,
    join_document_attributes,
    replace_text,
    text_string,
    unique_column_name,
)
from wattledger.operators.ranking import get_top_n_per_group

UNIT_DELIMITERS = {
    "paragraph": re.compile(r"\n[^\S\n]*\n\s*"),
    "line": re.compile(r"\n\s*"),
    "sentence": re.compile(r"[.!?]\s+|[\n。！？]\s*"),
}
MIN_PASSAGE_WORDS = 25
MAX_CHUNK_WORDS = 13

_RESULT_FIELDS = """
    text string, n_removed_words bigint, n_removed_chars bigint, removed_spans array<struct<start: bigint, end: bigint>>
"""
_WORD_PATTERN = re.compile(r"\S+")
_SPAN_START_MULTIPLIER = 2**32


def remove_repeated_passages(
    docs: DataFrame,
    unit: str = "sentence",
    min_words: int = MIN_PASSAGE_WORDS,
    rank: Column | str | None = None,
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``removed_spans``, ``n_removed_words`` and ``n_removed_chars``.

    Units are compared after NFKC normalisation, case folding and whitespace collapsing. Occurrences are ordered by
    ``rank`` (if given), then document id (nulls last), then offset, so duplicates within a document also count.
    Adjacent duplicates form a passage, which is removed if it has at least ``min_words`` words: 1 removes every
    duplicate, while the default keeps common phrases. Spans are end-exclusive code point offsets into the original
    text. No rows are dropped: a fully duplicated text becomes empty, and a null text stays null.
    """
    joined_df, attributes_col = join_document_attributes(
        docs, find_first_occurrences(docs, unit, rank)
    )
    result_col = unique_column_name(joined_df, "result")
    deduplicate = partial(_remove_repeats, min_words)
    deduped_df = with_udf_column(
        joined_df,
        result_col,
        _RESULT_FIELDS,
        deduplicate,
        text_string(),
        col(attributes_col)["places"],
    ).drop(attributes_col)
    return flatten_struct(
        replace_text(deduped_df, col(result_col)["text"]).withColumn(
            result_col, col(result_col).dropFields("text")
        ),
        result_col,
    )


def find_first_occurrences(
    docs: DataFrame, unit: str = "sentence", rank: Column | str | None = None
) -> DataFrame:
    """Return the first-occurrence spans of each ``document`` as ``places``, omitting documents that have none.

    Each span is packed into one integer as ``start * 2**32 + length``.
    """
    if unit not in UNIT_DELIMITERS:
        raise ValueError(f"A unit is one of {', '.join(UNIT_DELIMITERS)}, not {unit}.")

    rank_cols = {} if rank is None else {"rank": as_column(rank)}
    texts_df = docs.withColumns(rank_cols).select(document_key(), "text", *rank_cols)
    hashed_df = with_udf_column(
        texts_df,
        "digests",
        "map<binary, bigint>",
        partial(_find_first_spans, unit),
        text_string(),
    )
    units_df = hashed_df.select(
        "document", *rank_cols, explode("digests").alias("digest", "place")
    )
    order_by = [
        asc_nulls_last(name)
        for name in (*rank_cols, "document.doc_id", "document.text_hash", "place")
    ]
    first_occurrences_df = get_top_n_per_group(
        units_df, ["digest"], order_by, 1, "occurrence"
    )
    return first_occurrences_df.groupBy("document").agg(
        collect_list("place").alias("places")
    )


def normalise(unit: str) -> str:
    """Apply NFKC normalisation, case folding and whitespace collapsing so that units can be compared."""
    return " ".join(unicodedata.normalize("NFKC", unit).casefold().split())


def split_units(text: str, unit: str) -> list[tuple[int, int]]:
    """Return each unit's start and end offsets. Units include trailing whitespace, so they cover the whole text."""
    boundaries = {
        0,
        len(text),
        *(delimiter.end() for delimiter in UNIT_DELIMITERS[unit].finditer(text)),
    }
    if unit == "sentence":
        for start, end in pairwise(sorted(boundaries)):
            if len(text[start:end].split(maxsplit=MAX_CHUNK_WORDS)) > MAX_CHUNK_WORDS:
                boundaries.update(_content_defined_boundaries(text, start, end))
    return list(pairwise(sorted(boundaries)))


def _content_defined_boundaries(text: str, start: int, end: int) -> Iterator[int]:
    """Yield the first word boundary with the lowest bigram hash in each sliding window of ``MAX_CHUNK_WORDS`` bigrams."""
    window = deque(maxlen=MAX_CHUNK_WORDS)
    for left_word, right_word in pairwise(_WORD_PATTERN.finditer(text, start, end)):
        window.append(
            (
                zlib.crc32((left_word[0] + right_word[0]).casefold().encode()),
                right_word.start(),
            )
        )
        if len(window) == MAX_CHUNK_WORDS:
            yield min(window)[1]


def _find_first_spans(unit: str, text: str) -> list[tuple[bytes, int]]:
    span_by_digest = {}
    for start, end in split_units(text, unit):
        digest = xxhash.xxh3_128_digest(normalise(text[start:end]).encode())
        span_by_digest.setdefault(digest, start * _SPAN_START_MULTIPLIER + end - start)
    return list(span_by_digest.items())


def _remove_repeats(min_words: int, text: str, earliest: list[int] | None) -> tuple:
    removed_spans, n_removed_words, start = [], 0, 0
    for packed_span in (*sorted(earliest or ()), len(text) * _SPAN_START_MULTIPLIER):
        end, length = divmod(packed_span, _SPAN_START_MULTIPLIER)
        if end > start and (n_words := len(text[start:end].split())) >= min_words:
            removed_spans.append({"start": start, "end": end})
            n_removed_words += n_words
        start = end + length
    deduped_text = cut_spans(text, removed_spans)
    return deduped_text, n_removed_words, len(text) - len(deduped_text), removed_spans
