"""Benchmark decontamination: detect and remove word n-grams of benchmark items from training text.

The benchmark's normalised n-grams are broadcast as a hash set. Each task hashes every n-gram of its
documents, looks up the hashes, and verifies each hit by exact match, so the corpus is never shuffled. A
benchmark too large for one broadcast is split into shards that are scanned sequentially, with the same result.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from wattledger.llm.batches import (
    map_batches,
    flatten_struct,
    with_batch_udf_column,
    with_udf_column,
)
from wattledger.llm.documents import (
    cut_spans,
    document_key,
    join_document_attributes,
    replace_text,
    text_bytes,
    text_string,
    unique_column_name,
)
from wattledger.workspace import materialize

NGRAM_WORDS = 13
MIN_HIT_PERCENT = 5
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

_SPANS_TYPE = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
_CONTAMINATION_FIELDS = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS_TYPE}"
)

# Lowercase ASCII letters, preserve digits and non-ASCII bytes, and map all other bytes to a space.
_BYTE_NORMALISATION_TABLE = bytes(
    (
        byte
        if byte > 0x7F or chr(byte) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for byte in range(256)
).lower()
_HASH_BASE = 0x9E3779B97F4A7C15
_SLOTS_PER_NGRAM = 16
_FIXED_BYTES_PER_NGRAM = 24 + 2 * _SLOTS_PER_NGRAM


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add the columns ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is
    ``ngram_size`` consecutive words of a benchmark ``text``, or the whole text if it is shorter. Every word in a
    matching n-gram counts as a hit. ``spans`` holds the runs of hit words as both word and code point offsets, and
    ``item_ids`` lists the matched items, sorted as strings. A document is contaminated if it has hits and they cover
    at least ``min_hit_percent`` of its words. Null and empty texts in either input have no words. An item
    with a null ``item_id`` produces hits but is not listed, and duplicate items are listed once.
    """
    result_col = unique_column_name(docs, "found")
    return flatten_struct(
        _with_contamination(
            docs,
            result_col,
            benchmark,
            ngram_size,
            min_hit_percent,
            max_broadcast_bytes,
        ),
        result_col,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, leaving the rest unchanged."""
    result_col = unique_column_name(docs, "found")
    flagged_df = _with_contamination(
        docs, result_col, benchmark, ngram_size, min_hit_percent, max_broadcast_bytes
    )
    return flagged_df.filter(~col(result_col)["contaminated"]).drop(result_col)


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` from each text, with no hit threshold. Keeps all rows."""
    result_col = unique_column_name(docs, "found")
    clean_text_col = unique_column_name(docs, "clean_text")
    flagged_df = _with_contamination(
        docs, result_col, benchmark, ngram_size, 0, max_broadcast_bytes
    )
    cleaned_df = with_udf_column(
        flagged_df,
        clean_text_col,
        "string",
        cut_spans,
        text_string(),
        col(result_col)["spans"],
    )
    return replace_text(cleaned_df, clean_text_col).drop(result_col, clean_text_col)


def benchmark_windows(benchmark: DataFrame, ngram_size: int = NGRAM_WORDS) -> DataFrame:
    """Return each distinct normalised n-gram (``window``) with its ``hash``, ``n_words`` and ``item_ids``."""

    def extract_ngrams(items: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for item_id, text in zip(items["item_id"], items["text"].to_pylist()):
            tokens = _TokenizedBatch([text])
            if length := min(ngram_size, len(tokens.starts)):
                hashes = tokens.window_hashes(length)
                yield pa.record_batch(
                    {
                        "hash": hashes,
                        "n_words": pa.repeat(length, len(hashes)),
                        "window": [
                            tokens.window(start, length) for start in range(len(hashes))
                        ],
                        "item_id": pa.repeat(item_id, len(hashes)),
                    }
                )

    items = benchmark.select(col("item_id").cast("string"), text_bytes().alias("text"))
    ngrams = map_batches(
        items,
        "hash bigint, n_words bigint, window binary, item_id string",
        extract_ngrams,
    )
    return ngrams.groupBy("hash", "n_words", "window").agg(
        collect_set("item_id").alias("item_ids")
    )


def _with_contamination(
    docs: DataFrame,
    name: str,
    benchmark: DataFrame,
    ngram_size: int,
    min_hit_percent: int,
    max_broadcast_bytes: int,
) -> DataFrame:
    ngrams = materialize(benchmark_windows(benchmark, ngram_size), "benchmark-windows")
    *prior_shards, last_shard = _shard_ngrams(ngrams, max_broadcast_bytes)
    if prior_shards:
        joined_df, prior_hits_col = join_document_attributes(
            docs, _find_hits_across_shards(docs, prior_shards)
        )
        scanned_df = _scan_documents(
            joined_df, name, last_shard, col(prior_hits_col)["hits"]
        ).drop(prior_hits_col)
    else:
        scanned_df = _scan_documents(docs, name, last_shard)
    n_hit = col(name)["n_hit"]
    n_words = col(name)["n_words"]
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words)
    return scanned_df.withColumn(
        name, col(name).withField("contaminated", is_contaminated)
    )


def _shard_ngrams(ngrams: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Estimate the n-grams' total size and hash-partition them into the fewest shards of about ``max_bytes``."""
    row_bytes = f"length(window) + aggregate(item_ids, {_FIXED_BYTES_PER_NGRAM}L, (n, id) -> n + 4 + octet_length(id))"
    n_shards = math.ceil(
        (ngrams.selectExpr(f"sum({row_bytes})").first()[0] or 1) / max_bytes
    )
    return [
        ngrams.filter(pmod(xxhash64("window"), lit(n_shards)) == shard_id)
        for shard_id in range(n_shards)
    ]


def _find_hits_across_shards(docs: DataFrame, shards: list[DataFrame]) -> DataFrame:
    """Collect ``hits`` for each matching ``document``, one entry per shard. Shards are broadcast one at a time."""
    texts = docs.select(document_key(), "text")
    hits = [
        materialize(
            _scan_documents(texts, "found", shard)
            .filter("found.n_hit > 0")
            .drop("text"),
            "benchmark-hits",
        )
        for shard in shards
    ]
    return (
        reduce(DataFrame.union, hits)
        .groupBy("document")
        .agg(collect_set("found").alias("hits"))
    )


def _scan_documents(
    docs: DataFrame, name: str, ngrams: DataFrame, prior_hits: Column | None = None
) -> DataFrame:
    table = ngrams.toArrow().sort_by("hash").combine_chunks()
    occupied_slots = np.zeros(2 ** (_SLOTS_PER_NGRAM * len(table)).bit_length(), bool)
    occupied_slots[table["hash"].to_numpy() & (len(occupied_slots) - 1)] = True
    hash_set = docs.sparkSession.sparkContext.broadcast(
        (table, occupied_slots, table["n_words"].unique().to_pylist())
    )

    def scan_batch(
        texts: list[bytes], prior_hits_by_row: list[list[dict] | None]
    ) -> Iterator[tuple]:
        tokens = _TokenizedBatch(texts)
        intervals = defaultdict(list)
        item_ids = defaultdict(set)
        for row, start, length, matched_ids in _iter_verified_hits(
            tokens, *hash_set.value
        ):
            intervals[row].append((start, start + length))
            item_ids[row].update(matched_ids)
        for row, n_words in enumerate(np.diff(tokens.first_words).tolist()):
            for hits in prior_hits_by_row[row] or ():
                intervals[row].extend(
                    (span["first_word"], span["end_word"]) for span in hits["spans"]
                )
                item_ids[row].update(hits["item_ids"])
            merged = _merge_intervals(intervals[row])
            yield n_words, sum(end - start for start, end in merged), sorted(
                item_ids[row]
            ), tokens.locate(row, merged)

    if prior_hits is None:
        prior_hits = lit(None).cast("array<int>")
    return with_batch_udf_column(
        docs, name, _CONTAMINATION_FIELDS, scan_batch, text_bytes(), prior_hits
    )


class _TokenizedBatch:
    """The normalised words of a batch of texts, indexed consecutively across the whole batch."""

    def __init__(self, texts: list[bytes]) -> None:
        self.texts = texts
        self.text_starts = list(
            accumulate((len(text) + 1 for text in texts), initial=0)
        )
        self.normalised = b" ".join(texts).translate(_BYTE_NORMALISATION_TABLE)
        data = np.frombuffer(self.normalised, np.uint8)
        boundaries = np.flatnonzero(
            np.diff(data != ord(" "), prepend=False, append=False)
        )
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.first_words = np.searchsorted(self.starts, self.text_starts)
        self.hashes = _range_hashes(data, self.starts, self.ends)

    def window_hashes(self, length: int) -> np.ndarray:
        """Hash the n-gram starting at each word, including n-grams that cross text boundaries."""
        starts = np.arange(len(self.starts) - length + 1)
        return _range_hashes(self.hashes, starts, starts + length).view(np.int64)

    def window(self, start: int, length: int) -> bytes:
        """Return the words of one n-gram, joined by single spaces."""
        return b" ".join(
            self.normalised[self.starts[start] : self.ends[start + length - 1]].split()
        )

    def locate(
        self, row: int, intervals: list[tuple[int, int]]
    ) -> list[tuple[int, int, int, int]]:
        """Add start and end code point offsets to the sorted word intervals of one text."""
        text = self.texts[row]
        byte_offset = self.text_starts[row]
        word_offset = self.first_words[row]
        spans, byte_pos, char_pos = [], 0, 0
        for first_word, end_word in intervals:
            start_byte = self.starts[word_offset + first_word] - byte_offset
            end_byte = self.ends[word_offset + end_word - 1] - byte_offset
            start_char = char_pos + len(text[byte_pos:start_byte].decode())
            byte_pos = end_byte
            char_pos = start_char + len(text[start_byte:end_byte].decode())
            spans.append((first_word, end_word, start_char, char_pos))
        return spans


def _range_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each range of values, modulo 2^64, using prefix sums."""
    powers = np.cumprod(np.broadcast_to(np.uint64(_HASH_BASE), len(values)))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(np.multiply(values, powers, out=prefix_sums[1:]), out=prefix_sums[1:])
    # Scale every range to the same power and divide it out, so that hashes are position-independent.
    hashes = (
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[::-1][starts]
        * np.uint64(pow(_HASH_BASE, -len(values), 2**64))
    )
    return hashes ^ (hashes >> 32)


def _iter_verified_hits(
    tokens: _TokenizedBatch,
    ngrams: pa.Table,
    occupied_slots: np.ndarray,
    lengths: list[int],
) -> Iterator[tuple[int, int, int, list[str]]]:
    """Yield (row index, word offset within the row, length, item ids) for each exact benchmark n-gram match."""
    benchmark_hashes = ngrams["hash"].to_numpy()
    for length in lengths:
        hashes = tokens.window_hashes(length)
        starts = np.flatnonzero(occupied_slots[hashes & (len(occupied_slots) - 1)])
        rows = np.searchsorted(tokens.first_words, starts, "right") - 1
        lows = np.searchsorted(benchmark_hashes, hashes[starts])
        highs = np.searchsorted(benchmark_hashes, hashes[starts], "right")
        is_candidate = (lows < highs) & (
            starts + length <= tokens.first_words[rows + 1]
        )
        for row, start, low, high in np.stack([rows, starts, lows, highs], axis=1)[
            is_candidate
        ].tolist():
            for entry in range(low, high):
                if ngrams["window"][entry].as_py() == tokens.window(start, length):
                    yield row, start - int(tokens.first_words[row]), length, ngrams[
                        "item_ids"
                    ][entry].as_py()


def _merge_intervals(intervals: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
