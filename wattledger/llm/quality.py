"""Quality rules: word statistics, and compression bands that reject repetitive or incompressible text.

The compression ratio of prose depends mostly on its length. Text far below the expected band is repetitive,
and text above it is noise or encoded data. Fixed-size chunks are also checked, because a repetitive half and
a random half average out to a normal ratio. Evaluation runs during the scan and needs no shuffle. Fitting the
bands to a corpus takes one extra scan, which shuffles a hash and two numbers per document.
"""

import math
from collections import Counter, defaultdict
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, log2, xxhash64

from wattledger.llm.batches import flatten_struct, with_batch_udf_column
from wattledger.llm.documents import text_bytes, unique_column_name

SYMBOLS = b"#*$%&|<>"

# Each entry is (length in bytes, min ratio, max ratio), where the ratio is compressed size over uncompressed size.
# These defaults are wide enough for any alphabetic prose; ``fit_compression_bands`` narrows them to a given corpus.
PROSE_COMPRESSION_BANDS = (
    (64, 0.50, 1.25),
    (256, 0.36, 0.92),
    (1_024, 0.28, 0.74),
    (4_096, 0.22, 0.68),
    (16_384, 0.18, 0.64),
    (262_144, 0.12, 0.60),
)

LENGTH_BUCKETS_PER_DOUBLING = 2
MIN_TEXTS_PER_BUCKET = 30
OUTLIER_DEVIATIONS = 3.5
MIN_MARGIN_PERCENT = 8

# Number of standard deviations between the median and a quartile of a normal distribution.
_QUARTILE_Z_SCORE = 0.6745

QUALITY_FIELDS = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, compression_ratio double, n_chunks bigint, n_bad_chunks bigint, reason string
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    bands: tuple[tuple[int, float, float], ...] = PROSE_COMPRESSION_BANDS
    chunk_bytes: int = 1_024
    max_bad_chunk_percent: int = 30
    compression_level: int = 3

    def band(self, length: int) -> tuple[float, float]:
        """Return the min and max accepted ratios, interpolated on log length and clamped outside the listed lengths."""
        lengths, min_ratios, max_ratios = zip(*self.bands)
        log_length = math.log(max(length, 1))
        log_band_lengths = np.log(lengths)
        return float(np.interp(log_length, log_band_lengths, min_ratios)), float(
            np.interp(log_length, log_band_lengths, max_ratios)
        )


def fit_compression_bands(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> QualityRules:
    """Return ``rules`` with lower bounds raised to fit the distinct texts in ``docs`` that fall within its bands.

    In each length bucket, the bound is ``OUTLIER_DEVIATIONS`` standard deviations below the median ratio, with a
    margin of at least ``MIN_MARGIN_PERCENT``. The standard deviation is estimated from the nearer quartile, so that
    outliers on one side of the median do not widen the band. Buckets with fewer than ``MIN_TEXTS_PER_BUCKET`` texts
    are ignored. Above the fitted lengths, the bound decreases in proportion to the original one, since longer prose
    compresses better; below them, the original bounds apply.
    """
    buckets = [
        cells
        for cells in _collect_ratio_histograms(docs, rules)
        if sum(cell[1] for cell in cells) >= MIN_TEXTS_PER_BUCKET
    ]
    if not buckets:
        return rules
    lengths, lower_bounds = map(np.array, zip(*map(_compute_lower_bound, buckets)))

    # Near duplicates can dominate a bucket and understate its variance, so cap each bound at its neighbours' mean.
    lower_bounds[1:-1] = np.minimum(
        lower_bounds[1:-1], (lower_bounds[:-2] + lower_bounds[2:]) / 2
    )
    lower_bounds = np.minimum.accumulate(lower_bounds)

    def fit_band(length: int) -> tuple[int, float, float]:
        min_ratio, max_ratio = rules.band(length)
        extrapolated = lower_bounds[-1] * min_ratio / (rules.band(lengths[-1])[0] or 1)
        fitted = np.interp(
            np.log(max(length, 1)),
            np.log(lengths),
            lower_bounds,
            left=min_ratio,
            right=extrapolated,
        )
        return length, max(min_ratio, float(fitted)), max_ratio

    return replace(
        rules,
        bands=tuple(
            map(
                fit_band,
                sorted({*lengths.tolist(), *(band[0] for band in rules.bands)}),
            )
        ),
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the ``QUALITY_FIELDS`` columns, evaluating each row's text independently.

    Words are delimited by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` counts words covered by an n-gram that occurs more than once. ``base_failed`` flags
    too few words or too many repeated words, so null and empty texts fail; their ratio is null. A document
    is ``kept`` unless it has a ``reason``, which is the first failed check among ``too_short``, ``repeated_words``,
    ``repetitive``, ``incompressible`` and ``bad_chunks``. A value exactly at a threshold passes.
    """
    col_name = unique_column_name(docs, "quality")
    return flatten_struct(_with_quality(docs, col_name, rules), col_name)


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, unchanged."""
    col_name = unique_column_name(docs, "quality")
    return (
        _with_quality(docs, col_name, rules)
        .filter(col(col_name)["kept"])
        .drop(col_name)
    )


def _collect_ratio_histograms(
    docs: DataFrame, rules: QualityRules
) -> list[list[tuple[float, int, int]]]:
    """Collect a histogram of in-band compression ratios for each length bucket, in ascending length order.

    Each cell is (ratio, text count, total bytes). Ratios are truncated to three decimal places, so the data
    collected to the driver does not grow with the corpus.
    """

    def compute_compressed_sizes(texts: list[bytes]) -> map:
        return map(
            len,
            map(
                zstandard.ZstdCompressor(level=rules.compression_level).compress, texts
            ),
        )

    texts = docs.select(text_bytes().alias("text")).filter("length(text) > 0")
    sizes = (
        with_batch_udf_column(
            texts, "compressed", "bigint", compute_compressed_sizes, "text"
        )
        .select(xxhash64("text"), F.length("text").alias("plain"), "compressed")
        .distinct()
    )
    cells = sizes.groupBy(
        floor(log2("plain") * LENGTH_BUCKETS_PER_DOUBLING),
        expr("(1000 * compressed div plain) / 1000"),
    ).agg(count("*"), F.sum("plain"))
    buckets = defaultdict(list)
    for length_bucket, ratio, n_texts, n_bytes in sorted(cells.collect()):
        min_ratio, max_ratio = rules.band(n_bytes // n_texts)
        if min_ratio <= ratio <= max_ratio:
            buckets[length_bucket].append((ratio, n_texts, n_bytes))
    return list(buckets.values())


def _compute_lower_bound(cells: list[tuple[float, int, int]]) -> tuple[int, float]:
    """Return a bucket's mean text length and the ratio below which a text is an outlier."""
    ratios, n_texts, n_bytes = zip(*cells)
    q1, median, q3 = np.quantile(
        ratios, [0.25, 0.5, 0.75], weights=n_texts, method="inverted_cdf"
    )
    stddev = min(median - q1, q3 - median) / _QUARTILE_Z_SCORE
    margin = max(OUTLIER_DEVIATIONS * stddev, median * MIN_MARGIN_PERCENT / 100)
    return sum(n_bytes) // sum(n_texts), median - margin


def _with_quality(docs: DataFrame, col_name: str, rules: QualityRules) -> DataFrame:
    def evaluate_batch(texts: list[bytes]) -> map:
        compressor = zstandard.ZstdCompressor(level=rules.compression_level)
        return map(partial(_compute_quality_metrics, rules, compressor), texts)

    return with_batch_udf_column(
        docs, col_name, QUALITY_FIELDS, evaluate_batch, text_bytes()
    )


def _compute_quality_metrics(
    rules: QualityRules, compressor: zstandard.ZstdCompressor, text: bytes
) -> dict:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_repeat_words = _count_repeat_words(words, rules.repeat_window)

    # Repeated words have their own threshold, so scale down the minimum ratio to avoid penalising them twice.
    non_repeat_fraction = 1 - n_repeat_words / max(len(words), 1)
    ratio = len(compressor.compress(text)) / max(len(text), 1)
    min_ratio, max_ratio = rules.band(len(text))
    chunk_ratios = [
        len(compressor.compress(chunk)) / len(chunk)
        for chunk in _split_into_chunks(text, rules.chunk_bytes)
    ]
    min_chunk_ratio, max_chunk_ratio = rules.band(rules.chunk_bytes)
    n_bad_chunks = sum(
        not non_repeat_fraction * min_chunk_ratio <= chunk_ratio <= max_chunk_ratio
        for chunk_ratio in chunk_ratios
    )

    violations = {
        "too_short": len(words) < rules.min_words,
        "repeated_words": 100 * n_repeat_words > rules.max_repeat_percent * len(words),
        "repetitive": ratio < non_repeat_fraction * min_ratio,
        "incompressible": ratio > max_ratio,
        "bad_chunks": 100 * n_bad_chunks
        > rules.max_bad_chunk_percent * len(chunk_ratios),
    }
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode()),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": violations["too_short"] or violations["repeated_words"],
        "kept": not any(violations.values()),
        "compression_ratio": ratio if text else None,
        "n_chunks": len(chunk_ratios),
        "n_bad_chunks": n_bad_chunks,
        "reason": next(
            (reason for reason, failed in violations.items() if failed), None
        ),
    }


def _split_into_chunks(text: bytes, size: int) -> list[bytes]:
    """Split text longer than ``size`` into chunks of exactly ``size`` bytes; the last two may overlap."""
    if len(text) <= size:
        return []
    return [
        text[start : start + size] for start in range(0, len(text) - size, size)
    ] + [text[-size:]]


def _count_repeat_words(words: list[bytes], ngram_size: int) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(ngram_size))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = Counter(ngrams)
    n_covered = covered_end = 0
    for start, ngram in enumerate(ngrams):
        if counts[ngram] > 1:
            n_covered += start + ngram_size - max(start, covered_end)
            covered_end = start + ngram_size
    return n_covered
