"""Line deduplication: keep each line that is shared by many documents in only one of them.

Only the 128-bit line digests are sorted. They are range-partitioned by digest, document and position to avoid
skew: a line that appears in a third of all documents is spread over a third of all tasks. Each task then
streams through its rows, keeping the line in the first document for each digest and dropping it from the rest.
The few rows that depend on an adjacent batch are resolved by a subsequent aggregation. The result is a
compressed bitmap per document, which can be stored or audited, and is applied to the text separately.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count_distinct,
    desc,
    lit,
    size,
    when,
)

from wattledger.llm.batches import map_batches, with_udf_column
from wattledger.llm.documents import (
    document_key,
    join_document_attributes,
    replace_text,
    text_bytes,
    unique_column_name,
)
from wattledger.operators.joins import with_group_totals
from wattledger.workspace import materialize

MIN_LINE_LENGTH = 40
MIN_DOCUMENTS = 5


def build_keep_bitmaps(
    docs: DataFrame,
    min_length: int = MIN_LINE_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return ``n_lines``, ``n_dropped`` and ``keep_bitmap`` for each ``document`` that has lines to drop.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A-Z. A line of at least
    ``min_length`` code points that appears in ``min_documents`` or more documents is dropped from all but the one
    with the largest id, which keeps every occurrence. Ties on id are broken by the text hash. A null or empty text
    counts as one empty line. Use :func:`decode_bitmap` to decode a bitmap.
    """
    lines = _hash_lines(docs, min_length)
    sort_keys = ["digest", desc("document"), "position"]
    sorted_df = lines.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = f"{lines.schema.toDDL()}, common boolean, dropped boolean"
    flagged_df = materialize(
        map_batches(sorted_df, schema, partial(_flag_common_lines, min_documents)),
        "line-verdicts",
    )

    boundary_dropped_df = with_group_totals(
        flagged_df.filter("NOT dropped"),
        ["digest"],
        "document",
        keeper=F.max("document"),
        common_overall=bool_or("common")
        | (count_distinct("document") >= min_documents),
    ).filter("common_overall AND document != keeper")
    dropped_df = flagged_df.filter("dropped").unionByName(
        boundary_dropped_df.select(flagged_df.columns)
    )
    dropped_positions = dropped_df.groupBy("document", "n_lines").agg(
        collect_set("position").alias("positions")
    )
    bitmaps = with_udf_column(
        dropped_positions,
        "keep_bitmap",
        "binary",
        _encode_bitmap,
        "n_lines",
        "positions",
    )
    return bitmaps.select(
        "document", "n_lines", size("positions").alias("n_dropped"), "keep_bitmap"
    )


def apply_keep_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, count_as: str | None = None
) -> DataFrame:
    """Filter each document's lines by its bitmap. ``count_as`` names an optional column for the dropped line count."""
    joined_df, attributes_col = join_document_attributes(docs, bitmaps)
    bitmap = col(attributes_col)["keep_bitmap"]
    clean_text_col = unique_column_name(joined_df, "kept_text")
    cleaned_df = with_udf_column(
        joined_df,
        clean_text_col,
        "string",
        _filter_lines,
        when(bitmap.isNotNull(), text_bytes()),
        bitmap,
    )
    cleaned_df = replace_text(cleaned_df, coalesce(clean_text_col, "text"))
    if count_as:
        cleaned_df = cleaned_df.withColumn(
            count_as, coalesce(col(attributes_col)["n_dropped"], lit(0)).cast("bigint")
        )
    return cleaned_df.drop(attributes_col, clean_text_col)


def drop_common_lines(
    docs: DataFrame,
    min_length: int = MIN_LINE_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate lines using :func:`build_keep_bitmaps`. Keeps all rows; a text with no lines left becomes empty."""
    bitmaps = materialize(
        build_keep_bitmaps(docs, min_length, min_documents), "keep-bitmaps"
    )
    return apply_keep_bitmaps(docs, bitmaps, count_as)


def decode_bitmap(bitmap: bytes, n_lines: int) -> np.ndarray:
    """Decode a zlib-compressed bitmap (one bit per line, most significant bit first) into a boolean keep mask."""
    return np.unpackbits(
        np.frombuffer(zlib.decompress(bitmap), np.uint8), count=n_lines
    ).astype(bool)


def _encode_bitmap(n_lines: int, dropped: list[int]) -> bytes:
    keep_mask = np.ones(n_lines, bool)
    keep_mask[dropped] = False
    return zlib.compress(np.packbits(keep_mask).tobytes())


def _filter_lines(text: bytes | None, bitmap: bytes | None) -> bytes | None:
    if bitmap is None:
        return None
    lines = text.split(b"\n")
    return b"\n".join(compress(lines, decode_bitmap(bitmap, len(lines))))


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return one row with a digest for each line of at least ``min_length`` code points.

    The digests are materialized because range partitioning reads its input twice.
    """

    def compute_digests(text: bytes) -> list[bytes | None]:
        normalised_lines = map(bytes.strip, text.lower().split(b"\n"))
        return [
            xxhash.xxh3_128_digest(line) if len(line.decode()) >= min_length else None
            for line in normalised_lines
        ]

    texts = docs.select(document_key(), "text")
    hashed_df = materialize(
        with_udf_column(
            texts, "digests", "array<binary>", compute_digests, text_bytes()
        ).drop("text"),
        "lines",
    )
    lines = hashed_df.select("document", size("digests").alias("n_lines"), "digests")
    return lines.selectExpr(
        "document", "n_lines", "posexplode(digests) AS (position, digest)"
    ).dropna(subset="digest")


def _flag_common_lines(
    min_documents: int, lines: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of a sorted batch that are definitely ``dropped``, plus unresolved rows at its boundaries.

    Only the first and last digests can extend into another batch. Each either leaves fewer than ``min_documents``
    documents unresolved, or is known to be ``common`` and leaves one.
    """
    is_new_digest = _differs_from_previous(lines["digest"])
    is_new_document = is_new_digest | np.any(
        [_differs_from_previous(field) for field in lines["document"].flatten()], axis=0
    )
    digest_index = np.cumsum(is_new_digest) - 1
    document_rank = np.cumsum(is_new_document)
    is_common = (np.bincount(digest_index, weights=is_new_document) >= min_documents)[
        digest_index
    ]
    is_dropped = is_common & (
        document_rank > document_rank[is_new_digest][digest_index]
    )
    is_boundary = (digest_index == 0) | (digest_index == digest_index[-1])
    flagged_batch = lines.append_column("common", pa.array(is_common)).append_column(
        "dropped", pa.array(is_dropped)
    )
    yield flagged_batch.filter(is_dropped | is_boundary)


def _differs_from_previous(values: pa.Array) -> np.ndarray:
    codes = pc.dictionary_encode(values, null_encoding="encode").indices.to_numpy()
    return np.diff(codes, prepend=-1) != 0
