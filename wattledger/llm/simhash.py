"""SimHash near-deduplication: group documents whose fingerprints are within a small Hamming distance.

Texts are read once. Fingerprints are deduplicated before the search, which uses the Gray-order index in
:mod:`wattledger.llm.gray_index`. The resulting groups are joined back to the documents with a salted join.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from wattledger.llm.batches import with_udf_column
from wattledger.llm.documents import (
    quoted_column,
    document_key,
    text_bytes,
    unique_column_name,
)
from wattledger.llm.gray_index import CODES_PER_PAGE, build_pages, find_hamming_edges
from wattledger.operators.components import connected_components
from wattledger.operators.joins import salted_join, with_group_totals
from wattledger.operators.ranking import get_top_n_per_group
from wattledger.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 50_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Words are delimited
    by ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is treated as a single shingle,
    and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, int), 0
    while batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    codes_per_page: int = CODES_PER_PAGE,
) -> DataFrame:
    """Add ``keeper``, the group's canonical document, to rows of ``document`` and ``fingerprint``.

    Groups are connected components, with an edge between fingerprints that differ in at most ``max_distance`` bits.
    The canonical document has the smallest id, with nulls last and ties broken by text hash.
    """
    sort_key = struct(col("document.doc_id").isNull().alias("unnamed"), "document")
    codes = fingerprints.groupBy(col("fingerprint").alias("code")).agg(
        F.min(sort_key).alias("first")
    )
    codes = materialize(codes, "distinct-fingerprints")
    components = connected_components(
        find_hamming_edges(build_pages(codes, codes_per_page), max_distance)
    )
    code_components = codes.join(components, col("code") == col("node"), "left")
    code_components = code_components.select(
        "code", "first", coalesce("component", "code").alias("component")
    )
    canonical = with_group_totals(
        code_components, ["component"], "code", keeper=F.min("first")["document"]
    )
    return salted_join(
        fingerprints,
        canonical.selectExpr("code AS fingerprint", "keeper"),
        ["fingerprint"],
        "document",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``document``, :func:`fingerprint` and ``keeper`` (see :func:`group_fingerprints`).

    Null and empty texts have fingerprint 0, which is matched like any other fingerprint.
    """
    fingerprint_fn = partial(fingerprint, shingle_words=shingle_words)
    fingerprints = with_udf_column(
        docs.select(document_key(), "text"),
        "fingerprint",
        "bigint",
        fingerprint_fn,
        text_bytes(),
    )
    return group_fingerprints(
        materialize(fingerprints.drop("text"), "fingerprints"), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return exactly one unchanged row per near-duplicate group, taken from its canonical document.

    If that document has several rows, keep the first when ordered by the columns other than ``text``.
    """
    key_col = unique_column_name(docs, "document")
    rank_col = unique_column_name(docs, "rank")
    canonical = (
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .select(col("keeper").alias(key_col))
        .distinct()
    )
    tiebreaker = struct(
        *(quoted_column(name) for name in docs.columns if name != "text")
    ).cast("string")
    # Match the canonical key's type exactly, including nullability, so the join reuses the deduplication shuffle.
    keyed = docs.withColumn(
        key_col, document_key().cast(canonical.schema[key_col].dataType)
    )
    deduped = get_top_n_per_group(keyed, [key_col], [tiebreaker], 1, rank_col)
    return deduped.join(canonical, key_col, "left_semi").drop(key_col, rank_col)
