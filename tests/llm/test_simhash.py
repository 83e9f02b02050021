import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, xxhash64

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_columns_unchanged,
    make_documents,
    make_edge_case_rows,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.recording import shuffles
from wattledger.llm.gray_index import build_pages, gray_rank, find_candidate_page_pairs
from wattledger.llm.queries import simhash_near_dedup
from wattledger.llm.simhash import drop_near_duplicates, fingerprint, group_fingerprints


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def groups_by_brute_force(codes, max_distance=3):
    """Return the smallest index in each fingerprint's connected component."""
    codes = np.array(codes, np.uint64)
    adjacency = np.bitwise_count(codes[:, None] ^ codes) <= max_distance
    labels = np.arange(len(codes))
    while (
        (min_labels := np.where(adjacency, labels, len(codes)).min(axis=1)) != labels
    ).any():
        labels = min_labels[min_labels]
    return labels.tolist()


def to_signed_int64(code):
    return code - (code >> 63 << 64)


@given(st.text("aAbÉé😀 \t\n\x0b\x1c ", max_size=30))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) == to_signed_int64(reference_fingerprint(text))


def test_fingerprint_counts_all_shingles_in_long_text():
    text = "same " * 70_000 + prose(1, 60_000)
    assert fingerprint(text.encode()) == to_signed_int64(reference_fingerprint(text))


def test_query_matches_brute_force(spark, data_dir, tmp_path):
    rows = read_stored_rows(data_dir, "documents")
    rows += [
        row | {"doc_id": -1 - row["doc_id"], "text": f"{row['text']} edited"}
        for row in rows[:300]
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    docs = sorted((row["doc_id"], reference_fingerprint(row["text"])) for row in rows)
    groups = groups_by_brute_force([code for _, code in docs])
    assert len(set(groups)) < len({code for _, code in docs})
    expected = [
        (doc_id, f"{code:016x}", docs[group][0])
        for (doc_id, code), group in zip(docs, groups)
    ]
    assert_same_rows(simhash_near_dedup(spark, str(tmp_path)), expected)


def test_gray_rank_inverts_gray_code(spark):
    ranks = spark.range(500).select(xxhash64("id").alias("rank"))
    assert ranks.filter(
        gray_rank(expr("rank ^ shiftrightunsigned(rank, 1)")) != col("rank")
    ).isEmpty()


@pytest.mark.parametrize("page_codes, max_distance", [(7, 3), (500, 4)])
def test_index_matches_brute_force_on_chains_and_dense_cluster(
    spark, page_codes, max_distance
):
    rng = random.Random(page_codes)
    codes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    for _ in range(1_200):
        base_code = codes[2] if rng.random() < 0.4 else rng.choice(codes)
        codes.append(
            base_code
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
    fingerprints = spark.createDataFrame(
        [((doc_id, 0), to_signed_int64(code)) for doc_id, code in enumerate(codes)],
        "document struct<doc_id: bigint, text_hash: bigint>, fingerprint bigint",
    )
    grouped = group_fingerprints(fingerprints, max_distance, page_codes)
    canonical_ids = grouped.selectExpr("document.doc_id", "keeper.doc_id AS keeper")
    assert_same_rows(
        canonical_ids, enumerate(groups_by_brute_force(codes, max_distance))
    )


def test_upper_index_levels_prune_most_page_pairs(spark):
    pages = build_pages(
        spark.range(20_000).select(xxhash64("id").alias("code")), page_codes=20
    )
    assert (
        pages.count() >= 2_000
        and find_candidate_page_pairs(pages, 3).count() < 15 * pages.count()
    )


def test_keeps_one_row_per_group_and_shuffles_text_once(spark, session_settings):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edited = prose(4, 60_000).replace(".", "!", 1)
    docs = with_conflicting_columns(
        make_documents(
            spark, [*make_edge_case_rows(), (9, edited), (10, prose(8).upper())]
        )
    )
    deduplicated = drop_near_duplicates(docs)
    assert sum("text" in columns for columns in shuffles(deduplicated)) == 1
    rows = deduplicated.collect()
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in rows) == [
        -(2**63),
        1,
        4,
        5,
        6,
        6,
        10,
        2**63 - 1,
    ]
    assert_columns_unchanged(rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
