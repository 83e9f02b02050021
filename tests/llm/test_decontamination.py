import numpy as np
import pytest
from pyspark.sql.functions import array_join, sha2, size

from tests.compare import assert_same_rows, physical_plan
from tests.llm.corpora import (
    assert_columns_unchanged,
    assert_matches_sql,
    make_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from wattledger.llm import decontamination
from wattledger.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from wattledger.llm.queries import benchmark_decontamination
from wattledger.llm.tables import read_corpus_table

BENCHMARK_ITEM = prose(100, 20).rstrip(".")
BENCHMARK_NGRAM = " ".join(BENCHMARK_ITEM.split()[:13])


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (9, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (10, BENCHMARK_NGRAM),
        (11, "Zürich 42?"),
        (None, "unlisted"),
        (12, None),
        (13, "..."),
    ]
    return spark.createDataFrame(items, "item_id bigint, text string")


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents(
        spark,
        enumerate(
            [
                f"é😀 {BENCHMARK_ITEM.upper().replace(' ', ' -- ')} é",
                BENCHMARK_NGRAM.rpartition(" ")[0],
                BENCHMARK_NGRAM.rpartition(" ")[2],
                f"{BENCHMARK_NGRAM} {prose(1, 247)}",
                f"{BENCHMARK_NGRAM} {prose(1, 248)}",
                "ZÜRICH 42, zürich_42, unlisted",
                None,
            ]
        ),
    )


def summary(contamination_df):
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def test_query_matches_reference_sql(spark, data_dir):
    tables = {
        name: read_corpus_table(spark, data_dir, name)
        for name in ("documents", "benchmark")
    }
    result_df = benchmark_decontamination(spark, data_dir)
    assert_matches_sql(result_df, "benchmark_overlap", **tables)
    assert not result_df.filter("contaminated").isEmpty()


def test_finds_expected_matches_without_shuffle(docs, benchmark):
    contamination_df = find_contamination(docs, benchmark)
    assert [
        (row.n_hit, row.item_ids, row.contaminated)
        for row in contamination_df.collect()
    ] == [
        (20, ["10", "9"], True),
        (0, [], False),
        (0, [], False),
        (13, ["10", "9"], True),
        (13, ["10", "9"], False),
        (3, ["11"], True),
        (0, [], False),
    ]
    assert "Exchange" not in physical_plan(contamination_df)


def test_ngrams_do_not_cross_document_boundaries(docs, benchmark):
    contamination_df = find_contamination(docs.coalesce(1), benchmark)
    assert_matches_sql(
        summary(contamination_df),
        "benchmark_overlap",
        documents=docs,
        benchmark=benchmark,
    )


def test_matches_are_verified_when_all_hashes_collide(docs, benchmark, monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "_range_hashes",
        lambda values, starts, ends: np.zeros(len(starts), np.uint64),
    )
    contamination_df = find_contamination(docs, benchmark)
    assert_matches_sql(
        summary(contamination_df),
        "benchmark_overlap",
        documents=docs,
        benchmark=benchmark,
    )


def test_result_is_unchanged_when_benchmark_exceeds_broadcast_limit(docs, benchmark):
    assert_same_rows(
        find_contamination(docs, benchmark, max_broadcast_bytes=500),
        find_contamination(docs, benchmark),
    )


def test_span_removal_uses_code_point_offsets(docs, benchmark):
    rows = remove_contaminated_spans(docs, benchmark).collect()
    assert [(row.text, row.n_chars) for row in (rows[0], rows[5], rows[6])] == [
        ("é😀  é", 5),
        ("ZÜRICH 42, ", 11),
        (None, None),
    ]


def test_drops_contaminated_rows_and_keeps_edge_case_rows(spark, benchmark):
    clean_df = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    input_df = clean_df.union(
        with_conflicting_columns(
            make_documents(spark, [(5, BENCHMARK_ITEM), (None, BENCHMARK_ITEM)])
        )
    )
    result_rows = drop_contaminated(
        input_df, with_conflicting_columns(benchmark)
    ).collect()
    assert_same_rows(result_rows, clean_df)
    assert_columns_unchanged(result_rows)


def test_handles_empty_tables(spark, docs, benchmark):
    assert drop_contaminated(make_documents(spark, []), benchmark).collect() == []
    assert_same_rows(drop_contaminated(docs, benchmark.limit(0)), docs)
