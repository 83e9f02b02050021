import base64
import random

import corpus_pipeline
from tests.compare import physical_plan
from tests.llm.corpora import (
    assert_columns_unchanged,
    assert_matches_sql,
    make_documents,
    make_edge_case_rows,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from wattledger.llm.quality import (
    QualityRules,
    fit_compression_bands,
    evaluate_quality,
    filter_by_quality,
)
from wattledger.llm.queries import quality_rules
from wattledger.llm.tables import read_corpus_table


def collect_quality_results(spark, *texts):
    return sorted(evaluate_quality(make_documents(spark, enumerate(texts))).collect())


def make_gibberish(n_words):
    """Generate deliberately meaningless synthetic text for the tests."""
    rng = random.Random(0)
    return " ".join(
        base64.b85encode(rng.randbytes(12)).decode() for _ in range(n_words)
    )


def test_word_statistics_match_reference_sql(spark, data_dir):
    docs = read_corpus_table(spark, data_dir, "documents")
    assert_matches_sql(
        quality_rules(spark, data_dir), "word_statistics", documents=docs
    )


def test_word_statistics_match_hand_computed_values(spark):
    [row] = collect_quality_results(spark, "é# b\n\n \né# b\né# b \n \n" + "x " * 9)
    assert (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    ) == (15, 18, 3, 1, 9)


def test_thresholds_are_inclusive(spark):
    repeated = prose(1, 15)
    rows = collect_quality_results(
        spark,
        prose(2, 19),
        prose(2, 20),
        *(f"{repeated} {prose(3, n_words)} {repeated}" for n_words in (70, 69)),
    )
    assert [row.reason for row in rows] == ["too_short", None, None, "repeated_words"]


def test_compression_bands_reject_text_that_passes_base_rules(spark):
    padded = " ".join(f"{'=' * 60}{i}" for i in range(50))
    rows = collect_quality_results(
        spark,
        padded,
        make_gibberish(200),
        f"{padded} {make_gibberish(200)}",
        prose(1, 1_000),
    )
    assert not any(row.base_failed for row in rows)
    assert [row.reason for row in rows] == [
        "repetitive",
        "incompressible",
        "bad_chunks",
        None,
    ]
    assert [row.kept for row in rows] == [False, False, False, True]


def test_compression_thresholds_depend_on_length():
    rules = QualityRules(bands=((100, 0.6, 1.0), (10_000, 0.2, 0.6)))
    assert [
        tuple(round(limit, 6) for limit in rules.band(length))
        for length in (0, 100, 1_000, 10**9)
    ] == [
        (0.6, 1.0),
        (0.6, 1.0),
        (0.4, 0.8),
        (0.2, 0.6),
    ]


def test_keeps_high_quality_documents_that_pass_base_rules(spark, large_data_dir):
    high_quality_ids = {
        row["doc_id"]
        for row in read_stored_rows(large_data_dir, "labels")
        if row["quality"]
    }
    results = quality_rules(spark, large_data_dir).filter("NOT base_failed").collect()
    assert all(row.kept for row in results if row.doc_id in high_quality_ids)


def test_rejects_most_low_quality_documents_that_pass_base_rules(spark, large_data_dir):
    low_quality_ids = {
        row["doc_id"]
        for row in read_stored_rows(large_data_dir, "labels")
        if not row["quality"]
    }
    results = quality_rules(spark, large_data_dir).filter("NOT base_failed").collect()
    rejected = [not row.kept for row in results if row.doc_id in low_quality_ids]
    long_rejected = [
        not row.kept
        for row in results
        if row.doc_id in low_quality_ids and row.n_chunks > 4
    ]
    assert sum(rejected) > 0.5 * len(rejected) and sum(long_rejected) > 0.95 * len(
        long_rejected
    )
    docs = read_corpus_table(spark, large_data_dir, "documents")
    filtered = (
        corpus_pipeline.apply_quality_rules(spark, docs, large_data_dir)
        .select("doc_id")
        .collect()
    )
    assert {row.doc_id for row in filtered} == {
        row.doc_id for row in results if row.kept
    }


def test_fitted_bands_reject_padding_and_keep_prose_of_any_length_despite_duplicates(
    spark,
):
    # Synthetic text, deliberately corrupted for this test.
    padded = prose(0, 500).replace(" ", " ### ")
    clean = [prose(seed, 100 + 2 * seed) for seed in range(1, 600)] + [
        prose(600, 20),
        prose(601, 300_000),
    ]
    clean.append(f"{prose(603, 60)} {prose(604, 300)} {prose(603, 60)}")
    near_duplicates = [
        f"{prose(602, 250)} {make_gibberish(20)} {i}" for i in range(1_000)
    ]
    docs = make_documents(
        spark, enumerate([*clean, *near_duplicates, *[padded] * 1_000, None, ""])
    )
    assert collect_quality_results(spark, padded)[0].kept
    filtered = (
        filter_by_quality(docs, fit_compression_bands(docs)).select("doc_id").collect()
    )
    assert sorted(row.doc_id for row in filtered) == list(
        range(len(clean) + len(near_duplicates))
    )


def test_insufficient_samples_leave_bands_unchanged(spark):
    assert (
        fit_compression_bands(
            with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
        )
        == QualityRules()
    )
    assert fit_compression_bands(make_documents(spark, [])) == QualityRules()


def test_evaluates_edge_case_rows_independently_without_shuffle(spark):
    docs = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    filtered = filter_by_quality(docs)
    rows = filtered.collect()
    assert filtered.columns == docs.columns
    assert [row.doc_id for row in rows] == [4, 5, 5, 6, 6, None, -(2**63), 2**63 - 1]
    assert_columns_unchanged(rows)
    assert (
        "Exchange" not in physical_plan(filtered)
        and physical_plan(filtered).count("ArrowEvalPython") == 1
    )
    [null_result] = collect_quality_results(spark, None)
    assert (null_result.n_words, null_result.compression_ratio, null_result.reason) == (
        0,
        None,
        "too_short",
    )
    assert evaluate_quality(make_documents(spark, [])).collect() == []
