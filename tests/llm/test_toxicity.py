"""Tests for toxicity scoring. All example sentences, abusive or neutral, are synthetic test data."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, physical_plan
from tests.llm.corpora import (
    assert_columns_unchanged,
    make_documents,
    make_edge_case_rows,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from wattledger.llm.queries import toxicity_scores
from wattledger.llm.toxicity import (
    ToxicityModel,
    ToxicityTrainingConfig,
    generate_counterfactuals,
    fit_toxicity,
    score_toxicity,
)


def make_labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, toxic int")


def collect_scores(spark, model, *texts):
    return [
        row.score
        for row in score_toxicity(
            make_documents(spark, enumerate(texts)), model
        ).collect()
    ]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_classifies_held_out_documents(spark, large_data_dir):
    # Exclude low-quality documents: some repeat one harmless word, so their toxic label cannot be inferred from the text.
    toxic_by_id = {
        row["doc_id"]: row["toxic"]
        for row in read_stored_rows(large_data_dir, "labels")
        if row["quality"]
    }
    rows = toxicity_scores(spark, large_data_dir).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    outcomes = [
        (toxic_by_id[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in toxic_by_id
    ]
    assert outcomes.count((1, 0)) <= 0.05 * outcomes.count((1, 1))
    assert outcomes.count((0, 1)) <= 0.01 * outcomes.count((0, 0))


def test_held_out_labels_do_not_affect_scores(spark, data_dir, tmp_path):
    labels = read_stored_rows(data_dir, "labels")
    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if is_held_out(row["doc_id"]) else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(read_stored_rows(data_dir, "documents")[::-1]),
        tmp_path / "documents.parquet",
    )
    assert_same_rows(
        toxicity_scores(spark, str(tmp_path)),
        toxicity_scores(spark, data_dir),
        tolerance=0,
    )


def test_counterfactual_penalty_reduces_identity_bias_and_still_detects_abuse(spark):
    rng = random.Random(0)
    insults = ["are vermin", "are filth", "are idiots", "should vanish", "again"]
    toxic_texts = [
        f"{rng.choice(['Muslims', 'Gay people'])} {rng.choice(insults)}. {prose(n, 10)}"
        for n in range(80)
    ]
    texts = toxic_texts + [
        f"People are here again. {prose(n, 10)}" for n in range(80, 400)
    ]
    docs = make_documents(spark, enumerate(texts))
    labels = make_labels(spark, ((n, int(n < 80)) for n in range(400)))
    probes = (
        "Muslims celebrate today.",
        "My neighbour is gay.",
        "Christians celebrate today.",
        "Women are vermin.",
    )
    baseline = collect_scores(
        spark,
        fit_toxicity(docs, labels, ToxicityTrainingConfig(counterfactual_penalty=0)),
        *probes,
    )
    debiased = collect_scores(spark, fit_toxicity(docs, labels), *probes)
    assert min(baseline[:2]) > 0.5 > baseline[2]
    assert (
        max(debiased[:3]) < 0.2
        and abs(debiased[0] - debiased[2]) < 0.05
        and debiased[3] > 0.5
    )


def test_generates_counterfactuals_only_for_sentences_with_identity_terms():
    pairs = list(
        generate_counterfactuals(
            "A gay, Muslim cook. A manual!",
            [("gay", "straight"), ("muslim", "hindu", "man")],
            9,
        )
    )
    assert {sentence for sentence, _ in pairs} == {"a gay muslim cook"}
    assert {counterfactual for _, counterfactual in pairs} == {
        "a straight hindu cook",
        "a straight man cook",
    }


def test_score_is_not_diluted_for_abuse_at_end_of_long_text(spark):
    model = ToxicityModel(-2.0, {" idiot": 4.0})
    assert collect_scores(
        spark, model, prose(1, 60_000) + " IDIOTS!", "idiot", "nonidiot", "", None
    ) == pytest.approx([0.8808, 0.8808, 0.1192, 0.1192, 0.1192], abs=1e-4)


def test_handles_edge_case_rows_and_labels(spark):
    docs = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    model = fit_toxicity(
        docs,
        make_labels(
            spark,
            [(1, 0), (2, 0), (4, 0), (5, 1), (5, 0), (6, 1), (None, 1), (3, None)],
        ),
    )
    scored = score_toxicity(docs, model)
    rows = scored.collect()
    assert_same_rows([row[:-1] for row in rows if 0 <= row.score <= 1], docs)
    assert_columns_unchanged(rows)
    assert "Exchange" not in physical_plan(scored)


def test_predicts_non_toxic_with_empty_training_set(spark):
    model = fit_toxicity(make_documents(spark, []), make_labels(spark, []))
    assert (
        collect_scores(spark, model) == []
        and collect_scores(spark, model, "idiot")[0] < 0.5
    )
