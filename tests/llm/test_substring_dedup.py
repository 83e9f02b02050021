import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_columns_unchanged,
    make_documents,
    make_edge_case_rows,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from wattledger.llm.queries import substring_dedup
from wattledger.llm.substring_dedup import (
    UNIT_DELIMITERS,
    normalise,
    remove_repeated_passages,
    split_units,
)


def run_substring_dedup(spark, rows, **kwargs):
    return {
        row.doc_id: row.text
        for row in remove_repeated_passages(
            make_documents(spark, rows), **kwargs
        ).collect()
    }


@given(st.text("ab.!\n\r 。", max_size=400), st.sampled_from(sorted(UNIT_DELIMITERS)))
def test_split_units_covers_entire_text(text, unit):
    assert "".join(text[start:end] for start, end in split_units(text, unit)) == text


def test_query_matches_sequential_dedup_in_id_order(spark, data_dir):
    seen, expected = set(), []
    for document in sorted(
        read_stored_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        text, runs = document["text"], []
        for start, end in split_units(text, "sentence"):
            if (key := normalise(text[start:end])) in seen:
                runs.append(
                    (runs.pop()[0] if runs and runs[-1][1] == start else start, end)
                )
            seen.add(key)
        spans = [
            (start, end) for start, end in runs if len(text[start:end].split()) >= 25
        ]
        for start, end in reversed(spans):
            text = text[:start] + text[end:]
        expected.append(
            (
                document["doc_id"],
                text,
                [{"start": start, "end": end} for start, end in spans],
            )
        )
    assert any(spans for _, _, spans in expected)
    assert_same_rows(
        substring_dedup(spark, data_dir).select("doc_id", "text", "removed_spans"),
        expected,
    )


@pytest.mark.parametrize("passage", [prose(0, 60), prose(0, 60).replace(".", "")])
def test_inline_duplicate_passage_is_kept_only_in_first_document(spark, passage):
    rows = [
        (n, f"{prose(n, 33)[:-1]} {passage} {prose(100 + n)}") for n in range(1, 40)
    ]
    result = sorted(remove_repeated_passages(make_documents(spark, rows)).collect())
    assert result[0].text == rows[0][1]
    for row, (_, text) in zip(result[1:], rows[1:]):
        [(start, end)] = row.removed_spans
        assert text[start:end].strip() in passage and row.n_removed_words >= 40
        assert (
            row.text == text[:start] + text[end:]
            and row.n_chars == len(text) - row.n_removed_chars
        )


@pytest.mark.parametrize("sentence_words", [7, 30, 1_000])
def test_detects_all_duplicate_passages_over_fifty_words(spark, sentence_words):
    rng = random.Random(sentence_words)

    def make_text(prefix: str, n_words: int, period: int) -> str:
        suffixes = rng.choices((".", ""), (1, sentence_words), k=n_words)
        return " ".join(
            f"{prefix}x{i % period}{suffix}" for i, suffix in enumerate(suffixes)
        )

    passages = [
        make_text(f"p{n}", 51, period=rng.choice((1, 2, 5, 51))) for n in range(200)
    ]
    rows = [
        (
            n,
            f"{make_text(f'a{n}', rng.randrange(40), 40)} {passage} {make_text(f'z{n}', rng.randrange(40), 40)}",
        )
        for n, passage in enumerate(passages * 2)
    ]
    duplicates = (
        remove_repeated_passages(make_documents(spark, rows))
        .filter(col("doc_id") >= len(passages))
        .collect()
    )
    assert len(duplicates) == len(passages)
    for row in duplicates:
        [(start, end)] = row.removed_spans
        assert (
            rows[row.doc_id][1][start:end].strip()
            in passages[row.doc_id - len(passages)]
        )


def test_lines_and_paragraphs_are_normalized_before_comparison(spark):
    rows = [
        (1, "One ﬁne  day\nTwo\n\nThree"),
        (2, "ONE fine day\nFour\n\nthree\n\nFour"),
    ]
    assert run_substring_dedup(spark, rows, unit="line", min_words=1) == {
        1: rows[0][1],
        2: "Four\n\n",
    }
    assert run_substring_dedup(spark, rows, unit="paragraph", min_words=1) == {
        1: rows[0][1],
        2: "ONE fine day\nFour\n\nFour",
    }


def test_keeps_passages_below_min_words(spark):
    rows = [(1, prose(1, 24)), (2, prose(1, 24)), (3, prose(2, 25)), (4, prose(2, 25))]
    assert run_substring_dedup(spark, rows) == dict(rows) | {4: ""}


def test_prioritizes_by_rank_then_id_with_nulls_last(spark):
    rows = [
        (None, prose(1), "books"),
        (1, prose(1), "web"),
        (2, prose(1), "books"),
        (0, prose(1), None),
    ]
    assert run_substring_dedup(spark, rows, rank=col("source")) == {
        None: "",
        1: "",
        2: prose(1),
        0: "",
    }


def test_edge_case_rows_are_unchanged(spark):
    docs = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    result = remove_repeated_passages(docs).collect()
    assert_same_rows([row[:-3] for row in result], docs)
    assert_columns_unchanged(result)
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []
