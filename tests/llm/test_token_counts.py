import os
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql import functions as F
from pyspark.sql.functions import count, raise_error
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_columns_unchanged,
    make_documents,
    make_edge_case_rows,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from wattledger.llm import token_counts as ledgers
from wattledger.llm.queries import token_counts
from wattledger.llm.token_counts import (
    TokenLedger,
    count_tokens,
    deletes,
    to_insert_deltas,
    revisions,
)


def get_vocabulary_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def counts(spark, *rows):
    return spark.createDataFrame(
        list(rows),
        "source string, lang string, tokenizer_version string, n_tokens bigint",
    )


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path))


def test_totals_match_reference_tokenizer_and_reload_is_idempotent(
    spark, data_dir, tmp_path
):
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    n_documents, n_tokens = Counter(), Counter()
    for row in read_stored_rows(data_dir, "documents"):
        n_documents[row["source"], row["lang"]] += 1
        n_tokens[row["source"], row["lang"]] += len(
            tokenizer.encode(row["text"], add_special_tokens=False)
        )
    for _ in range(2):
        totals = token_counts(spark, data_dir, str(tmp_path)).drop("tokenizer_version")
        assert_same_rows(
            totals,
            [(*group, n_documents[group], n_tokens[group]) for group in n_documents],
        )


def test_query_matches_full_recount_after_updates_deletes_and_replay(
    spark, tmp_path, monkeypatch
):
    docs = make_documents(
        spark,
        [
            *make_edge_case_rows(),
            *((doc_id, prose(doc_id)) for doc_id in range(10, 70)),
        ],
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    original_commit = TokenLedger.commit
    commit_results = []
    monkeypatch.setattr(
        TokenLedger,
        "commit",
        lambda *args: commit_results.append(original_commit(*args)),
    )
    totals = token_counts(spark, str(tmp_path), f"{tmp_path}/ledger")
    assert commit_results == [True, True, True, True, False]
    assert_same_rows(
        totals,
        count_tokens(docs)
        .groupBy(*ledgers.GROUP_KEYS)
        .agg(count("*"), F.sum("n_tokens"))
        .collect(),
    )
    update_delta, delete_delta = (
        spark.read.parquet(str(path))
        .selectExpr("sum(n_documents)", "sum(n_tokens)")
        .first()
        for path in sorted(tmp_path.glob("ledger/commits/*/deltas"))[2:]
    )
    assert update_delta[0] == 0 < update_delta[1] and max(delete_delta) < 0


def test_edge_case_token_counts_match_across_vocabulary_formats(spark):
    tokenizer_edge_cases = [
        (7, "<|endoftext|>"),
        (8, " " * 1_200_000 + "end"),
        (9, "ab" * 100_000),
        (10, "x" + "\n" * 20_001),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*make_edge_case_rows(), *tokenizer_edge_cases])
    )
    ranks_result = count_tokens(docs).collect()
    json_result = count_tokens(docs, get_vocabulary_path("byte_bpe_50k.json")).collect()
    assert [row.n_tokens for row in ranks_result] == [
        row.n_tokens for row in json_result
    ]
    assert [row.n_tokens for row in ranks_result[:2]] == [0, 0]
    assert ranks_result[0].tokenizer_version != json_result[0].tokenizer_version
    assert_columns_unchanged(ranks_result)


def test_counts_tokens_with_sentencepiece_model(spark):
    path = get_vocabulary_path("piece_bpe_32k.model")
    [row] = count_tokens(make_documents(spark, [(1, prose(1))]), path).collect()
    assert row.n_tokens == len(
        sentencepiece.SentencePieceProcessor(model_file=path).encode(prose(1))
    )


def test_totals_reflect_inserts_deletes_and_updates(spark, ledger):
    first = ("web", "en", "v1", 10)
    second = ("web", "en", "v1", 5)
    unknown = (None, None, "v1", None)
    assert ledger.totals().collect() == []
    assert ledger.commit(
        "load",
        to_insert_deltas(
            counts(spark, first, first, second, unknown, ("books", "de", "v1", 7))
        ),
    )
    assert ledger.commit("takedown", deletes(counts(spark, ("books", "de", "v1", 7))))
    update_deltas = revisions(
        counts(spark, first, second),
        counts(spark, ("web", "en", "v1", 8), ("web", "en", "v2", 4)),
    )
    assert ledger.commit("revise", update_deltas)
    assert not ledger.commit(
        "takedown", update_deltas.withColumn("n_tokens", raise_error("computed again"))
    )
    assert_same_rows(
        ledger.totals(),
        [
            ("web", "en", "v1", 2, 18),
            ("web", "en", "v2", 1, 4),
            (None, None, "v1", 1, 0),
        ],
    )


def test_failed_commit_is_applied_exactly_once_on_retry(spark, ledger, monkeypatch):
    def fail_move(*_):
        raise OSError("stopped")

    batch = to_insert_deltas(counts(spark, ("web", "en", "v1", 10)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ledgers, "move_folder", fail_move)
        ledger.commit("load", batch)
    assert ledger.totals().collect() == []
    assert [ledger.commit("load", batch), ledger.commit("load", batch)] == [True, False]
    assert_same_rows(ledger.totals(), [("web", "en", "v1", 1, 10)])


def test_commit_rejects_negative_totals_and_records_empty_batch(spark, ledger):
    with pytest.raises(ValueError, match="deletes more"):
        ledger.commit("first", deletes(counts(spark, ("web", "en", "v1", 1))))
    empty_batch = to_insert_deltas(count_tokens(make_documents(spark, [])))
    assert [
        ledger.commit("first", empty_batch),
        ledger.commit("first", empty_batch),
    ] == [True, False]
    assert ledger.totals().collect() == []
