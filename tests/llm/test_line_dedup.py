import random

from pyspark.sql.functions import lit, sha2

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_columns_unchanged,
    assert_matches_sql,
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from wattledger.llm.line_dedup import (
    drop_common_lines,
    build_keep_bitmaps,
    decode_bitmap,
)
from wattledger.llm.queries import line_dedup
from wattledger.llm.tables import read_corpus_table

LINE = "é" + "x" * 39


def run_line_dedup(spark, rows):
    return {
        row.doc_id: row.text
        for row in drop_common_lines(make_documents(spark, rows)).collect()
    }


def test_query_matches_reference_sql(spark, data_dir):
    docs = read_corpus_table(spark, data_dir, "documents")
    assert_matches_sql(line_dedup(spark, data_dir), "common_lines", documents=docs)


def test_applies_thresholds_and_normalization_and_keeps_canonical_document(spark):
    line_in_four_docs = "y" * 40
    short_line = LINE[:39]
    rows = [
        (doc_id, f"{line_in_four_docs}\n \t{'é' + 'X' * 39}\r\n{short_line}")
        for doc_id in range(4)
    ]
    rows += [(4, f"{LINE}\n{short_line}\n{LINE}"), (5, LINE.upper())]
    assert run_line_dedup(spark, rows) == dict.fromkeys(
        range(4), f"{line_in_four_docs}\n{short_line}"
    ) | dict(rows[4:])


def test_deduplicates_across_batches_and_partitions(spark, session_settings):
    session_settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(1)
    lines = [f"{LINE}{i}" for i in range(150)]
    weights = [1 / (1 + i) for i in range(150)]
    docs = make_documents(
        spark, [(n, "\n".join(rng.choices(lines, weights, k=6))) for n in range(200)]
    )
    result = drop_common_lines(docs, count_as="n_dropped").select(
        "doc_id",
        lit(6).alias("n_lines"),
        "n_dropped",
        sha2("text", 256).alias("kept_sha256"),
    )
    assert_matches_sql(result, "common_lines", documents=docs)


def test_bitmaps_are_compact_and_exclude_text(spark):
    long_text = "\n".join(LINE if i == 70_000 else str(i) for i in range(100_000))
    bitmaps = build_keep_bitmaps(
        make_documents(
            spark, [(0, long_text), *((doc_id, LINE) for doc_id in range(1, 5))]
        )
    )
    assert bitmaps.columns == ["document", "n_lines", "n_dropped", "keep_bitmap"]
    first, *others = sorted(bitmaps.collect())
    assert len(others) == 3 and len(first.keep_bitmap) < 100
    assert (~decode_bitmap(first.keep_bitmap, first.n_lines)).nonzero()[0].tolist() == [
        70_000
    ]


def test_duplicate_rows_count_once_and_null_ids_rank_last(spark):
    assert set(
        run_line_dedup(spark, [(doc_id, LINE) for doc_id in (1, 1, 2, 3, 4)]).values()
    ) == {LINE}
    result = drop_common_lines(
        make_documents(spark, [(doc_id, LINE) for doc_id in (None, -4, -3, -2, -1, -1)])
    )
    assert_same_rows(
        result.filter("n_chars > 0").select("doc_id", "text"), [(-1, LINE)] * 2
    )


def test_edge_case_rows_are_unchanged(spark):
    docs = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    result = drop_common_lines(docs).collect()
    assert_same_rows(result, docs)
    assert_columns_unchanged(result)
    assert drop_common_lines(make_documents(spark, [])).collect() == []
