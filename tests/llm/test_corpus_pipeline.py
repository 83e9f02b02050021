from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENT_COLUMNS,
    assert_columns_unchanged,
    make_documents,
    make_edge_case_rows,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from wattledger.workspace import materialize


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    boilerplate = prose(50, 60)
    benchmark_text = max(
        (row["text"] for row in read_stored_rows(data_dir, "benchmark")), key=len
    )
    rows = [(doc_id, f"{boilerplate}\n{prose(doc_id)}") for doc_id in range(20, 24)]
    rows += [
        (19, prose(20)),
        (24, f"{boilerplate}\n{prose(24)}"),
        (25, f"{boilerplate}\n{'spam ' * 99}"),
    ]
    rows += [(26, f"{prose(26)} {benchmark_text}")]
    docs = with_conflicting_columns(make_documents(spark, make_edge_case_rows() + rows))
    columns = docs.columns
    id_counts = Counter(row.doc_id for row in docs.collect())
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.columns == columns
        previous_id_counts = id_counts
        id_counts = Counter(row.doc_id for row in docs.collect())
        dropped_by_stage[name] = previous_id_counts - id_counts
    assert dropped_by_stage == {
        "quality_rules": Counter([1, 2, 3, None, 25]),
        "line_dedup": Counter(),
        "simhash_near_dedup": Counter([5, 20]),
        "benchmark_decontamination": Counter([26]),
    }
    assert [row.doc_id for row in docs.collect() if boilerplate in row.text] == [24]
    mixed_rows = corpus_pipeline.mix_to_weights(spark, docs, data_dir).collect()
    assert sorted(row.copy for row in mixed_rows if row.source is None) == [1, 2, 3]
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    assert_columns_unchanged(mixed_rows)


def test_full_pipeline_has_no_duplicates_except_from_upsampling(spark, data_dir):
    mixed_df = corpus_pipeline.run(spark, data_dir)
    assert mixed_df.columns == [*DOCUMENT_COLUMNS, "copy"]
    rows = mixed_df.collect()
    assert len({(row.text, row.copy) for row in rows}) == len(rows) > 500
    assert {1, 2} <= {row.copy for row in rows} <= {1, 2, 3}
