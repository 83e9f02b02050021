import math
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import avg, expr

from tests.compare import assert_same_rows, physical_plan
from tests.llm.corpora import (
    assert_columns_unchanged,
    make_documents,
    make_edge_case_rows,
    read_stored_rows,
    with_conflicting_columns,
)
from wattledger import workspace
from wattledger.llm import mixing
from wattledger.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from wattledger.llm.queries import source_mixing


def compute_expected_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        size_per_weight = (sum(source_sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sources if s not in capped
        )
        targets = {
            source: weights[source] * size_per_weight for source in sources
        } | capped
        if not (
            newly_capped := {
                s: 3.0 * size
                for s, size in source_sizes.items()
                if targets[s] > 3 * size
            }
        ):
            return targets
        capped |= newly_capped


def make_document_sizes(spark, n_documents, source_expr, size_expr):
    return spark.range(n_documents).selectExpr(
        "struct(id AS doc_id, 0L AS text_hash) AS document",
        f"string({source_expr}) AS source",
        f"{size_expr} AS size",
        "1L AS n_rows",
    )


def test_each_source_is_within_one_document_of_target(spark, data_dir):
    docs_by_id = {row["doc_id"]: row for row in read_stored_rows(data_dir, "documents")}
    rows_by_source = defaultdict(list)
    for row in source_mixing(spark, data_dir).collect():
        document = docs_by_id.pop(row.doc_id)
        assert (
            row.size == len(document["text"].encode().split())
            and row.taken == row.copies * row.size
        )
        assert row.copies in (
            math.floor(row.target / row.source_size),
            math.ceil(row.target / row.source_size),
        )
        rows_by_source[document["source"]].append(row)
    assert not docs_by_id
    for source, target in compute_expected_targets(
        {s: sum(r.size for r in rows) for s, rows in rows_by_source.items()}
    ).items():
        rows = rows_by_source[source]
        assert rows[0].target == pytest.approx(target)
        assert abs(sum(row.taken for row in rows) - target) < max(
            row.size for row in rows
        )


def test_excess_is_redistributed_and_sources_sort_by_code_point(spark):
    word_counts = {"B": 1, "a": 50, "b": 0, "￿": 140, "😀": 2_000, None: 10}
    sizes = compute_document_sizes(
        make_documents(
            spark, [(1, "w " * count, source) for source, count in word_counts.items()]
        )
    )
    targets = compute_source_targets(sizes, assign_cyclic_weights(sizes)).select(
        "source", "target"
    )
    assert_same_rows(targets, compute_expected_targets(word_counts).items())


def test_weights_cycle_across_partitions(spark, session_settings):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    weights = assign_cyclic_weights(
        make_document_sizes(spark, 1_000, "1000 + id", "1L")
    )
    assert_same_rows(
        weights, [(str(1000 + i), (5.0, 2.0, 1.0)[i % 3]) for i in range(1_000)]
    )


def test_sampling_is_not_biased_by_document_size(spark):
    sizes = make_document_sizes(spark, 24_000, "id DIV 6", "bigint(pow(3, id % 6))")
    targets = compute_source_targets(
        sizes, assign_cyclic_weights(sizes, [1]), share=1.3
    )
    mean_copies = (
        plan_mix(sizes, targets, fan_in=2).groupBy("size").agg(avg("copies")).collect()
    )
    assert [mean for _, mean in mean_copies] == pytest.approx([1.3] * 6, abs=0.025)


def test_tree_rounding_handles_skew_and_is_deterministic(spark):
    sizes = make_document_sizes(
        spark, 9_000, "IF(id % 3 = 0, 0, id % 50)", "1 + id % 7"
    )
    targets = compute_source_targets(sizes, assign_cyclic_weights(sizes))
    plan = plan_mix(sizes, targets, fan_in=16)
    rounding_errors = plan.groupBy("source").agg(
        expr("abs(sum(size * copies) - max(target)) AS miss")
    )
    assert rounding_errors.where("miss >= 7").isEmpty()
    assert_same_rows(
        plan_mix(sizes.repartition(5), targets, fan_in=16), plan, tolerance=0
    )
    assert not plan_mix(sizes, targets, seed=1).exceptAll(plan).isEmpty()


def test_mixes_edge_case_rows_without_python_udfs(spark, monkeypatch):
    plans = []

    def record_and_materialize(df, label):
        plans.append(physical_plan(df))
        return workspace.materialize(df, label)

    monkeypatch.setattr(mixing, "materialize", record_and_materialize)
    docs = with_conflicting_columns(
        make_documents(spark, [*make_edge_case_rows(), (7, "not wanted", "unlisted")])
    )
    weights = spark.createDataFrame(
        [("web", 1.0), (None, 1.0)], "source string, weight double"
    )
    mixed = mix_sources(docs, weights, share=10, max_copies=2)
    rows = mixed.collect()
    eligible_docs = docs.where(
        r"text RLIKE '\\S' AND source IS DISTINCT FROM 'unlisted'"
    )
    assert_same_rows(
        rows, eligible_docs.withColumn("copy", expr("explode(array(1, 2))"))
    )
    assert_columns_unchanged(rows)
    assert not re.search(
        "Python|Arrow|Pandas", " ".join([*plans, physical_plan(mixed)])
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_words_returns_empty_mix(spark, rows):
    assert mix_sources(make_documents(spark, rows)).collect() == []
