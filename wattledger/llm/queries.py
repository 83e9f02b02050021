"""Queries that run each operator on a directory of corpus tables with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    explode,
    expr,
    length,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    sha2,
    size,
    split,
    when,
    xxhash64,
)

from wattledger.llm.decontamination import find_contamination
from wattledger.llm.html_extraction import extract_main_text, fit_content_model
from wattledger.llm.line_dedup import drop_common_lines
from wattledger.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    plan_mix,
    compute_source_targets,
)
from wattledger.llm.quality import fit_compression_bands, evaluate_quality
from wattledger.llm.simhash import find_near_duplicate_groups
from wattledger.llm.starter_credentials import generate_starter_credentials
from wattledger.llm.starter_pages import generate_starter_pages
from wattledger.llm.substring_dedup import remove_repeated_passages
from wattledger.llm.tables import read_corpus_table
from wattledger.llm.token_counts import (
    TokenLedger,
    count_tokens,
    deletes,
    to_insert_deltas,
    revisions,
)
from wattledger.llm.toxicity import fit_toxicity, score_toxicity
from wattledger.workspace import new_working_path


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document, and report their positions."""
    return remove_repeated_passages(_read_texts(spark, data_dir))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(_read_texts(spark, data_dir)).select(
        "document.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("keeper.doc_id").alias("component_id"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, ledger_folder: str | None = None
) -> DataFrame:
    """Commit the documents' token counts to a ledger (a new one by default) and return its totals.

    The table is loaded in two halves. One tenth is first inserted with half its text and then revised, another tenth
    is inserted with both halves and deleted once, and one batch is replayed. The totals still match a full recount.
    Batch ids are derived from ``data_dir``, so reloading the same directory is idempotent.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    bucket = pmod(xxhash64("doc_id"), lit(10))
    revised = docs.filter(bucket == 0)
    duplicated = docs.filter(bucket == 4)
    draft_text = when(bucket == 0, expr("left(text, length(text) div 2)")).otherwise(
        col("text")
    )
    second_half = (
        "second-half",
        to_insert_deltas(count_tokens(docs.filter(bucket >= 4))),
    )
    batches = [
        (
            "first-half",
            to_insert_deltas(
                count_tokens(docs.filter(bucket <= 4).withColumn("text", draft_text))
            ),
        ),
        second_half,
        (
            "revisions",
            revisions(
                count_tokens(revised.withColumn("text", draft_text)),
                count_tokens(revised),
            ),
        ),
        ("deletes", deletes(count_tokens(duplicated))),
        second_half,
    ]
    ledger = TokenLedger(
        spark, ledger_folder or new_working_path(spark, "token-ledger")
    )
    for name, deltas in batches:
        ledger.commit(f"{data_dir}#{name}", deltas)
    return ledger.totals()


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, with a count and digest of the matching benchmark items."""
    return find_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using a model fitted on the starter pages."""
    pages = extract_main_text(
        read_corpus_table(spark, data_dir, "pages"),
        fit_content_model(generate_starter_pages(spark)),
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels for a fifth of the ids are held out from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = _read_texts(spark, data_dir)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, compression metrics and filter result, using corpus-fitted bands."""
    docs = _read_texts(spark, data_dir)
    return evaluate_quality(docs, fit_compression_bands(docs)).drop("text")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    sizes = compute_document_sizes(read_corpus_table(spark, data_dir, "documents"))
    plan = plan_mix(sizes, compute_source_targets(sizes, assign_cyclic_weights(sizes)))
    exploded = plan.withColumn("row", explode(sequence(lit(1), "n_rows")))
    return exploded.selectExpr(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, with a digest of the remaining text."""
    deduped = drop_common_lines(
        _read_texts(spark, data_dir).withColumn("n_lines", _count_lines()),
        count_as="n_dropped",
    )
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        _sha256(coalesce("text", lit(""))).alias("kept_sha256"),
    )


QUERIES = {
    query.__name__: query
    for query in (
        substring_dedup,
        simhash_near_dedup,
        token_counts,
        benchmark_decontamination,
        html_extraction,
        toxicity_scores,
        quality_rules,
        source_mixing,
        line_dedup,
    )
}


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _count_lines() -> Column:
    return size(split(coalesce("text", lit("")), "\n")).cast("bigint")


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
