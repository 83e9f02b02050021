"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output
of the previous stage. The first four preserve the input columns; the last adds ``copy``. See ``wattledger.llm``
and the individual operators for how nulls, duplicate rows and extra columns are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from wattledger.llm.decontamination import drop_contaminated
from wattledger.llm.line_dedup import drop_common_lines
from wattledger.llm.mixing import mix_sources
from wattledger.llm.quality import fit_compression_bands, filter_by_quality
from wattledger.llm.simhash import drop_near_duplicates
from wattledger.llm.tables import read_corpus_table
from wattledger.workspace import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that are too short, repetitive or incompressible. Null and empty texts count as too short."""
    return filter_by_quality(docs, fit_compression_bands(docs))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, preserving all rows and updating ``n_chars``."""
    return drop_common_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights. Documents with no words are dropped."""
    return mix_sources(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
