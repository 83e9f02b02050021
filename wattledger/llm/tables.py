"""Reader for the corpus tables, each stored as ``<data_dir>/<name>.parquet``.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
- ``pages``: ``page_id``, ``url``, ``html``
- ``benchmark``: ``item_id``, ``text``
- ``labels``: ``doc_id``, ``quality``, ``toxic``
"""

from pyspark.sql import DataFrame, SparkSession

from wattledger.sources.tables import repartition_to_cores


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir``, keeping any extra columns."""
    return repartition_to_cores(spark.read.parquet(f"{data_dir}/{name}.parquet"))
