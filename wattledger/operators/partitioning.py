"""Repartitioning that scales the partition count with the input size.

Adaptive query execution sizes tasks by compressed shuffle bytes and never exceeds the session's shuffle partition
count. That gives too few tasks for a stage that explodes each row into many and then sorts or aggregates them.
"""

import math

from pyspark.sql import DataFrame

from wattledger.session import get_shuffle_partitions
from wattledger.sources.tables import estimate_source_bytes

SOURCE_BYTES_PER_TASK = 4 * 1024 * 1024

# Beyond this, the many small shuffle blocks cost more than letting the tasks grow and spill.
MAX_TASKS = 20_000


def repartition_by_source_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, with one partition per ``SOURCE_BYTES_PER_TASK`` of source table data.

    For small tables and sources of unknown size, Spark chooses the partition count.
    """
    spark = rows.sparkSession
    num_partitions = min(
        math.ceil(estimate_source_bytes(rows) / SOURCE_BYTES_PER_TASK), MAX_TASKS
    )
    if num_partitions <= min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    ):
        return rows.repartition(*keys)
    return rows.repartition(num_partitions, *keys)
