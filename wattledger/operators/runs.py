"""Identify runs of consecutive rows with unchanged values (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import count_if, lag, struct


def assign_run_ids(
    df: DataFrame, window: WindowSpec, tracked_columns: Sequence[str], run_column: str
) -> DataFrame:
    """Number runs from 1 per window partition, starting a new run when a tracked column changes (null-safe).

    Reduce the input to one row per calendar period first to keep window partitions small.
    """
    state = struct(*tracked_columns)
    is_new_run = ~state.eqNullSafe(lag(state).over(window))
    return df.withColumn(run_column, is_new_run).withColumn(
        run_column, count_if(run_column).over(window).cast("int")
    )
