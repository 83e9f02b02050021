"""Split a loaded table into batches in arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx


def split_by_arrival(
    df: DataFrame, arrival_col: str, n_batches: int
) -> list[DataFrame]:
    """Split ``df`` into up to ``n_batches`` consecutive batches of similar size, with each row in exactly one.

    Rows with the same arrival time stay in the same batch, so fewer batches may be returned.
    """
    if n_batches < 2:
        return [df]
    # Collect the timestamps as strings to avoid time zone conversion in Python.
    quantiles = percentile_approx(
        arrival_col, [i / n_batches for i in range(1, n_batches)], 100
    ).cast("array<string>")
    arrival_time = col(arrival_col)
    batches = []
    for quantile in sorted(set(df.select(quantiles).first()[0] or ())):
        cutoff = lit(quantile).cast(df.schema[arrival_col].dataType)
        batches.append(df.filter(arrival_time <= cutoff))
        df = df.filter(arrival_time > cutoff)
    return [*batches, df]
