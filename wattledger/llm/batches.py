"""Helpers for running Python UDFs over text in small Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wattledger.functions.columns import prevent_inlining
from wattledger.llm.documents import unique_column_name

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 1024 * 1024


def with_batch_udf_column(
    df: DataFrame,
    name: str,
    return_type: str,
    func: Callable[..., Iterable],
    *inputs: Column | str
) -> DataFrame:
    """Add column ``name`` using an Arrow UDF. ``func`` takes one list per input and returns one result per row.

    Only the input columns are serialised to Python. The UDF is evaluated once, however its result is used downstream.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(func(*(column.to_pylist() for column in columns))), arrow_type
        )

    _limit_batch_size(df.sparkSession)
    return df.withColumn(name, prevent_inlining(arrow_udf(apply, spark_type)(*inputs)))


def with_udf_column(
    df: DataFrame, name: str, return_type: str, func: Callable, *inputs: Column | str
) -> DataFrame:
    """Like :func:`with_batch_udf_column`, but call ``func`` once per row."""
    return with_batch_udf_column(
        df, name, return_type, lambda *columns: map(func, *columns), *inputs
    )


def with_udf_fields(
    df: DataFrame, schema: str, func: Callable, *inputs: Column | str
) -> DataFrame:
    """Like :func:`with_udf_column`, but ``func`` returns a tuple and each field in ``schema`` becomes a column."""
    result_col = unique_column_name(df, "result")
    return flatten_struct(
        with_udf_column(df, result_col, schema, func, *inputs), result_col
    )


def flatten_struct(df: DataFrame, name: str) -> DataFrame:
    """Replace a struct column with one top-level column per field."""
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def map_batches(
    df: DataFrame,
    schema: str,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
) -> DataFrame:
    """Flat-map ``func`` over the non-empty Arrow record batches of ``df``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from func(batch)

    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(apply, schema)


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. Text processing uses many times the input size in memory."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
