"""Joins that tolerate key skew.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
which is not the case when rows are joined to their own aggregate. These joins *salt* the join key
instead. The per-key side is replicated only for the salts that a key actually uses, so a hot key is
distributed across the cluster while replication for a rare key is bounded by its row count.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from wattledger.session import get_shuffle_partitions
from wattledger.workspace import materialize

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_SALTS = 4096

SALT = "_salt"
SALTS = "_salts"


def try_collect_for_broadcast(rows: DataFrame) -> DataFrame | None:
    """Collect ``rows`` into a local DataFrame with a broadcast hint, or return None if they exceed a broadcast limit.

    Size is checked on an executor, so rows reach the driver only if they are within both the row and byte limits.
    """
    row = struct("*")
    limited_df = rows.limit(MAX_BROADCAST_ROWS + 1).select(
        row.alias("row"), octet_length(row.cast("string")).alias("size")
    )
    within_limits = (count("*") <= MAX_BROADCAST_ROWS) & (
        coalesce(F.sum("size"), lit(0)) <= MAX_BROADCAST_BYTES
    )
    [[collected_rows]] = (
        limited_df.select(when(within_limits, collect_list("row"))).toArrow().columns
    )
    if not collected_rows.is_valid:
        return None
    return broadcast(
        rows.sparkSession.createDataFrame(
            pa.Table.from_struct_array(collected_rows.values), rows.schema
        )
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Eagerly evaluate one side of a join and add a broadcast hint if it is within the broadcast limits.

    Spark does not know the size of a filtered or aggregated side until it has also shuffled the large
    side. Checking first avoids that shuffle, and the collected rows are reused. A side that exceeds the
    limits is materialized and falls back to a shuffle join, where AQE can split skewed partitions.
    """
    return try_collect_for_broadcast(df) or materialize(df, "join-side")


def add_salt(rows: DataFrame, salt_by: Column | str) -> DataFrame:
    """Add a salt column derived only from ``salt_by``, so it is deterministic across task retries."""
    n_salts = min(get_shuffle_partitions(rows.sparkSession), MAX_SALTS)
    return rows.withColumn(SALT, pmod(xxhash64(salt_by), lit(n_salts)))


def collect_salts() -> Column:
    """Return an aggregate expression that collects a group's distinct salts (at most ``MAX_SALTS``)."""
    return collect_set(SALT).alias(SALTS)


def join_summary(
    salted_df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join salted rows to a per-key summary that includes :func:`collect_salts`, using null-safe key equality."""
    key_aliases = {key: f"_summary_{key}" for key in (*keys, SALT)}
    replicated_df = (
        summary_df.withColumn(SALT, explode(SALTS))
        .drop(SALTS)
        .withColumnsRenamed(key_aliases)
    )
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return salted_df.join(replicated_df, join_condition, how).drop(
        SALT, *key_aliases.values()
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], salt_by: Column | str, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a whole group to one task."""
    rows = add_salt(rows, salt_by)
    summary_df = rows.groupBy(*keys).agg(
        collect_salts(),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return join_summary(rows, summary_df, keys)


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Equi-join on ``keys``, salting ``skewed_df`` by ``salt_by`` to distribute hot keys across partitions."""
    skewed_df = add_salt(skewed_df, salt_by)
    return join_summary(
        skewed_df,
        lookup_df.join(skewed_df.groupBy(*keys).agg(collect_salts()), list(keys)),
        keys,
        how,
    )
