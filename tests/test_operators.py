"""Tests for the general-purpose operators against plain Python results and on skewed data."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, spark_partition_id

from tests.builders import table
from tests.compare import assert_same_rows, physical_plan
from wattledger.operators import joins, lookups, partitioning, reshape
from wattledger.operators.deliveries import split_by_arrival
from wattledger.operators.means import (
    compute_distinct_means,
    compute_monthly_distinct_means,
)
from wattledger.operators.ranking import (
    compute_exact_medians,
    add_row_numbers,
    is_evenly_distributed,
    get_top_n_per_group,
)
from wattledger.workspace import materialize

CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, of which a third have key 0 and a few have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 1000 != 1 THEN id % 997 END AS key"
    )


def largest_partition_share(df) -> float:
    sizes = Counter(
        row.partition
        for row in df.withColumn("partition", spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


def test_group_totals_match_window_aggregate(skewed):
    totals = joins.with_group_totals(skewed, ["key"], "id", total=F.sum("id"))
    assert_same_rows(totals, skewed.selectExpr("*", "sum(id) OVER (PARTITION BY key)"))


def test_group_totals_distribute_hot_key_across_partitions(skewed, session_settings):
    session_settings(CLUSTER_CONF)
    assert (
        largest_partition_share(
            joins.with_group_totals(skewed, ["key"], "id", total=F.sum("id"))
        )
        < 0.1
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_balances_partitions(
    spark, skewed, session_settings, how
):
    session_settings(CLUSTER_CONF)
    small_df = spark.range(1500).selectExpr("id % 900 AS key", "id AS fact")
    joined = joins.salted_join(skewed, small_df, ["key"], "id", how)
    assert_same_rows(
        joined, skewed.join(small_df, "key", how).select("id", "key", "fact")
    )
    assert largest_partition_share(joined) < 0.1


def test_small_table_is_broadcast(spark, skewed, session_settings):
    session_settings(CLUSTER_CONF)
    key_counts = joins.broadcast_if_small(skewed.groupBy("key").count())
    assert "BroadcastHashJoin" in physical_plan(skewed.join(key_counts, "key"))


@pytest.mark.parametrize("limit", ["MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"])
def test_large_table_falls_back_to_skew_join_without_losing_rows(
    skewed, session_settings, monkeypatch, limit
):
    monkeypatch.setattr(joins, limit, 100)
    session_settings(
        {
            **CLUSTER_CONF,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    key_counts = skewed.groupBy("key").count()
    joined = skewed.join(joins.broadcast_if_small(key_counts), "key")
    assert_same_rows(joined.collect(), skewed.join(key_counts, "key"))
    assert "Broadcast" not in physical_plan(joined)
    assert "skew=true" in physical_plan(joined)


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    top_rows = get_top_n_per_group(skewed, ["key"], [desc("id")], 2)
    assert [
        (row.id, row.rank)
        for row in top_rows.filter("key = 0").orderBy("rank").collect()
    ] == [(29_997, 1), (29_994, 2)]
    assert "row_number(), 2, Partial" in physical_plan(top_rows)


def test_key_skew_is_detected_before_shuffle(skewed):
    assert not is_evenly_distributed(skewed, ["key"])
    assert is_evenly_distributed(skewed, ["key", "id"])
    assert is_evenly_distributed(skewed.limit(0), ["key"])


def test_bucketed_row_numbers_match_window_function(skewed):
    numbered = add_row_numbers(skewed, ["key"], expr("id DIV 700"), ["id"]).select(
        "id", "position", "group_rows"
    )
    assert_same_rows(
        numbered,
        skewed.selectExpr(
            "id",
            "row_number() OVER (PARTITION BY key ORDER BY id)",
            "count(*) OVER (PARTITION BY key)",
        ),
    )


def test_medians_are_exact_across_group_sizes_and_distributions(spark):
    rng = random.Random(1)
    groups = {
        "one": [4.0],
        "two": [1.0, 2.0],
        None: [3.0, 1.0, 2.0],
        "halves": [0.0] * 20_000 + [1.0] * 20_000,
        "even": [rng.lognormvariate(0, 3) for _ in range(60_000)],
        "odd with ties": [float(rng.randint(0, 5000)) for _ in range(50_001)],
    }
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    medians = compute_exact_medians(
        spark.createDataFrame(rows, "key string, value double"), ["key"], "value"
    )
    assert dict(medians.collect()) == {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_distinct_means_preserve_precision_across_magnitudes(spark):
    readings = {
        0.0: [0.4, -0.1, -0.3, 0.4],
        0.15: [0.1, 0.2],
        1e300: [1e300, 1e300],
        5e-324: [5e-324],
        1 / 3: [1 / 3],
        1.6e308: [1.7e308, 1.5e308],
        2e-200: [1e-200, 3e-200],
        1.0: [1e40, 3.0, -1e40],
        2e12: [3.5e12, 0.5e12],
    }
    df = spark.createDataFrame(
        [(mean, value) for mean in readings for value in readings[mean]],
        ["mean", "value"],
    )
    means = {
        row.mean: row.value for row in compute_distinct_means(df, ["mean"]).collect()
    }
    assert means == pytest.approx({mean: mean for mean in readings}, rel=1e-12, abs=0)
    assert all(means[mean] == mean for mean in (0.0, 0.15, 1e300, 1 / 3, 1.0))


def test_monthly_means_distribute_hot_key_with_duplicates_across_partitions(
    spark, session_settings
):
    session_settings(CLUSTER_CONF)
    yearly_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS plant",
        "id % 20 AS sensor",
        "int(2000 + id % 7) AS year",
        "array_repeat(double(id % 11), 12) AS numbers",
    )
    means = compute_monthly_distinct_means(yearly_df, ["plant", "sensor"])
    assert largest_partition_share(means.filter("plant = 0")) < 0.1
    assert "collect_list(numbers" not in physical_plan(means)


def test_monthly_means_keep_partition_size_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "SOURCE_BYTES_PER_TASK", 8 * 1024)

    def get_max_partition_size(row_count: int) -> float:
        yearly_df = spark.range(row_count, numPartitions=1).selectExpr(
            "xxhash64(id) AS plant",
            "2024 AS year",
            "array_repeat(double(id % 11), 12) AS numbers",
        )
        means = compute_monthly_distinct_means(
            materialize(yearly_df, "year-rows"), ["plant"]
        )
        assert_same_rows(means, yearly_df)
        return row_count * largest_partition_share(means)

    assert get_max_partition_size(40_000) < 1.5 * get_max_partition_size(10_000)


def test_small_or_unknown_size_sources_get_no_extra_partitions(spark, skewed):
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,), (None,)]), "key long"
    )
    for df in (skewed, unknown_size_df, skewed.join(skewed.select("id"), "id")):
        assert "REPARTITION_BY_NUM" not in physical_plan(
            partitioning.repartition_by_source_size(df, "key")
        )


def test_monthly_distinct_means_match_plain_python(spark):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([0, 0, rng.randint(1, 60)]),
            rng.choice([2023, 2024]),
            rng.choice("ab"),
            rng.choices([None, None, 0.0, 10.0, -2.5, rng.random()], k=12),
        )
        for _ in range(300)
    ]
    readings = defaultdict(set)
    labels = defaultdict(set)
    for key, year, label, monthly_values in rows:
        labels[key, year].add(label)
        for month, value in enumerate(monthly_values, 1):
            if value is not None:
                readings[key, date(year, month, 1)].add(value)

    yearly_df = spark.createDataFrame(
        rows, "key int, year int, label string, numbers array<double>"
    )
    assert_same_rows(
        reshape.explode_months(compute_monthly_distinct_means(yearly_df, ["key"])),
        [
            (key, min(labels[key, month.year]), month, statistics.fmean(values))
            for (key, month), values in readings.items()
        ],
    )


def test_pivot_returns_null_for_missing_readings(spark):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    series = spark.createDataFrame(
        [
            (1, january, "a.b", 1.0),
            (1, february, "c", 2.0),
            (1, january, "not asked for", 3.0),
        ],
        "plant_id long, measured_on date, sensor_name string, value double",
    )
    assert_same_rows(
        reshape.pivot_sensors(series, ["a.b", "c"]),
        [(1, january, 1.0, None), (1, february, None, 2.0)],
    )


def test_energy_source_lookups_return_last_match_or_all_matches(spark):
    codes = table(
        spark,
        "energy_codes",
        [(2, "A", "second"), (1, "A", "first"), (3, "B", None), (4, None, "none")],
    )
    df = spark.createDataFrame(
        [("A",), ("B",), ("Z",), (None,)], "energy_source_code string"
    )
    assert_same_rows(
        lookups.decode_energy_source(df, codes).drop("source_group"),
        [("A", "second"), ("B", None), ("Z", None), (None, None)],
    )
    assert_same_rows(
        lookups.join_all_energy_sources(df, codes).drop("source_group"),
        [("A", "first"), ("A", "second"), ("B", None), ("Z", None), (None, "none")],
    )


def test_standardise_state_preserves_unmapped_values(spark):
    df = spark.createDataFrame(
        [("ALD",), ("DUN",), ("ald",), (None,)], "plant_state string"
    )
    assert_same_rows(
        lookups.standardise_state(df, table(spark, "state_names")),
        [("Aldmyre",), ("DUN",), ("ald",), (None,)],
    )


def test_split_by_arrival_orders_batches_and_preserves_all_rows(spark):
    df = spark.range(900).selectExpr(
        "id",
        "TIMESTAMP_NTZ '2025-03-30 02:00:00.5' + make_dt_interval(0, 0, int(id DIV 10)) AS arrived",
    )
    ids_by_batch = [
        sorted(row.id for row in batch.collect())
        for batch in split_by_arrival(df, "arrived", 3)
    ]
    assert sum(ids_by_batch, []) == list(range(900))
    assert [250 < len(batch) < 350 for batch in ids_by_batch] == [True] * 3
    assert [batch.count() for batch in split_by_arrival(df.limit(0), "arrived", 3)] == [
        0
    ]
