"""Validate approximate aggregates against exact results and the audit sample against its stratified design."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

from tests.compare import assert_same_rows, connect_duckdb, fetch_sql_rows
from wattledger.duckdb_sql import load_statement
from wattledger.plans.fleet.capacity import approx_fleet_counts
from wattledger.plans.generation.fuels import approx_generation_quantiles
from wattledger.plans.quality.audit import audit_sample, draw_stratified_sample


def test_fleet_counts_are_within_five_percent(spark, large_data_dir):
    exact_rows = connect_duckdb(large_data_dir).sql(f"""
        SELECT year(report_date) AS report_year, coalesce(stage, 'all'), count(DISTINCT plant_id),
               count(DISTINCT (plant_id, generator_id)), count(DISTINCT entity_id)
        FROM ({load_statement("snapshot_records")})
        WHERE plant_id IS NOT NULL AND generator_id IS NOT NULL AND report_date IS NOT NULL
        GROUP BY report_year, ROLLUP (stage)
    """).fetchall()
    for approx_row, exact_row in zip(
        sorted(approx_fleet_counts(spark, large_data_dir).collect()),
        sorted(exact_rows),
        strict=True,
    ):
        assert approx_row[:2] == exact_row[:2]
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(approx_row[2:], exact_row[2:])
        )


def test_approx_quantiles_are_within_rank_tolerance(spark, large_data_dir):
    groups = connect_duckdb(large_data_dir).sql(f"""
        SELECT mer, year, list(value ORDER BY value) FROM ({load_statement("described_series")})
        WHERE metric = 'Generation' GROUP BY ALL
    """).fetchall()
    for quantile_row, (mer, year, values) in zip(
        sorted(approx_generation_quantiles(spark, large_data_dir).collect()),
        sorted(groups),
        strict=True,
    ):
        assert quantile_row[:3] == (mer, year, len(values))
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), quantile_row[3:]):
            ranks = range(
                bisect_left(values, value - 1e-6) + 1,
                bisect_right(values, value + 1e-6) + 1,
            )
            assert any(
                abs(rank - probability * len(values)) <= 0.01 * len(values) + 1
                for rank in ranks
            )


def test_samples_five_percent_of_plants_per_state(spark, large_data_dir):
    state_by_plant = {
        row[0]: row[3] for row in fetch_sql_rows(large_data_dir, "plant_registry")
    }
    sample = audit_sample(spark, large_data_dir).collect()
    assert len(
        {row.plant_id for row in sample if state_by_plant[row.plant_id] == row.state}
    ) == len(sample)
    assert_same_rows(
        [row[1:] for row in sample],
        [
            (state, n_plants, n_plants / math.ceil(n_plants / 20))
            for state, n_plants in Counter(state_by_plant.values()).items()
            for _ in range(math.ceil(n_plants / 20))
        ],
    )


def test_sample_is_deterministic_per_seed_and_uniform_across_ids(spark):
    plants = spark.range(40_021).selectExpr(
        "id AS plant_id", "IF(id < 40000, 'large', NULL) AS state"
    )
    baseline_ids, repartitioned_ids, other_seed_ids = (
        {row.plant_id for row in draw_stratified_sample(df, seed).collect()}
        for df, seed in [(plants, 1), (plants.repartition(5), 1), (plants, 2)]
    )
    assert baseline_ids == repartitioned_ids
    assert len(baseline_ids & other_seed_ids) < 150
    bucket_counts = Counter(plant_id // 10_000 for plant_id in baseline_ids)
    assert bucket_counts.pop(4) == 2
    assert all(430 < count < 570 for count in bucket_counts.values())
