"""Tests for model accuracy on held-out data, data leakage and determinism."""

import statistics
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.builders import (
    SOLAR_GENERATION_SERIES,
    make_production_row,
    make_snapshot_row,
    table,
    write_tables,
)
from tests.compare import assert_same_rows, fetch_sql_rows
from wattledger.plans.inventory.reports import build_listings, load_listings
from wattledger.plans.models import cancellation, forecast, prime_mover, seasonal_types
from wattledger.plans.production.releases import load_current_rows
from wattledger.sources.tables import read_table

OUTPUT_SCHEMA = "plant_id long, measured_on date, net_mwh double"
PROFILES_SCHEMA = "plant_id long, month int, mean_share double"


def test_forecast_outperforms_prior_year_baseline(spark, large_data_dir):
    forecasts = forecast.forecast_generation(spark, large_data_dir).toPandas()
    assert np.isfinite(forecasts.forecast_mwh).all()
    scored = forecasts[(forecasts.actual_mwh > 0) & forecasts.baseline_mwh.notna()]
    model_error, baseline_error = (
        (
            (scored[prediction_column] - scored.actual_mwh).abs() / scored.actual_mwh
        ).median()
        for prediction_column in ("forecast_mwh", "baseline_mwh")
    )
    assert len(scored) >= 500
    assert model_error <= 0.95 * baseline_error


@pytest.mark.parametrize("actual", [1.0, 1e9])
def test_forecast_ignores_test_year_actuals_and_extreme_outlier(spark, actual):
    def make_history(plant_id: int, mwh_fn, first_month: int = 1) -> list[tuple]:
        return [
            (plant_id, date(year, month, 1), mwh_fn(year, month))
            for year in (2021, 2022, 2023)
            for month in range(first_month, 13)
        ]

    generation = spark.createDataFrame(
        [
            *make_history(
                1,
                lambda year, month: 100.0
                * month
                * (1000 if (year, month) == (2023, 12) else 1),
            ),
            *make_history(2, lambda year, month: -3.0),
            *make_history(3, lambda year, month: 50.0, first_month=5),
            *make_history(4, lambda year, month: 50.0, first_month=5)[1:],
            (1, date(2025, 12, 1), actual),
            *((plant_id, date(2025, 1, 1), actual) for plant_id in (2, 3, 4)),
        ],
        OUTPUT_SCHEMA,
    )
    assert_same_rows(
        forecast.backtest_latest_year(generation).drop("measured_on"),
        [
            (1, actual, 1_200_000.0, 1200.0),
            (2, actual, -3.0, -3.0),
            (3, actual, None, 50.0),
        ],
    )


def test_cancellation_risk_meets_minimum_auc_on_held_out_projects(
    spark, large_data_dir
):
    projects = cancellation.cancellation_risk(spark, large_data_dir).collect()
    assert all(
        0 <= project.risk <= 1 and project.held_out == (project.plant_id % 3 == 0)
        for project in projects
    )
    positives, negatives = (
        [p.risk for p in projects if p.held_out and p.canceled == label]
        for label in (True, False)
    )
    assert (
        statistics.fmean(
            (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
        )
        >= 0.6
    )


def test_cancellation_risk_does_not_leak_future_data_from_held_out_plants(
    spark, data_dir
):
    def compute_risks(listings):
        return cancellation.score_projects(
            cancellation.build_project_dataset(listings, date(2024, 1, 1))
        ).drop("canceled")

    all_listings = load_listings(spark, data_dir)
    assert_same_rows(
        compute_risks(all_listings),
        compute_risks(
            all_listings.where(
                "plant_id % 3 != 0 OR report_date <= '2024-01-01'"
            ).repartition(5)
        ),
    )


def test_projects_are_scored_with_insufficient_training_data(spark):
    snapshots = table(
        spark,
        "generator_snapshots",
        [
            make_snapshot_row(
                3, "A", "january 2024", "_planned", nameplate_capacity_mw=None
            ),
            make_snapshot_row(3, "A", "may 2024", "_cancel"),
            make_snapshot_row(3, "A", "june 2024", "_planned"),
            make_snapshot_row(4, "A", "may 2023", "_cancel"),
            make_snapshot_row(4, "A", "january 2024", "_planned"),
            make_snapshot_row(5, "A", "december 2023", "_planned"),
            make_snapshot_row(5, "A", "january 2024"),
        ],
    )
    projects = cancellation.build_project_dataset(
        build_listings(snapshots), date(2024, 1, 1)
    )
    assert_same_rows(
        cancellation.score_projects(projects),
        [(3, "A", True, True, 1 / 3), (4, "A", False, False, 1 / 3)],
    )


def test_mover_imputation_outperforms_per_fuel_mode_baseline(spark, large_data_dir):
    predictions = (
        prime_mover.infer_prime_mover(spark, large_data_dir)
        .toPandas()
        .set_index("record_id")
    )
    reports = (
        load_current_rows(spark, large_data_dir)
        .where("plant_id IS NOT NULL")
        .selectExpr(
            "record_id",
            "plant_id",
            "coalesce(reported_fuel_type_code, '') AS fuel",
            "reported_prime_mover AS mover",
        )
        .distinct()
        .toPandas()
        .set_index("record_id")
    )
    descriptions = {
        row.code: row.description
        for row in read_table(spark, large_data_dir, "mover_codes")
        .orderBy("ordinal")
        .collect()
    }
    train_mask = reports.mover.isin(
        [code for code in descriptions if code and descriptions[code]]
    ) & (reports.plant_id % 5 != 0)
    assert sorted(predictions.index) == sorted(reports.index[~train_mask])
    assert set(predictions.predicted_mover) <= set(reports.mover[train_mask])

    labelled = predictions.dropna(subset="known_mover")
    baseline = reports.fuel[labelled.index].map(
        reports[train_mask].groupby("fuel").mover.agg(lambda movers: movers.mode()[0])
    )
    assert (labelled.predicted_mover != labelled.known_mover).sum() <= 0.7 * (
        baseline != labelled.known_mover
    ).sum()


def test_mover_imputation_is_independent_of_held_out_labels_and_partitioning(
    spark, data_dir
):
    reports = load_current_rows(spark, data_dir)
    codes = read_table(spark, data_dir, "mover_codes")
    masked_reports = reports.withColumn(
        "reported_prime_mover", expr("IF(plant_id % 5 = 0, NULL, reported_prime_mover)")
    ).repartition(5)
    assert_same_rows(
        *(
            prime_mover.impute_movers(df, codes).drop("known_mover")
            for df in (reports, masked_reports)
        )
    )


@pytest.mark.parametrize(
    "training, mover", [([make_production_row(1)], "PV"), ([], None)]
)
def test_row_with_unseen_codes_is_imputed_if_training_data_exists(
    spark, training, mover
):
    reports = table(
        spark,
        "production_reports",
        [*training, make_production_row(2, codes=("new", "??", None))],
    )
    assert_same_rows(
        prime_mover.impute_movers(reports, table(spark, "mover_codes")).drop(
            "record_id"
        ),
        [(2, None, mover)],
    )


def test_recovers_only_readings_dropped_for_unknown_mover(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        production_reports=[
            make_production_row(1, netgen_jan="1"),
            make_production_row(5, netgen_jan="2"),
            make_production_row(2, codes=("SUN", "??", "SUN"), netgen_jan="3"),
            make_production_row(3, codes=("??", None, "SUN"), netgen_jan="4"),
        ],
    )
    assert_same_rows(
        prime_mover.recovered_series(spark, input_dir),
        [(2, date(2024, 1, 1), SOLAR_GENERATION_SERIES, 3.0)],
    )


def test_seasonal_clusters_are_compact_converged_and_deterministic(
    spark, data_dir, session_settings
):
    shares = sorted(fetch_sql_rows(data_dir, "seasonal_profiles"))
    points = np.array([share for _, _, share, _ in shares]).reshape(-1, 12)
    result = seasonal_types.seasonal_shape_clusters(spark, data_dir)
    plants = result.toPandas().sort_values("plant_id")
    assert plants.plant_id.tolist() == [row[0] for row in shares[::12]]
    assert plants.cluster_id.equals(
        plants.groupby("cluster_id").plant_id.transform("min")
    )
    assert plants.cluster_plants.equals(
        plants.groupby("cluster_id").plant_id.transform("size")
    )

    cluster_ids, labels = np.unique(plants.cluster_id, return_inverse=True)
    distances = np.array(
        [
            np.linalg.norm(points - points[labels == cluster].mean(axis=0), axis=1)
            for cluster in range(len(cluster_ids))
        ]
    )
    assert len(cluster_ids) == 6
    assert np.allclose(plants.distance, distances[labels, range(len(points))])
    assert (distances.argmin(axis=0) == labels).mean() >= 0.98
    assert (plants.distance**2).sum() <= 0.7 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()

    session_settings({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(seasonal_types.seasonal_shape_clusters(spark, data_dir), result)


@pytest.mark.parametrize("shapes", [1, 6, 7])
def test_no_empty_clusters_with_few_distinct_profiles(spark, shapes):
    peak_months = [1] * 50 + list(range(1, shapes + 1))
    profiles = [
        (plant_id, month, float(month == peak))
        for plant_id, peak in enumerate(peak_months)
        for month in range(1, 13)
    ]
    clusters = seasonal_types.cluster_seasonal_profiles(
        spark.createDataFrame(profiles, PROFILES_SCHEMA)
    )
    assert clusters.select("cluster_id").distinct().count() == min(shapes, 6)
