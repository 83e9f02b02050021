"""Tests that task memory stays low when averaging many distinct reports for one sensor and year."""

import re

import pytest
from pyspark.sql import DataFrame
from wattledger.operators.means import compute_monthly_distinct_means

AVERAGING_QUERIES = [
    "plant_coverage",
    "plant_export_outcomes",
    "plant_monthly_totals",
    "sensor_catalog",
    "series_gaps",
    "monthly_series",
    "fuel_use_curves",
    "plant_heat_rates",
    "station_own_use",
]


def get_last_stage_peak_memory(executed_df: DataFrame) -> int:
    """Return the peak memory of the sorts and aggregations after the last shuffle, summed across tasks."""

    def sum_peak_memory(node) -> int:
        metric = node.metrics().get("peakMemory")
        children = node.children()
        node_memory = metric.get().value() if metric.isDefined() else 0
        return node_memory + sum(
            sum_peak_memory(children.apply(index)) for index in range(children.size())
        )

    return sum_peak_memory(
        executed_df._jdf.queryExecution().executedPlan().executedPlan().plan()
    )


def test_exploded_readings_are_buffered_once_without_labels(spark):
    def measure_peak_memory(report_count: int) -> int:
        yearly_df = spark.range(report_count).selectExpr(
            "id DIV 1000000 AS plant",
            "2024 AS year",
            "lpad(string(id), 200, '0') AS label",
            "array_repeat(double(id), 12) AS numbers",
        )
        means_df = compute_monthly_distinct_means(yearly_df, ["plant"])
        assert means_df.collect() == [
            (0, 2024, "0" * 200, [(report_count - 1) / 2] * 12)
        ]
        return get_last_stage_peak_memory(means_df)

    bytes_per_reading = (measure_peak_memory(30_000) - measure_peak_memory(10_000)) / (
        20_000 * 12
    )
    assert 0 < bytes_per_reading < 200
