"""Tests for allocating generation to generators, covering shuffled columns and edge cases."""

from datetime import date

from tests.compare import assert_same_rows
from tests.recording import recorded_plans, shuffles
from wattledger.plans.generation.allocation import allocate_to_generators

GENERATION = "plant_id bigint, fuel string, measured_on date, value double"
GENERATORS_SCHEMA = """
    plant_id bigint, energy_source string, generator_id string, stage string, capacity_mw double, online_on date,
    retire_on date
"""


def test_allocation_does_not_shuffle_monthly_rows(spark):
    months = [date(2024, month, 1) for month in range(1, 13)]
    generation = spark.createDataFrame(
        [(1, "Solar", month, 8.0) for month in months], GENERATION
    )
    capacities = {"A": 1.0, "B": 3.0}
    generators = [
        (1, "Solar", generator_id, "operating", mw, None, None)
        for generator_id, mw in capacities.items()
    ]
    with recorded_plans(shuffles) as plans:
        assert_same_rows(
            allocate_to_generators(
                generation, spark.createDataFrame(generators, GENERATORS_SCHEMA)
            ),
            [
                (1, month, "Solar", generator_id, 2 * mw)
                for month in months
                for generator_id, mw in capacities.items()
            ],
        )
    shuffled_columns = {
        column for plan in plans for columns in plan for column in columns
    }
    assert "plant_id" in shuffled_columns and "measured_on" not in shuffled_columns


def test_allocation_preserves_totals_for_edge_case_rows(spark):
    december = date(2023, 12, 1)
    january = date(2024, 1, 1)
    march = date(2024, 3, 1)
    generation = spark.createDataFrame(
        [
            (1, "Solar", december, 4.0),
            (1, "Solar", december, 4.0),
            (1, "Solar", january, 0.0),
            (1, "Solar", march, -5.0),
            (1, None, january, 2.0),
            (None, "Solar", january, 3.0),
            (2, "Solar", january, 7.0),
        ],
        GENERATION,
    )
    duplicate_row = (1, "Solar", "A", "retired", 1.0, None, january)
    generators = spark.createDataFrame(
        [
            duplicate_row,
            duplicate_row,
            (1, "Solar", None, "retired", 2.0, december, december),
            (1, None, "B", "operating", 1.0, None, None),
            (None, "Solar", "C", "operating", 1.0, None, None),
            (2, "Solar", "D", "operating", None, None, None),
            (2, "Solar", "E", None, 1.0, None, None),
        ],
        GENERATORS_SCHEMA,
    )
    assert_same_rows(
        allocate_to_generators(generation, generators),
        [
            *[(1, december, "Solar", "A", 2.0), (1, january, "Solar", "A", 0.0)] * 2,
            (1, december, "Solar", None, 4.0),
            (1, march, "Solar", None, -5.0),
            (1, january, None, None, 2.0),
            (None, january, "Solar", None, 3.0),
            (2, january, "Solar", None, 7.0),
        ],
    )
