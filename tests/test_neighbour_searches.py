"""Tests for connected components, spatial searches and the similarity join against brute-force results."""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tests.compare import assert_same_rows
from tests.recording import recorded_plans
from wattledger.functions.text import trigrams
from wattledger.operators import proximity
from wattledger.operators.components import connected_components, merge_into_stars
from wattledger.operators.nearest import nearest_neighbours
from wattledger.operators.similarity import find_band_collisions, find_similar_pairs

LOCATIONS_SCHEMA = "id long, latitude double, longitude double"
DEGREES_PER_KM = 1 / 111.195


def reference_connected_components(edges) -> list[tuple[int, int]]:
    components = {}
    for a, b in edges:
        component_a = components.setdefault(a, {a})
        component_b = components.setdefault(b, {b})
        if component_a is not component_b:
            component_a |= component_b
            components.update(dict.fromkeys(component_b, component_a))
    return [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]


def haversine_km(locations) -> np.ndarray:
    latitude, longitude = np.radians([location[1:] for location in locations]).T
    hav_lat, hav_lon = (
        np.sin((angle[:, None] - angle) / 2) ** 2 for angle in (latitude, longitude)
    )
    return (
        2
        * 6371
        * np.arcsin(
            np.sqrt(
                np.minimum(
                    1, hav_lat + np.outer(np.cos(latitude), np.cos(latitude)) * hav_lon
                )
            )
        )
    )


def assign_random_ids(positions, rng) -> list[tuple]:
    return [
        (id, *position)
        for id, position in zip(
            rng.sample(range(-50, 10_000), len(positions)), positions
        )
    ]


def generate_random_positions(
    rng, latitude, longitude, spread_km, count
) -> list[tuple]:
    return [
        (
            latitude + rng.random() * spread_km * DEGREES_PER_KM,
            longitude + rng.random() * spread_km * DEGREES_PER_KM,
        )
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def places():
    """Return locations covering duplicate points, dense and sparse areas, an outlier, the antimeridian and a pole."""
    rng = random.Random(3)
    return assign_random_ids(
        [
            *[(40.0, 10.0)] * 200,
            *generate_random_positions(rng, 40.0, 10.0, 0.02, 250),
            *generate_random_positions(rng, 39.9, 9.9, 25, 300),
            *generate_random_positions(rng, 38.0, 8.0, 500, 150),
            (-60.0, 100.0),
            (10.0, 179.997),
            (10.0, -179.997),
            (10.0, 180.0),
            (10.0, -180.0),
            (90.0, 0.0),
            (90.0, 77.0),
            (89.996, -120.0),
            (89.997, 60.0),
        ],
        rng,
    )


@pytest.mark.parametrize("batch_size", ["10000", "3"])
def test_connected_components_handles_long_chains_and_large_stars(
    spark, session_settings, batch_size
):
    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size})
    rng = random.Random(4)
    chain = rng.sample(range(-100, 200), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2**62, leaf) for leaf in range(1000, 1200)),
        *((rng.randint(2000, 2300), rng.randint(2000, 2300)) for _ in range(160)),
        (5000, 5000),
        (6001, 6000),
        (6000, 6001),
    ]
    rng.shuffle(edges)
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")),
        reference_connected_components(edges),
    )


def test_nearest_neighbours_match_brute_force(spark, places):
    distances = haversine_km(places)
    expected = []
    for row, (id, *_) in zip(distances.tolist(), places):
        in_range = sorted(
            (round(km, 6), other_id, km)
            for km, (other_id, *_) in zip(row, places)
            if other_id != id and km <= 50
        )
        expected += [
            (id, rank, other_id, km)
            for rank, (_, other_id, km) in enumerate(in_range[:5], 1)
        ]
    assert_same_rows(
        nearest_neighbours(spark.createDataFrame(places, LOCATIONS_SCHEMA), 5, 50),
        expected,
    )


def test_merge_into_stars_is_independent_of_row_order_on_task_retry(
    spark, session_settings
):
    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    chain = [(node, node + 1) for node in range(200)]
    orderings = (chain, random.Random(7).sample(chain, len(chain)))
    edge_dfs = (
        spark.createDataFrame(edges, "a long, b long").coalesce(1)
        for edges in orderings
    )
    assert_same_rows(*map(merge_into_stars, edge_dfs))


def assert_connectivity_matches_brute_force(spark, locations):
    edges = proximity.build_proximity_edges(
        spark.createDataFrame(locations, LOCATIONS_SCHEMA), 1
    ).collect()
    brute_force_edges = [
        (locations[i][0], locations[j][0])
        for i, j in np.argwhere(haversine_km(locations) <= 1)
    ]
    assert_same_rows(
        reference_connected_components(edges),
        reference_connected_components(brute_force_edges),
    )
    assert len(edges) < 3 * len(locations)


def test_sparse_proximity_edges_preserve_connectivity(spark, places):
    assert_connectivity_matches_brute_force(spark, places)


def test_dense_cell_connectivity_near_distance_threshold(spark, monkeypatch):
    monkeypatch.setattr(proximity, "MAX_DIRECT_COMPARISONS", 200)
    rng = random.Random(5)

    # Use diagonal lines so their bounding boxes are closer than any pair of points from different lines.
    def make_line(longitude: float, offset_km: float) -> list[tuple]:
        steps = [rng.random() * 0.25 for _ in range(80)]
        return [
            (
                (step + offset_km / 2**0.5) * DEGREES_PER_KM,
                longitude + (step - offset_km / 2**0.5) * DEGREES_PER_KM,
            )
            for step in steps
        ]

    assert_connectivity_matches_brute_force(
        spark,
        assign_random_ids(
            [
                *make_line(1, 0),
                *make_line(1, 0.9999),
                *make_line(2, 0),
                *make_line(2, 1.0001),
            ],
            rng,
        ),
    )


@pytest.mark.parametrize(
    "threshold, sets_per_piece", [(0.7, 5_000), (0.5, 5_000), (0.7, 10)]
)
def test_similarity_join_has_99_percent_recall_and_no_false_positives(
    spark, monkeypatch, threshold, sets_per_piece
):
    monkeypatch.setattr(
        "wattledger.operators.similarity.SETS_PER_PIECE", sets_per_piece
    )
    rng = random.Random(6)
    items = [
        (
            id,
            rng.choice(["x", "x", "y", None]),
            rng.sample("abcdefghijkl", rng.randint(0, 11)),
        )
        for id in range(400)
    ]
    items += [(id, "x", list("abcdefg")) for id in range(400, 430)]
    expected = [
        (id, other_id, block, similarity)
        for (id, block, tokens), (
            other_id,
            other_block,
            other_tokens,
        ) in itertools.combinations(items, 2)
        if block
        and block == other_block
        and tokens
        and (
            similarity := len({*tokens} & {*other_tokens})
            / len({*tokens, *other_tokens})
        )
        >= threshold
    ]
    assert any(pair[3] == threshold for pair in expected)
    actual = find_similar_pairs(
        spark.createDataFrame(items, "id long, block string, tokens array<string>"),
        threshold,
    )
    actual = [tuple(pair) for pair in actual.collect()]
    assert set(actual) <= set(expected) and len(set(actual)) == len(
        actual
    ) >= 0.99 * len(expected)


def test_candidate_pairs_grow_subquadratically_with_block_size(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("aeioubdklmnrst", k=6)) for _ in range(300)]
    names = [
        (n, f"{' '.join(rng.sample(words, 2))} {rng.choice(['Solar', 'Wind'])} Farm")
        for n in range(4_000)
    ]
    token_sets = (
        spark.createDataFrame(names, "id long, name string")
        .groupBy("name")
        .agg(F.min("id").alias("set_id"))
    )
    token_sets = token_sets.withColumns({"block": lit("x"), "tokens": trigrams("name")})
    small_count, large_count = (
        find_band_collisions(token_sets.filter(col("set_id") < size), 0.7).count()
        for size in (1_000, 4_000)
    )
    assert large_count < 6 * small_count


def test_band_hashes_are_computed_and_shuffled_once_with_fixed_task_size(
    spark, monkeypatch
):
    monkeypatch.setattr("wattledger.operators.similarity.SETS_PER_TASK", 10)
    token_sets = spark.range(200).select(
        col("id").alias("set_id"),
        lit("x").alias("block"),
        trigrams(expr("md5(string(id))")).alias("tokens"),
    )
    with recorded_plans() as plans:
        find_band_collisions(token_sets, 0.7)
    plan = "\n".join(plans)
    assert plan.count("Generate explode(slice(") == 1 and "transform(" not in plan
    assert re.findall(r"Exchange hashpartitioning\(.*\bband#.*?, (\d+)\)", plan) == [
        "20"
    ]
