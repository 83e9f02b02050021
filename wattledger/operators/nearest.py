"""Exact k-nearest-neighbour search on a sphere, with a cost per point roughly independent of density.

Points are deduplicated by location (the ``spot`` column). Each location gets a search radius
guaranteed to contain enough neighbours, then searches a grid whose cell size matches that radius.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, explode, expr, lit

from wattledger.functions import geo
from wattledger.operators.joins import salted_join
from wattledger.operators.ranking import get_top_n_per_group
from wattledger.workspace import materialize

DISTANCE_DECIMALS = 6

# Pad the search radius to cover ties at the last decimal and floating-point error.
_TOLERANCE_KM = 2 * 10.0**-DISTANCE_DECIMALS

# Cell size grows by this factor per grid level, so fewer than twenty levels cover every radius.
_GRID_STEP = 4
_CURVE_NEIGHBOURS = 32


def nearest_neighbours(points: DataFrame, k: int, within_km: float) -> DataFrame:
    """Find up to ``k`` nearest neighbours for each row of ``id``, ``latitude`` and ``longitude``.

    Returns ``id``, ``rank``, ``neighbour`` and ``distance_km``. Distances are compared to the
    millimetre, with ties broken by id. ``points`` is read more than once.
    """
    cartesian_points = points.select(
        "id",
        geo.to_cartesian("latitude", "longitude").alias("spot"),
        geo.z_order_index("latitude", "longitude").alias("curve"),
    )
    # Keep one extra candidate because self-matches are removed at the end. Among ids that share a
    # location, only the lowest k + 1 can be selected as neighbours.
    candidate_limit = k + 1
    lowest_ids = get_top_n_per_group(
        cartesian_points, ["spot"], ["id"], candidate_limit
    )
    locations = lowest_ids.groupBy("spot").agg(
        collect_list("id").alias("ids"), F.min("curve").alias("curve")
    )

    candidates = _find_neighbours_within_radius(
        _with_search_radius(locations, k, geo.arc_to_chord(within_km))
    )
    order_by = [F.round("distance_km", DISTANCE_DECIMALS), "neighbour"]
    nearest = (
        get_top_n_per_group(
            candidates.filter(col("distance_km") <= within_km),
            ["spot"],
            order_by,
            candidate_limit,
        )
        .groupBy("spot")
        .agg(
            expr(
                "sort_array(collect_list(struct(rank, neighbour, distance_km))) AS nearest"
            )
        )
    )
    neighbours_expr = f"slice(filter(nearest, near -> near.neighbour != id), 1, {k})"
    return (
        salted_join(cartesian_points, nearest, ["spot"], "id")
        .selectExpr("id", f"posexplode({neighbours_expr}) AS (place, near)")
        .selectExpr("id", "place + 1 AS rank", "near.neighbour", "near.distance_km")
    )


def _with_search_radius(locations: DataFrame, k: int, max_radius: float) -> DataFrame:
    """Add a ``radius`` containing ``k`` other locations, capped at ``max_radius`` plus a tolerance.

    Any ``k`` locations give a valid upper bound; using neighbours on the Z-order curve keeps it tight.
    """
    window_size = max(_CURVE_NEIGHBOURS, k)
    tolerance = _TOLERANCE_KM
    axes = geo.AXES

    def add_radius(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.column_stack(
                [batch["spot"].field(axis).to_numpy() for axis in axes]
            )
            lag_distances, lead_distances = np.full(
                (2, window_size, len(points)), np.inf
            )
            for offset in range(1, min(window_size, len(points) - 1) + 1):
                distances = np.linalg.norm(points[offset:] - points[:-offset], axis=1)
                lag_distances[offset - 1, offset:] = lead_distances[
                    offset - 1, :-offset
                ] = distances
            kth_distance = np.sort(np.vstack([lag_distances, lead_distances]), axis=0)[
                k - 1
            ]
            yield batch.append_column(
                "radius", pa.array(np.minimum(kth_distance, max_radius) + tolerance)
            )

    schema = locations.withColumn("radius", lit(None).cast("double")).schema
    return (
        locations.repartitionByRange("curve")
        .sortWithinPartitions("curve")
        .mapInArrow(add_radius, schema)
    )


def _find_neighbours_within_radius(locations: DataFrame) -> DataFrame:
    """Pair each ``spot`` with every ``neighbour`` within its radius and compute ``distance_km``."""
    cell_size = expr(f"pow({_GRID_STEP}, ceil(log({_GRID_STEP}, 2 * radius)))")
    locations = materialize(locations.withColumn("side", cell_size), "spots")
    distinct_cell_sizes = locations.select(collect_set("side")).scalar()

    search_cells = explode(geo.grid_cells_within("spot", "radius", "side"))
    queries = locations.select("spot", "radius", "side", search_cells.alias("cell"))
    candidates = locations.select(
        col("spot").alias("other"), "ids", explode(distinct_cell_sizes).alias("side")
    )
    return (
        queries.join(
            candidates.withColumn("cell", geo.grid_cell("other", "side")),
            ["side", "cell"],
        )
        .filter(geo.chord_distance("spot", "other") <= col("radius"))
        .select(
            "spot",
            geo.great_circle_km("spot", "other").alias("distance_km"),
            explode("ids").alias("neighbour"),
        )
    )
