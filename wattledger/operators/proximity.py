"""Build a sparse proximity graph without enumerating every pair of points in dense areas.

Grid cells are small enough that all points in a cell are linked, so each cell becomes a star graph
centred on its lowest id. Two cells are linked if any pair of their points is. Bounding boxes or one
representative point per cell resolve most cell pairs. The rest are compared point by point if they
are small, and otherwise subdivided until resolved.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    min_by,
    shiftright,
    struct,
    when,
)

from wattledger.functions import geo
from wattledger.operators.joins import salted_join
from wattledger.workspace import materialize

MAX_DIRECT_COMPARISONS = 4096

# At this subdivision depth, the cell size approaches coordinate precision.
_MAX_DEPTH = 36

# Widen bounds by this factor to allow for floating-point error.
_MARGIN = 1 + 1e-9


def build_proximity_edges(points: DataFrame, within_km: float) -> DataFrame:
    """Build a sparse edge list (``a``, ``b``) from rows of ``id``, ``latitude`` and ``longitude``.

    The connected components are the same as if every pair within ``within_km`` were linked.
    ``points`` is read more than once.
    """
    max_chord = geo.arc_to_chord(within_km)
    cell_size = max_chord / math.sqrt(3) / _MARGIN
    cartesian_points = points.select(
        "id", geo.to_cartesian("latitude", "longitude").alias("spot")
    )

    def assign_cells(depth: int) -> DataFrame:
        return cartesian_points.withColumn(
            "cell", geo.grid_cell("spot", f"{cell_size / 2**depth}D")
        )

    boxes = materialize(_build_bounding_boxes(assign_cells(0)), "cells")
    star_edges = salted_join(
        assign_cells(0), boxes.selectExpr("box.cell", "box.id AS hub"), ["cell"], "id"
    )
    edges = [star_edges.selectExpr("id AS a", "hub AS b")]

    pairs = _find_candidate_box_pairs(boxes, max_chord)
    for depth in range(_MAX_DEPTH + 1):
        pairs = materialize(
            _classify_box_pairs(pairs, within_km, can_halve=depth < _MAX_DEPTH),
            "cell-pairs",
        )
        verified_pairs = _link_by_point_distance(
            pairs.filter("verdict = 'small'"), assign_cells(depth), within_km
        )
        linked_pairs = (
            pairs.filter("verdict = 'linked'").select("a", "b").union(verified_pairs)
        )
        edges.append(linked_pairs)
        dense_pairs = pairs.filter("verdict = 'crowded'")
        if dense_pairs.isEmpty():
            break
        pairs = _subdivide_box_pairs(
            dense_pairs.join(linked_pairs, ["a", "b"], "left_anti"),
            _build_bounding_boxes(assign_cells(depth + 1)),
        )
    return reduce(DataFrame.union, edges)


def _build_bounding_boxes(points: DataFrame) -> DataFrame:
    """Build one ``box`` per cell with its lowest id, that id's location, the distinct location count and the bounds."""
    locations = points.groupBy("cell", "spot").agg(F.min("id").alias("id"))
    cells = locations.groupBy("cell").agg(
        F.min("id").alias("id"),
        min_by("spot", "id").alias("spot"),
        count("*").alias("spots"),
        struct(*(F.min(f"spot.{axis}").alias(axis) for axis in geo.AXES)).alias("low"),
        struct(*(F.max(f"spot.{axis}").alias(axis) for axis in geo.AXES)).alias("high"),
    )
    return cells.select(struct("*").alias("box"))


def _find_candidate_box_pairs(boxes: DataFrame, max_chord: float) -> DataFrame:
    """Find box pairs (``one``, ``other``) that may be linked by joining on fixed-size blocks of cells."""
    # A box's representative is within max_chord of all its points, so those of linked boxes are within 3 * max_chord.
    radius = f"{3 * max_chord * _MARGIN}D"
    block_size = f"2 * {radius}"
    search_blocks = explode(geo.grid_cells_within("box.spot", radius, block_size))
    left = boxes.select(col("box").alias("one"), search_blocks.alias("block"))
    right = boxes.select(
        col("box").alias("other"), geo.grid_cell("box.spot", block_size).alias("block")
    )
    return (
        left.join(right, "block")
        .selectExpr("one.id AS a", "other.id AS b", "one", "other")
        .filter("a < b")
    )


def _classify_box_pairs(
    pairs: DataFrame, within_km: float, can_halve: bool
) -> DataFrame:
    """Drop box pairs that are too far apart and classify the rest as ``linked``, ``small`` or ``crowded``."""
    squared_gap = " + ".join(
        f"pow(greatest(one.low.{axis} - other.high.{axis}, other.low.{axis} - one.high.{axis}, 0), 2)"
        for axis in geo.AXES
    )
    classification = (
        when(geo.great_circle_km("one.spot", "other.spot") <= within_km, "linked")
        .when(
            expr(f"double(one.spots) * other.spots > {MAX_DIRECT_COMPARISONS}")
            & can_halve,
            "crowded",
        )
        .otherwise("small")
    )
    is_in_range = expr(f"sqrt({squared_gap})") <= geo.arc_to_chord(within_km) * _MARGIN
    return pairs.filter(is_in_range).withColumn("verdict", classification)


def _link_by_point_distance(
    pairs: DataFrame, points: DataFrame, within_km: float
) -> DataFrame:
    locations = points.select("cell", "spot").distinct()
    for side in ("one", "other"):
        pairs = pairs.join(
            locations.toDF(f"{side}_cell", f"{side}_spot"),
            expr(f"{side}.cell = {side}_cell"),
        )
    return (
        pairs.filter(geo.great_circle_km("one_spot", "other_spot") <= within_km)
        .select("a", "b")
        .distinct()
    )


def _subdivide_box_pairs(pairs: DataFrame, halves: DataFrame) -> DataFrame:
    """Replace both boxes of each pair with their child boxes. ``a`` and ``b`` still identify the top-level cells."""
    parent = struct(
        *(shiftright(f"box.cell.{axis}", 1).alias(axis) for axis in geo.AXES)
    )
    for side in ("one", "other"):
        children = halves.select(parent.alias("parent"), col("box").alias(side))
        pairs = (
            pairs.withColumn("parent", col(f"{side}.cell"))
            .drop(side)
            .join(children, "parent")
            .drop("parent")
        )
    return pairs
