"""Connected components of a graph given as an edge list.

Uses the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of iterations grows logarithmically with the longest path,
and the edge count never increases.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wattledger.operators.joins import with_group_totals
from wattledger.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), return each ``node`` with its ``component``, the smallest node id reachable from it.

    Component roots and isolated nodes are omitted, since their component is their own id.
    """
    while True:
        edges = materialize(merge_into_stars(edges), "edges")
        if _has_converged(edges):
            return edges.toDF("node", "component")
        edges = _small_star(_large_star(edges))


def merge_into_stars(edges: DataFrame) -> DataFrame:
    """Replace each batch of edges with star graphs that connect the same nodes, with ``a > b``.

    Merging within a batch needs no shuffle and saves iterations for edges that are already co-located.
    """

    def to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, endpoints = np.unique(
                [batch["a"].to_numpy(), batch["b"].to_numpy()], return_inverse=True
            )
            endpoints = endpoints.reshape(2, -1)
            roots = np.arange(len(nodes))
            while (roots[endpoints[0]] != roots[endpoints[1]]).any():
                np.minimum.at(
                    roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
                )
                while (roots[roots] != roots).any():
                    roots = roots[roots]
            is_leaf = nodes[roots] != nodes
            yield pa.record_batch({"a": nodes[is_leaf], "b": nodes[roots][is_leaf]})

    # Sort for determinism, so a task retried after executor loss produces the same batches and stars.
    sorted_edges = (
        edges.select("a", "b").filter("a != b").sortWithinPartitions("b", "a")
    )
    return sorted_edges.mapInArrow(to_stars, "a bigint, b bigint").distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether the edges form disjoint stars, i.e. every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges.selectExpr("stack(2, a, true, b, false) AS (node, is_leaf)")
    return (
        endpoints_df.groupBy("node")
        .agg(expr("any(is_leaf) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, or to the node itself if none is smaller."""
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    stars_df = with_group_totals(
        symmetric_edges, ["node"], "neighbour", lowest=F.min("neighbour")
    )
    return (
        stars_df.filter("neighbour > node")
        .selectExpr("neighbour AS a", "least(node, lowest) AS b")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    stars_df = with_group_totals(edges, ["a"], "b", lowest=F.min("b"))
    return stars_df.selectExpr("IF(b = lowest, a, b) AS a", "lowest AS b")
