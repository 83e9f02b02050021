"""A hierarchical index over 64-bit codes in Gray order, and its self-join on Hamming distance.

Neighbours in Gray order share most of their leading bits. Each index node covers a range of consecutive
codes, and stores a ``mask`` of the bits they all share and the ``pattern`` of those bits. If two nodes'
patterns differ at a bit set in both masks, every pair of their codes differs there too. This lower bound on
the distance grows with depth, and a node pair is pruned once it exceeds the threshold. See
Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).

The upper levels are DataFrames, traversed with joins. Below them, each *page* of consecutive codes is one row,
and each candidate page pair is searched within a task. Pages are split by code count, so a dense cluster of
similar codes produces more pages rather than larger ones.

For two codes within the threshold, one half of the code contains at most half of the differing bits. The index
therefore has two trees, the second with the halves swapped, and each allows only half the threshold in its
leading half. Each node is then compared with about log n others instead of (log n)^3, with no loss of recall.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
)

from wattledger.llm.batches import map_batches
from wattledger.workspace import materialize

CODES_PER_PAGE = 65_536

_HALF_CODE_BITS = 32
_UPPER_FAN_OUT_BITS = 5
_PAIR_BATCH_SIZE = 100_000
_ROW_NUMBERS_PER_PARTITION = 2**33


def gray_rank(code: Column) -> Column:
    """Return a code's position in the reflected Gray sequence, as the bits of an unsigned integer."""
    shifts = array(*(lit(2**step) for step in range(6)))
    return aggregate(
        shifts,
        code,
        lambda acc, shift: acc.bitwiseXOR(
            call_function("shiftrightunsigned", acc, shift)
        ),
    )


def build_pages(codes: DataFrame, page_codes: int = CODES_PER_PAGE) -> DataFrame:
    """Build and materialize the pages of both trees from a DataFrame of distinct ``code`` values.

    Each page has its ``tree``, its position (``part``, then ``page``), its ``mask`` and ``pattern``, and the sorted
    Gray ``ranks`` of its codes. Ranks sort as signed integers, which only rotates the cyclic sequence by half.
    """
    swapped = f"shiftleft(code, {_HALF_CODE_BITS}) | shiftrightunsigned(code, {_HALF_CODE_BITS})"
    entries = codes.selectExpr(f"posexplode(array(code, {swapped})) AS (tree, code)")
    entries = entries.withColumn("rank", gray_rank(col("code")))
    paged_df = (
        entries.repartitionByRange("tree", "rank")
        .sortWithinPartitions("tree", "rank")
        .withColumns(
            {
                "part": spark_partition_id(),
                "page": expr(
                    f"monotonically_increasing_id() % {_ROW_NUMBERS_PER_PARTITION} DIV {page_codes}"
                ),
            }
        )
    )
    pages = paged_df.groupBy("tree", "part", "page").agg(
        *_aggregate_shared_bits(lit(-1).cast("bigint"), col("code")),
        sort_array(collect_list("rank")).alias("ranks"),
    )
    return materialize(pages, "gray-pages")


def find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return ``tree``, ``left_ranks`` and ``right_ranks`` for each page pair not pruned by the upper levels."""
    max_partition, max_page = pages.selectExpr(
        "coalesce(max(part), 0)", "coalesce(max(page), 0)"
    ).first()
    pages = pages.withColumn(
        "number", col("part").cast("bigint") * (max_page + 1) + col("page")
    )
    page_number_bits = ((max_partition + 1) * (max_page + 1)).bit_length()

    pairs = pages.selectExpr("tree", "0L AS left_node", "0L AS right_node").distinct()
    for shift in reversed(range(0, page_number_bits, _UPPER_FAN_OUT_BITS)):
        level = pages.groupBy("tree", shiftright("number", shift).alias("child"))
        nodes = level.agg(*_aggregate_shared_bits(col("mask"), col("pattern")))
        for side in ("left", "right"):
            parent = shiftright("child", _UPPER_FAN_OUT_BITS).alias(f"{side}_node")
            children = nodes.select(
                "tree", parent, struct("child", "mask", "pattern").alias(side)
            )
            pairs = pairs.join(children, ["tree", f"{side}_node"])
        diff_bits = expr("(left.pattern ^ right.pattern) & left.mask & right.mask")
        pairs = pairs.filter(
            expr("left.child <= right.child")
            & (bit_count(diff_bits) <= max_distance)
            & (
                bit_count(shiftrightunsigned(diff_bits, _HALF_CODE_BITS))
                <= max_distance // 2
            )
        ).selectExpr("tree", "left.child AS left_node", "right.child AS right_node")

    for side in ("left", "right"):
        page_ranks = pages.selectExpr(
            "tree", f"number AS {side}_node", f"ranks AS {side}_ranks"
        )
        pairs = pairs.join(page_ranks.hint("merge"), ["tree", f"{side}_node"])
    return pairs.select("tree", "left_ranks", "right_ranks")


def find_hamming_edges(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance`` bits.

    Each page pair emits fewer edges than it has codes, regardless of how many code pairs match.
    """
    edges = map_batches(
        find_candidate_page_pairs(pages, max_distance),
        "a bigint, b bigint",
        partial(_link_page_pairs, max_distance),
    )
    return materialize(edges, "near-links")


def _aggregate_shared_bits(mask: Column, pattern: Column) -> tuple[Column, Column]:
    """Return aggregate expressions for a parent's ``mask`` and ``pattern``: the bits shared by all its children."""
    shared_bits = bitwise_not(bit_and(pattern).bitwiseXOR(bit_or(pattern)))
    return bit_and(mask).bitwiseAND(shared_bits).alias("mask"), bit_and(pattern).alias(
        "pattern"
    )


def _link_page_pairs(
    max_distance: int, pairs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for tree, *sides in zip(*pairs.columns):
        ranks = [side.values.to_numpy().view(np.uint64) for side in sides]
        left, right = (rank ^ (rank >> 1) for rank in ranks)
        same_page = left[0] == right[0]
        codes = left if same_page else np.concatenate([left, right])
        roots = np.arange(len(codes))
        for left_indices, right_indices in _search_page_trees(
            left, right, same_page, max_distance
        ):
            roots = _union_components(
                roots, np.stack([left_indices, right_indices + len(codes) - len(right)])
            )
        codes = (
            (codes << _HALF_CODE_BITS | codes >> _HALF_CODE_BITS)
            if tree.as_py()
            else codes
        ).view(np.int64)
        is_non_root = codes[roots] != codes
        yield pa.record_batch({"a": codes[is_non_root], "b": codes[roots][is_non_root]})


def _search_page_trees(
    left: np.ndarray, right: np.ndarray, same_page: bool, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of matching code pairs using a depth-first traversal of both pages' binary trees."""
    height = max(len(left), len(right)).bit_length()
    left_levels = _build_tree_levels(left, height)
    right_levels = _build_tree_levels(right, height)
    stack = [(height, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        level, a, b = stack.pop()
        if level == 0:
            yield a, b
            continue
        (left_masks, left_patterns), (right_masks, right_patterns) = (
            left_levels[level - 1],
            right_levels[level - 1],
        )
        a = (2 * a[:, None] + (0, 0, 1, 1)).ravel()
        b = (2 * b[:, None] + (0, 1, 0, 1)).ravel()
        is_valid = (
            (a < len(left_masks))
            & (b < len(right_masks))
            & ((a <= b) | (not same_page))
        )
        a, b = a[is_valid], b[is_valid]
        diff_bits = (
            (left_patterns[a] ^ right_patterns[b]) & left_masks[a] & right_masks[b]
        )
        within_distance = np.bitwise_count(diff_bits) <= max_distance
        within_distance &= (
            np.bitwise_count(diff_bits >> _HALF_CODE_BITS) <= max_distance // 2
        )
        a, b = a[within_distance], b[within_distance]
        for start in range(0, len(a), _PAIR_BATCH_SIZE):
            stack.append(
                (
                    level - 1,
                    a[start : start + _PAIR_BATCH_SIZE],
                    b[start : start + _PAIR_BATCH_SIZE],
                )
            )


def _build_tree_levels(
    codes: np.ndarray, height: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build the masks and patterns for each level of a page's tree, from the leaves up."""
    levels = [(~np.zeros_like(codes), codes)]
    while len(levels) < height:
        masks, patterns = levels[-1]
        pair_starts = np.arange(0, len(masks), 2)
        and_bits = np.bitwise_and.reduceat(patterns, pair_starts)
        or_bits = np.bitwise_or.reduceat(patterns, pair_starts)
        levels.append(
            (
                np.bitwise_and.reduceat(masks, pair_starts) & ~(and_bits ^ or_bits),
                and_bits,
            )
        )
    return levels


def _union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Run union-find over ``edges``, a 2 x n array of endpoints, and return each element's root."""
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
