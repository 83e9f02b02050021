"""Jaccard similarity self-join using MinHash locality-sensitive hashing (LSH), with exact verification.

Two sets share a MinHash value with probability equal to their Jaccard similarity (Broder, "On the resemblance and
containment of documents", 1997), and are compared only if all values in some band match. Band width increases with
block size so that random collisions do not grow quadratically. The band count increases too, keeping recall above
99% for pairs right at the threshold. More similar pairs are missed far less often.
"""

import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, from_json, lit, sort_array

from wattledger.functions.statistics import jaccard_similarity
from wattledger.operators.joins import salted_join, with_group_totals
from wattledger.operators.partitioning import MAX_TASKS
from wattledger.workspace import materialize

SETS_PER_PIECE = 5_000
SETS_PER_TASK = 2_000

_NUM_MINHASHES = 256
# Spark uses whole-stage codegen for an aggregation only if it has few columns.
_HASH_BATCH_SIZE = 32
_BAND_WIDTHS = range(2, 13)
_FALSE_NEGATIVE_RATE = 0.001

# Prevents floating-point error from rejecting a pair that meets a bound exactly.
_EPSILON = 1e-9


def find_similar_pairs(items: DataFrame, threshold: float) -> DataFrame:
    """Find item pairs in the same block with a Jaccard similarity of at least ``threshold``.

    Takes rows of ``id``, ``block`` and distinct ``tokens``. Returns ``id``, a higher ``other_id``,
    ``block`` and ``similarity``. Identical token sets are deduplicated before the search.
    """
    valid_items = items.filter("block IS NOT NULL AND size(tokens) > 0").withColumn(
        "tokens", sort_array("tokens")
    )
    members = with_group_totals(
        materialize(valid_items, "items"), ["block", "tokens"], "id", set_id=F.min("id")
    )
    members = materialize(members, "members")
    sets = members.filter("id = set_id").drop("id")

    fuzzy_matches = (
        _prune_candidate_pairs(find_band_collisions(sets, threshold), threshold)
        .join(sets, "set_id")
        .join(
            sets.selectExpr(
                "set_id AS other_set_id", "block", "tokens AS other_tokens"
            ),
            ["other_set_id", "block"],
        )
        .select(
            "set_id",
            "other_set_id",
            jaccard_similarity(col("tokens"), col("other_tokens")).alias("similarity"),
        )
        .filter(col("similarity") >= threshold)
    )
    exact_matches = (
        members.filter("id != set_id")
        .selectExpr("set_id", "set_id AS other_set_id", "1D AS similarity")
        .distinct()
    )
    return _expand_member_pairs(
        materialize(fuzzy_matches.union(exact_matches), "similar-sets"), members
    )


def find_band_collisions(sets: DataFrame, threshold: float) -> DataFrame:
    """Return one row per band collision between distinct sets, given ``set_id``, ``block`` and ``tokens``.

    Band hashes far outnumber the sets and are nearly all unique, so they are computed and shuffled only once, as
    four numbers per row, with the partition count scaled to the number of sets. Skewed band hashes are salted:
    one side of the join is split by salt and the other is replicated for each salt.
    """
    parallelism = sets.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, min(math.ceil(sets.count() / SETS_PER_TASK), MAX_TASKS)
    )
    band_hashes = _compute_band_hashes(sets, threshold, num_partitions).repartition(
        num_partitions, "band"
    )
    shared_bands = band_hashes.withColumn(
        "frequency", F.count("*").over(Window.partitionBy("band"))
    )
    shared_bands = materialize(shared_bands.filter("frequency > 1"), "shared-bands")
    num_salts = f"ceil(frequency / {SETS_PER_PIECE})"
    replicated = shared_bands.selectExpr(
        "band",
        f"explode(sequence(0, {num_salts} - 1)) AS piece",
        *(
            f"{column} AS other_{column}"
            for column in ("set_id", "fingerprint", "size")
        ),
    )
    salted = shared_bands.withColumn(
        "piece", expr(f"pmod(xxhash64(set_id), {num_salts})")
    )
    return salted.join(replicated, ["band", "piece"]).filter("other_set_id < set_id")


def _compute_band_hashes(
    sets: DataFrame, threshold: float, num_partitions: int
) -> DataFrame:
    """Compute each set's ``band`` hashes from its block and a fixed random sample of its MinHashes per band.

    Each token toggles a ``fingerprint`` bit. The hashes are unrolled because Spark lambdas do not support codegen.
    """
    band_counts = [
        math.ceil(
            math.log(_FALSE_NEGATIVE_RATE) / math.log1p(-min(threshold, 0.99) ** n)
        )
        for n in _BAND_WIDTHS
    ]
    band_counts = [count for count in band_counts if count <= max(500, band_counts[0])]
    width_index = (
        f"least(greatest(int(1.5 * log2(block_sets)) - 10, 0), {len(band_counts) - 1})"
    )
    with_band_params = with_group_totals(
        sets, ["block"], "set_id", block_sets=F.count("*")
    ).selectExpr(
        "set_id",
        "block",
        "tokens",
        "size(tokens) AS size",
        "aggregate(tokens, 0L, (bits, token) -> bits ^ shiftleft(1L, pmod(hash(token), 64))) AS fingerprint",
        f"{_BAND_WIDTHS[0]} + {width_index} AS width",
        f"array({', '.join(map(str, band_counts))})[{width_index}] AS bands",
    )
    signatures = _compute_minhashes(
        with_band_params.repartition(num_partitions, "set_id")
    )
    rng = random.Random(0)
    hash_indices = [
        rng.sample(range(_NUM_MINHASHES), _BAND_WIDTHS[-1])
        for _ in range(band_counts[-1])
    ]
    active_bands = F.slice(
        from_json(lit(str(hash_indices)), "array<array<int>>"), 1, "bands"
    )
    hash_args = ", ".join(
        f"IF({n} < width, lowest[places[{n}]], NULL)" for n in range(_BAND_WIDTHS[-1])
    )
    return signatures.withColumn("places", explode(active_bands)).selectExpr(
        "set_id", "size", "fingerprint", f"xxhash64(block, {hash_args}) AS band"
    )


def _compute_minhashes(sets: DataFrame) -> DataFrame:
    """Replace each set's ``tokens`` with its MinHash signature in the ``lowest`` column."""
    keys = [column for column in sets.columns if column != "tokens"]
    minhash_exprs = ", ".join(
        f"min(hash(seed + {n}, token))" for n in range(_HASH_BATCH_SIZE)
    )
    seeded = sets.withColumn(
        "seed", expr(f"explode(sequence(1, {_NUM_MINHASHES}, {_HASH_BATCH_SIZE}))")
    )
    batches = (
        seeded.withColumn("token", explode("tokens"))
        .groupBy(*keys, "seed")
        .agg(expr(f"array({minhash_exprs}) AS run"))
    )
    return batches.groupBy(*keys).agg(
        expr("flatten(sort_array(collect_list(struct(seed, run))).run) AS lowest")
    )


def _prune_candidate_pairs(collisions: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct pairs whose overlap upper bound satisfies ``threshold``. The filter runs inside the join."""
    # Each differing fingerprint bit implies at least one token in the symmetric difference.
    max_overlap = "least(size, other_size, (size + other_size - bit_count(fingerprint ^ other_fingerprint)) DIV 2)"
    required_overlap = (
        f"{threshold / (1 + threshold)}D * (size + other_size) - {_EPSILON}"
    )
    return (
        collisions.filter(f"{max_overlap} >= {required_overlap}")
        .select("set_id", "other_set_id")
        .distinct()
    )


def _expand_member_pairs(matches: DataFrame, members: DataFrame) -> DataFrame:
    """Expand set pairs into item pairs. Salted joins spread sets with many members across tasks."""
    left_matches = salted_join(members.drop("tokens"), matches, ["set_id"], "id")
    right_members = members.selectExpr("id AS other_id", "set_id AS other_set_id")
    return (
        salted_join(right_members, left_matches, ["other_set_id"], "other_id")
        .filter("set_id != other_set_id OR id < other_id")
        .selectExpr(
            "least(id, other_id) AS id",
            "greatest(id, other_id) AS other_id",
            "block",
            "similarity",
        )
    )
