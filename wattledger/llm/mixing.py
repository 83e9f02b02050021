"""Mix sources to target weights with pivotal sampling (dependent rounding), using only DataFrame operations.

A source with a sampling rate of 1.4 gives every document one copy and a 0.4 probability of another. Sampling
those extra copies independently would miss the target by many documents. Instead, documents are paired and
their expected extra words (their mass) are combined. One of the two receives as much mass as its capacity allows,
with a probability that preserves both expectations. This resolves one document, and the other carries the
residual mass into the next pair.
See Deville and Tillé, "Unequal probability sampling without replacement through a splitting method" (1998).

Pairing runs within small groups, whose residuals are merged at the next level of a reduction tree. As a result,
no task holds an entire source, and each source deviates from its target by less than one document.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from wattledger.llm.documents import WORD_PATTERN, document_key, unique_column_name
from wattledger.operators.joins import salted_join
from wattledger.workspace import materialize

WEIGHT_CYCLE = (5, 2, 1)
MAX_COPIES = 3
TREE_FAN_IN = 128


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return one row per ``document`` and ``source``, with its word count (``size``) and row count (``n_rows``)."""
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("bigint")
    sizes = docs.select(document_key(), "source", size.alias("size")).groupBy(
        "document", "source", "size"
    )
    return materialize(sizes.agg(count("*").alias("n_rows")), "document-sizes")


def assign_cyclic_weights(
    sizes: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sorted_sources = sizes.select("source").distinct().orderBy(asc_nulls_last("source"))
    indexed = sorted_sources.withColumns(
        {"part": spark_partition_id(), "place": monotonically_increasing_id()}
    )
    indexed = materialize(indexed, "sources")
    partitions = indexed.groupBy("part").agg(
        F.min("place").alias("first_place"), count("*").alias("sources")
    )
    partitions = partitions.withColumn(
        "before", F.sum("sources").over(Window.orderBy("part")) - col("sources")
    )
    cycle_index = (expr("before + place - first_place") % len(cycle)).cast("int")
    weights = array(*(lit(float(weight)) for weight in cycle))
    return indexed.join(partitions, "part").select(
        "source", get(weights, cycle_index).alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Return each ``source`` with its ``n_documents``, and its ``source_size`` and ``target`` in words.

    ``share`` of the total word count is allocated across sources in proportion to ``weight``. Each target is capped
    at ``max_copies`` times the source size, and the excess is redistributed until no target exceeds its cap.
    A null source is treated like any other. A source without a positive weight gets a target of zero, and
    a source listed more than once uses its maximum weight.
    """
    sources = sizes.groupBy("source").agg(
        count("*").alias("n_documents"), expr("sum(size * n_rows)").alias("source_size")
    )
    weights = weights.groupBy(col("source").alias("listed")).agg(
        F.max("weight").alias("weight")
    )
    sources = sources.join(weights, expr("source <=> listed"), "left")
    sources = materialize(
        sources.withColumn("weight", greatest("weight", lit(0.0))), "source-sizes"
    )

    max_target = (col("source_size") * max_copies).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = max_target <= col("weight") * words_per_weight
        remaining_words = F.sum("source_size") * share - F.sum(
            when(is_capped, max_target).otherwise(0)
        )
        [next_rate] = sources.select(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        ).first()
        if next_rate is None or next_rate <= words_per_weight:
            target = least(max_target, col("weight") * words_per_weight)
            return sources.select(
                "source", "n_documents", "source_size", target.alias("target")
            )
        words_per_weight = next_rate


def plan_mix(
    sizes: DataFrame, targets: DataFrame, seed: int = 0, fan_in: int = TREE_FAN_IN
) -> DataFrame:
    """Add ``source_size``, ``target`` and the number of ``copies`` to the output of :func:`compute_document_sizes`.

    ``copies`` is ``target / source_size`` rounded up or down, and equals that ratio in expectation over seeds.
    Documents with no words, including null text, get zero copies. The count applies to each row of a duplicated
    document. Randomness is hash-based, so the plan does not depend on row order, partitioning or retries.
    """
    if fan_in < 2:
        raise ValueError("A reduction tree needs a fan-in of at least 2.")
    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct("source").alias("pool")
    joined = salted_join(
        sizes.select("*", join_key),
        targets.select("*", join_key).drop("source"),
        ["pool"],
        "document",
    )
    candidates = joined.withColumns(
        {
            "copies": floor(rate),
            "mass": (rate - floor(rate)) * expr("size * n_rows"),
            "node": pmod(
                xxhash64("document", lit(seed)), ceil(col("n_documents") / fan_in)
            ),
        }
    ).drop("pool", "n_documents")

    resolved_dfs = []
    [max_unresolved] = targets.select(coalesce(F.max("n_documents"), lit(0))).first()
    while max_unresolved > 1:
        sampled = materialize(
            _sample_tree_level(candidates, seed, level=len(resolved_dfs)), "mix-level"
        )
        resolved_dfs.append(sampled.filter("mass = 0"))
        candidates = sampled.filter("mass > 0").withColumn(
            "node", expr(f"node DIV {fan_in}")
        )
        max_unresolved = math.ceil(max_unresolved / fan_in)

    is_selected = _hash_to_uniform(
        col("document"), seed, level=len(resolved_dfs)
    ) * expr("size * n_rows") < col("mass")
    resolved_dfs.append(
        candidates.withColumn("copies", col("copies") + is_selected.cast("int"))
    )
    return reduce(DataFrame.unionByName, resolved_dfs).drop("mass", "node")


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row by its planned number of copies, numbered from 1 in a new ``copy`` column."""
    col_name = unique_column_name(docs, "plan")
    selected = plan.filter("copies > 0").select(
        struct("document", "source", "copies").alias(col_name)
    )
    plan_col = col(col_name)
    joined = docs.join(
        selected,
        (document_key() == plan_col["document"])
        & col("source").eqNullSafe(plan_col["source"]),
    )
    return joined.withColumn(
        "copy", explode(sequence(lit(1), plan_col["copies"].cast("int")))
    ).drop(col_name)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` to match ``weights`` (columns ``source`` and ``weight``), using ``WEIGHT_CYCLE`` by default."""
    sizes = compute_document_sizes(docs)
    targets = compute_source_targets(
        sizes,
        assign_cyclic_weights(sizes) if weights is None else weights,
        share,
        max_copies,
    )
    return apply_mix(docs, plan_mix(sizes, targets, seed))


def _sample_tree_level(candidates: DataFrame, seed: int, level: int) -> DataFrame:
    """Run pivotal sampling on one level of the reduction tree.

    Selected documents gain a copy, and at most one document per node retains residual ``mass``.
    """
    member_cols = [
        name for name in candidates.columns if name not in ("source", "node")
    ]
    nodes = candidates.groupBy("source", "node").agg(
        sort_array(collect_list(struct(*member_cols))).alias("members")
    )
    sampling_inputs = transform(
        "members",
        lambda member, index: struct(
            index.alias("place"),
            member["mass"].alias("mass"),
            (member["size"] * member["n_rows"]).cast("double").alias("room"),
            _hash_to_uniform(member["document"], seed, level).alias("draw"),
        ),
    )
    initial_state = expr(
        "struct(-1 AS place, 0D AS mass, 0D AS room, CAST(array() AS array<int>) AS winners)"
    )
    sampled = nodes.withColumn(
        "outcome", aggregate(sampling_inputs, initial_state, _pivotal_sampling_step)
    )
    members = sampled.select(
        "source", "node", "outcome", posexplode("members").alias("place", "member")
    )
    return (
        members.select("source", "node", "outcome", "place", "member.*")
        .withColumns(
            {
                "copies": expr("copies + int(array_contains(outcome.winners, place))"),
                "mass": expr("IF(place = outcome.place, outcome.mass, 0D)"),
            }
        )
        .drop("outcome", "place")
    )


def _pivotal_sampling_step(holder: Column, entrant: Column) -> Column:
    """Transfer mass between two documents until one reaches its capacity or zero.

    ``holder`` is the accumulator, which tracks the document with residual mass; ``entrant`` is the next candidate.
    """
    total_mass = holder["mass"] + entrant["mass"]

    def build_state(candidate: Column, mass: Column, selected: Column) -> Column:
        return struct(
            candidate["place"].alias("place"),
            mass.alias("mass"),
            candidate["room"].alias("room"),
            selected.alias("winners"),
        )

    def transfer_mass(dst: Column, src: Column) -> Column:
        overflow_state = build_state(
            src, total_mass - dst["room"], array_append(holder["winners"], dst["place"])
        )
        return when(total_mass >= dst["room"], overflow_state).otherwise(
            build_state(dst, total_mass, holder["winners"])
        )

    max_mass = least(holder["room"], total_mass)
    min_mass = total_mass - least(entrant["room"], total_mass)
    holder_gains_mass = (
        entrant["draw"] * (max_mass - min_mass) < holder["mass"] - min_mass
    )
    return (
        when(entrant["mass"] == 0, holder)
        .when(holder_gains_mass, transfer_mass(dst=holder, src=entrant))
        .otherwise(transfer_mass(dst=entrant, src=holder))
    )


def _hash_to_uniform(document: Column, seed: int, level: int) -> Column:
    """Return a pseudorandom number in [0, 1) that is deterministic for a given document, seed and level."""
    return shiftrightunsigned(xxhash64(lit(seed), lit(level), document), 11) / float(
        2**53
    )
