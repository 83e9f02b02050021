"""Schema matching for headers that match no standard column, whose data would otherwise be silently dropped.

An unknown header can only map to a standard column that is missing from its sheet. Each candidate is
scored from 0 to 1 on three features:

* ``spelling``: the Jaccard similarity of the two headers' trigrams;
* ``position``: the overlap between their distributions of left and right neighbours;
* ``contents``: the overlap between their distributions of cell patterns (digits and words).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    desc,
    explode_outer,
    expr,
    lit,
    regexp_replace,
    replace,
    when,
)

from wattledger.functions.statistics import jaccard_similarity
from wattledger.functions.text import normalise_text, trigrams
from wattledger.layouts import PRODUCTION_FIELDS, REGISTER_FIELDS, Field
from wattledger.operators.joins import with_group_totals
from wattledger.operators.ranking import get_top_n_per_group
from wattledger.operators.sheets import data_rows
from wattledger.plans.ingest.production_sheets import select_generation_sheets
from wattledger.plans.ingest.register_sheets import route_sheets
from wattledger.session import run_concurrently
from wattledger.sources.tables import read_tables
from wattledger.workspace import materialize

MIN_SUGGESTION_SCORE = 0.5

_WEIGHTS = {"spelling": 0.4, "position": 0.3, "contents": 0.3}
_HEADER_KEY = ["layout", "header"]


def profile_columns(
    sheet_rows: DataFrame, sheets: DataFrame, fields: Sequence[Field], layout: str
) -> DataFrame:
    """Count the occurrences of each feature value (``sign``) per ``header`` and feature ``kind`` in one layout.

    The kinds are the ``left`` and ``right`` neighbour, the cell ``pattern`` and, for unknown headers
    only, ``lacking``: a standard column missing from the sheet (null if none is missing).
    """
    standard_headers = lit([field.header for field in fields])
    columns = sheets.filter("verdict = 'loaded'").selectExpr(
        "names", "posexplode(names) AS (place, header)"
    )
    left, right = (
        f"coalesce(get(names, place {offset}), '')" for offset in ("- 1", "+ 1")
    )
    neighbours = columns.selectExpr(
        "header", f"stack(2, 'left', {left}, 'right', {right}) AS (kind, sign)"
    )
    missing_columns = columns.filter(
        ~array_contains(standard_headers, col("header"))
    ).select(
        "header", lit("lacking"), explode_outer(array_except(standard_headers, "names"))
    )
    patterns = (
        data_rows(sheet_rows.distinct(), sheets, "names")
        .selectExpr("inline(arrays_zip(names, cells)) AS (header, cell)")
        .filter("cell IS NOT NULL")
        .groupBy("header", expr("mask(cell, 'a', 'a', '9')").alias("masked"))
        .count()
        .select("header", lit("pattern"), _to_cell_pattern("masked"), "count")
    )
    features = (
        neighbours.union(missing_columns).withColumn("count", lit(1)).union(patterns)
    )
    return features.groupBy(lit(layout).alias("layout"), "header", "kind", "sign").agg(
        F.sum("count").alias("count")
    )


def propose_mappings(profiles: DataFrame) -> DataFrame:
    """Return the best ``candidate`` per unknown header, set as the ``suggestion`` if it meets the score threshold."""
    profiles = materialize(profiles, "header-signs")
    sheet_counts = (
        profiles.filter("kind = 'left'")
        .groupBy(*_HEADER_KEY)
        .agg(F.sum("count").alias("sheets"))
    )
    scored = (
        _compare_column_profiles(profiles)
        .withColumn(
            "spelling",
            jaccard_similarity(
                _header_trigrams("header"), _header_trigrams("candidate")
            ),
        )
        .withColumn(
            "score", sum(weight * col(feature) for feature, weight in _WEIGHTS.items())
        )
        .withColumn(
            "suggestion", when(col("score") >= MIN_SUGGESTION_SCORE, col("candidate"))
        )
    )
    best_matches = get_top_n_per_group(
        scored, _HEADER_KEY, [desc("score"), "candidate"], 1
    )
    return best_matches.join(sheet_counts, _HEADER_KEY).select(
        *_HEADER_KEY, "sheets", "candidate", *_WEIGHTS, "score", "suggestion"
    )


def suggest_mappings(register_rows: DataFrame, production_rows: DataFrame) -> DataFrame:
    """Run :func:`propose_mappings` on the loaded sheets of register and production workbooks."""
    register_profiles, production_profiles = run_concurrently(
        register_rows.sparkSession,
        lambda: profile_columns(
            register_rows, route_sheets(register_rows), REGISTER_FIELDS, "register"
        ),
        lambda: profile_columns(
            production_rows,
            select_generation_sheets(production_rows),
            PRODUCTION_FIELDS,
            "production",
        ),
    )
    return propose_mappings(register_profiles.union(production_profiles))


def suggest_header_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a standard column for headers that no rewrite rule covers."""
    return suggest_mappings(
        *read_tables(spark, data_dir, "generator_sheet_rows", "production_sheet_rows")
    )


def _compare_column_profiles(profiles: DataFrame) -> DataFrame:
    """Score ``position`` and ``contents`` per header and candidate as the overlap of their feature distributions."""
    candidates = profiles.filter("kind = 'lacking'").selectExpr(
        *_HEADER_KEY, "sign AS candidate"
    )
    counts = with_group_totals(
        profiles.filter("kind != 'lacking'"),
        [*_HEADER_KEY, "kind"],
        "sign",
        seen=F.sum("count"),
    )
    frequencies = counts.selectExpr(
        *_HEADER_KEY, "kind", "sign", "count / seen AS share"
    )
    candidate_frequencies = frequencies.withColumnsRenamed(
        {"header": "candidate", "share": "usual"}
    )
    overlaps = (
        candidates.join(frequencies, _HEADER_KEY)
        .join(candidate_frequencies, ["layout", "candidate", "kind", "sign"], "left")
        .withColumn("overlap", expr("least(share, coalesce(usual, 0))"))
    )
    return overlaps.groupBy(*_HEADER_KEY, "candidate").agg(
        expr("round(sum(IF(kind = 'pattern', 0, overlap)) / 2, 6) AS position"),
        expr("round(sum(IF(kind = 'pattern', overlap, 0)), 6) AS contents"),
    )


def _to_cell_pattern(masked_column: str) -> Column:
    """Collapse consecutive words in a masked cell to one letter: ``aaaa aa 99`` (``Unit no 12``) becomes ``a99``."""
    return regexp_replace(masked_column, r"\p{L}[\p{L} ]*+", "a")


def _header_trigrams(header_column: str) -> Column:
    return trigrams(replace(normalise_text(coalesce(header_column, lit(""))), lit(" ")))
