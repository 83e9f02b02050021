"""Lookup joins for code descriptions and standard state names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, max_by

from wattledger.operators.joins import broadcast_if_small

# Maps each kind of code to its source column in the production data.
CODE_COLUMNS = {
    "fuel": "reported_fuel_type_code",
    "mover": "reported_prime_mover",
    "mer": "mer_fuel_type_code",
}


def get_latest_codes(codes: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by ``code`` and any extra ``keys``, keeping the latest entry and dropping null codes."""
    value_cols = [
        column for column in codes.columns if column not in ("ordinal", "code", *keys)
    ]
    return (
        codes.filter("code IS NOT NULL")
        .groupBy(*keys, "code")
        .agg(*(max_by(column, "ordinal").alias(column) for column in value_cols))
    )


def build_code_lookup(
    energy_codes: DataFrame, mover_codes: DataFrame, mer_codes: DataFrame
) -> DataFrame:
    """Combine the three production code lists into one lookup table of ``kind``, ``code`` and ``description``."""
    fuel_df, mover_df, mer_df = (
        codes.selectExpr(f"'{kind}' AS kind", "ordinal", "code", "description")
        for kind, codes in zip(CODE_COLUMNS, (energy_codes, mover_codes, mer_codes))
    )
    return broadcast_if_small(
        get_latest_codes(fuel_df.union(mover_df).union(mer_df), "kind")
    )


def decode_production_codes(
    reports: DataFrame, code_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``fuel``, ``mover`` and ``mer`` descriptions. An inner join keeps only rows that match all three."""
    for kind, column in CODE_COLUMNS.items():
        lookup_df = code_lookup.filter(f"kind = '{kind}' AND description IS NOT NULL")
        reports = reports.join(
            lookup_df.selectExpr(f"code AS {column}", f"description AS {kind}"),
            column,
            how,
        )
    return reports


def decode_energy_source(generators: DataFrame, energy_codes: DataFrame) -> DataFrame:
    """Add ``energy_source`` and ``source_group`` from each code's latest entry, preserving the row count."""
    lookup_df = get_latest_codes(energy_codes).selectExpr(
        "code AS energy_source_code", "description AS energy_source", "source_group"
    )
    return generators.join(broadcast_if_small(lookup_df), "energy_source_code", "left")


def join_all_energy_sources(
    generators: DataFrame, energy_codes: DataFrame
) -> DataFrame:
    """Add ``energy_source`` and ``source_group`` with a null-safe join, producing a row for *every* matching entry."""
    lookup_df = broadcast_if_small(
        energy_codes.selectExpr("code", "description AS energy_source", "source_group")
    )
    return generators.join(lookup_df, expr("energy_source_code <=> code"), "left").drop(
        "code"
    )


def standardise_state(df: DataFrame, state_names: DataFrame) -> DataFrame:
    """Replace ``plant_state`` with a standardised ``state``, falling back to the raw value if there is no mapping."""
    lookup_df = broadcast_if_small(
        state_names.selectExpr("raw_state AS plant_state", "standard_state")
    )
    return (
        df.join(lookup_df, "plant_state", "left")
        .withColumn("state", coalesce("standard_state", "plant_state"))
        .drop("standard_state", "plant_state")
    )
