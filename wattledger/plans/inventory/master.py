"""Master tables with exactly one row per generator or plant, safe to join and aggregate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by, struct, when

from wattledger.functions.months import month_start
from wattledger.operators.lookups import decode_energy_source, standardise_state
from wattledger.plans.inventory.reports import (
    GENERATOR_KEY,
    REPORT_ORDER,
    STATE_COLUMNS,
    get_dated_reports,
    deduplicate_reports,
)
from wattledger.sources.tables import read_table

MASTER_COLUMNS = [
    *GENERATOR_KEY,
    "record_id",
    "report_date",
    "stage",
    "status",
    "plant_name",
    "entity_id",
    "state",
    "balancing_authority_code",
    "technology",
    "energy_source",
    "source_group",
    "capacity_mw",
    "latitude",
    "longitude",
    "online_on",
    "planned_on",
    "retire_on",
]

# Source year and month columns for each generator lifecycle date.
SERVICE_MONTHS = {
    "online_on": ("operating_year", "operating_month"),
    "planned_on": ("planned_operation_year", "planned_operation_month"),
    "retire_on": ("planned_retirement_year", "planned_retirement_month"),
}

# Columns that callers can request in addition to STATE_COLUMNS. Only the required snapshot columns are read.
PLANT_DETAILS = ("plant_name", "entity_id", "plant_state", "latitude", "longitude")
SERVICE_DETAILS = ("energy_source_code", *SERVICE_MONTHS)
ALL_DETAILS = (
    *PLANT_DETAILS,
    *SERVICE_DETAILS,
    "balancing_authority_code",
    "technology",
)

VALID_COORDINATES_CONDITION = "abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0)"


def with_service_months(reports: DataFrame) -> DataFrame:
    """Add the dates ``online_on``, ``planned_on`` and ``retire_on``, each null if missing or invalid."""
    return reports.withColumns(
        {name: month_start(*parts) for name, parts in SERVICE_MONTHS.items()}
    )


def get_current_generators(
    snapshots: DataFrame, detail_columns: Sequence[str] = ALL_DETAILS
) -> DataFrame:
    """Return each generator's latest state and ``detail_columns``, with service months as dates and codes undecoded."""
    source_columns = [
        column
        for detail in detail_columns
        for column in SERVICE_MONTHS.get(detail, [detail])
    ]
    latest_reports = deduplicate_reports(
        get_dated_reports(snapshots).select(*STATE_COLUMNS, *source_columns)
    )
    date_columns = {
        name: month_start(*parts)
        for name, parts in SERVICE_MONTHS.items()
        if name in detail_columns
    }
    return latest_reports.filter("generator_id IS NOT NULL").withColumns(date_columns)


def summarise_plants(generators: DataFrame) -> DataFrame:
    """Aggregate the undecoded ``generators`` to one row per plant.

    Name, owner and state come from the plant's most recently reported generator. Coordinates come
    from the most recent generator that has valid ones.
    """
    recency = struct(*REPORT_ORDER)
    return (
        generators.groupBy("plant_id")
        .agg(
            max_by(struct("plant_name", "entity_id", "plant_state"), recency).alias(
                "identity"
            ),
            F.max("report_date").alias("last_report"),
            max_by(
                struct("latitude", "longitude"),
                when(expr(VALID_COORDINATES_CONDITION), recency),
            ).alias("position"),
            count("*").alias("generators"),
            expr(
                "coalesce(sum(capacity_mw) FILTER (WHERE stage = 'operating'), 0D) AS operating_mw"
            ),
        )
        .select(
            "plant_id",
            "identity.*",
            "last_report",
            "position.*",
            "generators",
            "operating_mw",
        )
    )


def load_generators(
    spark: SparkSession, data_dir: str, detail_columns: Sequence[str] = ()
) -> DataFrame:
    """Load the current, undecoded generators from ``data_dir``."""
    return get_current_generators(
        read_table(spark, data_dir, "generator_snapshots"), detail_columns
    )


def load_generators_by_source(
    spark: SparkSession, data_dir: str, detail_columns: Sequence[str] = SERVICE_DETAILS
) -> DataFrame:
    """Load the current generators from ``data_dir`` with their ``energy_source`` and ``source_group``."""
    return decode_energy_source(
        load_generators(spark, data_dir, detail_columns),
        read_table(spark, data_dir, "energy_codes"),
    )


def load_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current plants from ``data_dir`` with their raw ``plant_state``."""
    return summarise_plants(load_generators(spark, data_dir, PLANT_DETAILS))


def load_plants_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current plants from ``data_dir`` with their standardised ``state``."""
    return standardise_state(
        load_plants(spark, data_dir), read_table(spark, data_dir, "state_names")
    )


def generator_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the snapshots to exactly one decoded, typed row per generator."""
    generators = load_generators_by_source(spark, data_dir, ALL_DETAILS)
    return standardise_state(
        generators, read_table(spark, data_dir, "state_names")
    ).select(*MASTER_COLUMNS)
