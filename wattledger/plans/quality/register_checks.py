"""Data quality checks for the generator snapshots and the inventory published from them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    greatest,
    isnull,
    lag,
    lead,
    when,
)

from wattledger.functions.filenames import report_date
from wattledger.functions.months import is_month_unspecified, month_diff
from wattledger.operators.joins import broadcast_if_small
from wattledger.operators.ranking import get_last_row_per_group
from wattledger.plans.inventory.master import (
    SERVICE_MONTHS,
    VALID_COORDINATES_CONDITION,
    with_service_months,
)
from wattledger.plans.inventory.publication import build_inventory
from wattledger.plans.inventory.reports import (
    GENERATOR_KEY,
    REPORT_ORDER,
    get_dated_reports,
    with_plant_year,
)
from wattledger.sinks.tables import publish_table
from wattledger.sources.tables import read_table, read_tables
from wattledger.workspace import materialize, new_working_path

# A sheet is flagged as short if its generator count falls below this fraction of its previous count.
SHORT_SHEET_SHARE = 0.5


def validate_records(
    snapshots: DataFrame, energy_codes: DataFrame, state_names: DataFrame
) -> DataFrame:
    """Add ``broken_rules`` to each snapshot row: the comma-separated names of violated rules, or an empty string."""
    known_states = state_names.selectExpr(
        "explode(array(raw_state, standard_state)) AS plant_state",
        "true AS known_state",
    )
    known_sources = energy_codes.selectExpr(
        "code AS energy_source_code", "true AS known_source"
    )
    records = (
        with_service_months(snapshots)
        .join(broadcast_if_small(known_states.distinct()), "plant_state", "left")
        .join(
            broadcast_if_small(known_sources.distinct()), "energy_source_code", "left"
        )
    )
    invalid_month_conditions = [
        isnull(month) & ~is_month_unspecified(*parts)
        for month, parts in SERVICE_MONTHS.items()
    ]
    rules = {
        "missing_key": expr(
            "plant_id IS NULL OR plant_name IS NULL OR generator_id IS NULL"
        ),
        "undated_file": report_date("file").isNull(),
        "unknown_state": expr("plant_state IS NOT NULL AND known_state IS NULL"),
        "unknown_source": expr(
            "energy_source_code IS NOT NULL AND known_source IS NULL"
        ),
        "bad_capacity": expr("coalesce(nameplate_capacity_mw, 0) <= 0"),
        "bad_position": expr(
            f"coalesce(latitude, longitude) IS NOT NULL AND ({VALID_COORDINATES_CONDITION}) IS NOT TRUE"
        ),
        "bad_month": greatest(*invalid_month_conditions),
        "retired_before_start": expr("retire_on < online_on"),
    }
    violations = concat_ws(
        ",", *(when(condition, name) for name, condition in rules.items())
    )
    return records.select(*snapshots.columns, violations.alias("broken_rules"))


def quarantine_records(
    snapshots: DataFrame,
    energy_codes: DataFrame,
    state_names: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write deduplicated records to the clean or quarantine partition, and return a row per record and violated rule.

    Both partitions are written in one pass, as ``records/outcome=clean`` and ``records/outcome=quarantine``.
    """
    validated = validate_records(snapshots.distinct(), energy_codes, state_names)
    classified = validated.withColumn(
        "outcome", expr("IF(broken_rules = '', 'clean', 'quarantine')")
    )
    quarantined = publish_table(
        classified, output_dir, "records", split_by=["outcome"]
    ).filter("outcome = 'quarantine'")
    return quarantined.selectExpr(
        "record_id", "explode(split(broken_rules, ',')) AS rule", "file"
    )


def find_key_conflicts(inventory: DataFrame) -> DataFrame:
    """Find duplicate generator keys in the inventory, with distinct value counts and the affected capacity."""
    row_counts = inventory.groupBy(*inventory.columns).count()
    return (
        row_counts.groupBy(*GENERATOR_KEY)
        .agg(
            F.sum("count").alias("inventory_rows"),
            count("*").alias("distinct_rows"),
            count_distinct("file").alias("files"),
            count_distinct("status").alias("statuses"),
            count_distinct("prime_mover").alias("prime_movers"),
            expr("sum(count * nameplate_capacity_mw) AS summed_mw"),
            F.max("nameplate_capacity_mw").alias("max_mw"),
        )
        .filter("inventory_rows > 1")
    )


def find_missing_generators(snapshots: DataFrame) -> DataFrame:
    """Find generators missing from the latest report, marking those still in the inventory as ``stale``."""
    latest_records = get_last_row_per_group(
        get_dated_reports(snapshots), GENERATOR_KEY, REPORT_ORDER
    )
    latest_records = materialize(
        latest_records.select(*GENERATOR_KEY, "report_date", "stage", "capacity_mw"),
        "last-listings",
    )
    has_generator_id = col("generator_id").isNotNull()
    latest_report_date = (
        latest_records.filter(has_generator_id).select(F.max("report_date")).scalar()
    )
    return (
        with_plant_year(latest_records)
        .filter(has_generator_id)
        .select(
            *GENERATOR_KEY,
            col("report_date").alias("last_report"),
            month_diff("report_date", latest_report_date).alias("months_missing"),
            "stage",
            "capacity_mw",
            expr("IF(in_plant_year, 'stale', 'dropped') AS fate"),
        )
        .filter("months_missing > 0")
    )


def check_completeness(snapshots: DataFrame) -> DataFrame:
    """Count the ``generators`` per district, stage and month, starting from the stage's first report.

    A district is the folder that holds the workbook. Months are filled in up to the latest report of
    any district, so districts that stop reporting are also detected. ``expected`` is the previous
    non-zero count, and ``verdict`` is ``missing``, ``short`` or ``ok``. This catches sheets that
    failed to load, whose generators would otherwise silently go stale in the inventory.
    """
    sheet_key = ["district", "stage"]
    generator_counts = (
        get_dated_reports(snapshots)
        .filter("generator_id IS NOT NULL")
        .withColumn("district", expr("split_part(file, '/', -2)"))
        .groupBy(*sheet_key, "report_date")
        .agg(count_distinct(*GENERATOR_KEY).alias("listed"))
    )
    generator_counts = materialize(generator_counts, "sheet-sizes")
    sheet_window = Window.partitionBy(*sheet_key).orderBy("report_date")
    end_date_exclusive = add_months(
        generator_counts.select(F.max("report_date")).scalar(), 1
    )
    month_spine = generator_counts.withColumns(
        {
            "span": month_diff(
                "report_date",
                coalesce(lead("report_date").over(sheet_window), end_date_exclusive),
            ),
            "listed_before": lag("listed").over(sheet_window),
        }
    ).withColumn("step", expr("explode(sequence(0, span - 1))"))
    return month_spine.selectExpr(
        *sheet_key,
        "add_months(report_date, step) AS report_date",
        "IF(step = 0, listed, 0) AS generators",
        "IF(step = 0, listed_before, listed) AS expected",
        f"""CASE WHEN step > 0 THEN 'missing'
                 WHEN listed < listed_before * {SHORT_SHEET_SHARE} THEN 'short'
                 ELSE 'ok' END AS verdict""",
    )


def generator_rule_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine snapshot rows with missing keys, unknown codes or invalid values."""
    return quarantine_records(
        *_load_register(spark, data_dir),
        output_dir or new_working_path(spark, "validation"),
    )


def inventory_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List generators that appear more than once in the published inventory and would be double-counted."""
    return find_key_conflicts(build_inventory(*_load_register(spark, data_dir)))


def vanished_generators(spark: SparkSession, data_dir: str) -> DataFrame:
    """List generators that are no longer reported and whether they remain in the inventory."""
    return find_missing_generators(read_table(spark, data_dir, "generator_snapshots"))


def register_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months in which a district's sheet for a stage is missing or has far fewer generators than before."""
    return check_completeness(read_table(spark, data_dir, "generator_snapshots"))


def remote_register_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing and incomplete sheets for the remote districts, which report irregularly."""
    return check_completeness(read_table(spark, data_dir, "remote_snapshots"))


def _load_register(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(
        spark, data_dir, "generator_snapshots", "energy_codes", "state_names"
    )
