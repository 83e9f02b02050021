"""Data quality checks for the cells, totals and codes of the raw production reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, count_distinct, expr, lit

from wattledger.functions.cells import number
from wattledger.functions.columns import prevent_inlining
from wattledger.layouts import ANNUAL_TOTALS, COLUMN_FAMILIES, PLACEHOLDER
from wattledger.operators.lookups import CODE_COLUMNS
from wattledger.operators.reshape import parse_month_cells, unpivot_families
from wattledger.plans.production.releases import load_current_rows
from wattledger.plans.production.series import load_series_inputs
from wattledger.sources.tables import read_table, repartition_to_cores

# Maximum rounding error in the sum of twelve monthly values, each rounded to the nearest integer.
TOTAL_TOLERANCE = 6

_EXACT_DECIMAL_TYPE = "decimal(37, 18)"


def profile_cells(reports: DataFrame) -> DataFrame:
    """Count the null, placeholder, numeric and unparseable month cells per file and column family."""
    records = unpivot_families(
        reports,
        dict(zip(COLUMN_FAMILIES, COLUMN_FAMILIES)),
        "family",
        ["file", "record_id"],
    ).distinct()
    cells = records.selectExpr("file", "family", "explode(cells) AS cell").withColumn(
        "value", number("cell")
    )
    return cells.groupBy("file", "family").agg(
        expr("count_if(cell IS NULL) AS null_cells"),
        expr(f"count_if(cell = '{PLACEHOLDER}') AS dot_cells"),
        expr("count(value) AS number_cells"),
        expr(f"count_if(cell != '{PLACEHOLDER}' AND value IS NULL) AS bad_cells"),
        expr("count_if(value = 0) AS zero_cells"),
        expr("count_if(value < 0) AS negative_cells"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
    )


def reconcile_totals(reports: DataFrame) -> DataFrame:
    """Find records and families whose monthly sum differs from the reported annual total by more than the tolerance.

    A double-precision prefilter drops rows that clearly match. The rest are compared as decimals, so that a
    difference of exactly the tolerance passes. Only values with over nineteen integer digits fall back to doubles.
    """
    id_columns = ["record_id", "plant_id", "file"]
    families = dict(zip(ANNUAL_TOTALS, ANNUAL_TOTALS))
    when_clauses = " ".join(
        f"WHEN '{family}' THEN {column}" for family, column in ANNUAL_TOTALS.items()
    )
    totals = (
        unpivot_families(
            repartition_to_cores(reports),
            families,
            "family",
            [*id_columns, *ANNUAL_TOTALS.values()],
        )
        .withColumn("total", expr(f"CASE family {when_clauses} END"))
        .withColumn("stated_total", prevent_inlining(number("total")))
        .withColumn("numbers", prevent_inlining(parse_month_cells("cells")))
        .withColumn(
            "month_sum",
            expr(
                "aggregate(numbers, 0D, (so_far, value) -> so_far + coalesce(value, 0))"
            ),
        )
    )
    float_diff = expr("abs(month_sum - stated_total)")
    float_error = expr(
        "1e-11 * greatest(abs(stated_total), array_max(numbers), -array_min(numbers))"
    )
    exact_sum = _exact_sum(F.filter("cells", lambda cell: number(cell).isNotNull()))
    exact_diff = expr(f"abs(exact_sum - try_cast(total AS {_EXACT_DECIMAL_TYPE}))")
    return (
        totals.filter(float_diff + float_error >= TOTAL_TOLERANCE)
        .withColumn("exact_sum", prevent_inlining(exact_sum))
        .filter(coalesce(exact_diff > TOTAL_TOLERANCE, float_diff > TOTAL_TOLERANCE))
        .selectExpr(
            "record_id",
            "family",
            "plant_id",
            "file",
            "size(array_compact(numbers)) AS months",
            "coalesce(double(exact_sum), month_sum) AS month_sum",
            "stated_total",
        )
        .distinct()
    )


def find_unmatched_codes(reports: DataFrame, code_lookup: DataFrame) -> DataFrame:
    """Find codes that fail to decode, with the reason, record count and a ``suggestion`` for case or spacing errors."""
    stack_args = ", ".join(
        f"'{kind}', {column}" for kind, column in CODE_COLUMNS.items()
    )
    record_codes = reports.selectExpr(
        "record_id",
        "plant_id",
        f"stack({len(CODE_COLUMNS)}, {stack_args}) AS (kind, code)",
    )
    unmatched = (
        record_codes.join(
            code_lookup.withColumn("listed", lit(True)), ["kind", "code"], "left"
        )
        .filter("description IS NULL")
        .groupBy("kind", "code", "listed")
        .agg(
            count_distinct("record_id").alias("records"),
            count_distinct("plant_id").alias("plants"),
        )
    )
    known_codes = code_lookup.filter("description IS NOT NULL").selectExpr(
        "kind AS known_kind", "code AS suggestion"
    )
    return unmatched.join(
        known_codes,
        expr("kind = known_kind AND upper(trim(code)) = suggestion"),
        "left",
    ).selectExpr(
        "kind",
        "code",
        "CASE WHEN code IS NULL THEN 'null_code' WHEN listed THEN 'no_description' ELSE 'unknown' END AS reason",
        "records",
        "plants",
        "suggestion",
    )


def measure_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each production file's month cells: numbers, placeholders, nulls and unparseable text."""
    return profile_cells(read_table(spark, data_dir, "production_reports"))


def annual_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each current report row's twelve monthly values with its reported annual total."""
    return reconcile_totals(load_current_rows(spark, data_dir))


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the codes that fail to decode, causing rows to be silently dropped from the series."""
    return find_unmatched_codes(*load_series_inputs(spark, data_dir))


def _exact_sum(numeric_strings: Column) -> Column:
    zero = lit(0).cast(_EXACT_DECIMAL_TYPE)
    return aggregate(
        numeric_strings,
        zero,
        lambda acc, x: (acc + x.try_cast(_EXACT_DECIMAL_TYPE)).try_cast(
            _EXACT_DECIMAL_TYPE
        ),
    )
