"""Monthly time series of generation and fuel use for each plant.

A series is identified by its *sensor* name, ``<fuel> - <prime mover> - <fuel class> - <metric>``, followed by
`` Unit <id>`` for a nuclear reactor. When several rows report the same sensor and month, such as a
preview and a final release, the result is the mean of the distinct values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, lit

from wattledger.functions.cells import is_distinct_from, text_or_empty, valid_year
from wattledger.functions.columns import prevent_inlining
from wattledger.layouts import (
    BLANK_FUEL_CODE,
    ELECTRIC_FUEL,
    COLUMN_FAMILIES,
    GROSS_GENERATION,
    METRIC_COLUMNS,
    METRICS,
    NET_GENERATION,
    PLACEHOLDER,
    TOTAL_FUEL,
    Metric,
    month_columns,
)
from wattledger.operators.lookups import (
    CODE_COLUMNS,
    build_code_lookup,
    decode_production_codes,
)
from wattledger.operators.means import compute_monthly_distinct_means
from wattledger.operators.partitioning import repartition_by_source_size
from wattledger.operators.ranking import add_row_numbers
from wattledger.operators.reshape import (
    aggregate_months,
    parse_month_cells,
    pivot_sensors,
    unpivot_families,
    explode_months,
)
from wattledger.plans.production.releases import get_current_rows, load_current_rows
from wattledger.session import run_concurrently
from wattledger.sinks.tables import publish_tables
from wattledger.sources.locations import read_lookup
from wattledger.sources.tables import read_table, repartition_to_cores
from wattledger.workspace import materialize, new_working_path

SENSOR_KEY = ["plant_id", "sensor_name"]
SENSOR_PARTS = ["fuel", "mover", "mer", "metric", "unit"]
SERIES_KEY = ["plant_id", "measured_on", "sensor_name"]
SERIES_COLUMNS = [*SERIES_KEY, "value"]

_TOTAL_COLUMNS = {
    "net_mwh": NET_GENERATION,
    "gross_mwh": GROSS_GENERATION,
    "elec_mmbtu": ELECTRIC_FUEL,
    "total_mmbtu": TOTAL_FUEL,
}
_SENSOR_NAME_EXPR = "concat(concat_ws(' - ', fuel, mover, mer, metric), IF(unit = '', '', ' Unit '), unit)"


def filter_valid_rows(reports: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows with a plant id, a valid year and a non-blank fuel code.

    The result has ``plant_id``, the parsed ``year``, the three codes, a derived ``unit`` and the given ``columns``.
    """
    filtered = reports.filter(is_distinct_from(CODE_COLUMNS["fuel"], BLANK_FUEL_CODE))
    typed = filtered.withColumns(
        {"year": valid_year("year"), "unit": text_or_empty("nuclear_unit_id")}
    )
    projected = typed.selectExpr(
        "plant_id", "year", *CODE_COLUMNS.values(), "unit", *columns
    )
    return projected.filter("plant_id IS NOT NULL AND year IS NOT NULL")


def build_sensor_year_rows(
    reports: DataFrame,
    code_lookup: DataFrame,
    metrics: Sequence[Metric] = METRICS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per report row and metric with numeric data, holding its sensor name and monthly ``numbers``.

    A row is dropped unless all three of its codes decode. ``parts`` holds the sensor name components.
    """
    metric_names = {metric.family: metric.wording for metric in metrics}
    value_columns = [
        column for family in metric_names for column in month_columns(family)
    ]
    decoded = decode_production_codes(
        filter_valid_rows(repartition_to_cores(reports), [*keep, *value_columns]),
        code_lookup,
    )
    unpivoted = unpivot_families(
        decoded,
        metric_names,
        "metric",
        ["plant_id", "year", *CODE_COLUMNS, "unit", *keep],
    )
    parsed = unpivoted.withColumn(
        "numbers", prevent_inlining(parse_month_cells("cells"))
    )
    return parsed.filter("array_max(numbers) IS NOT NULL").selectExpr(
        "plant_id",
        "year",
        *keep,
        f"{_SENSOR_NAME_EXPR} AS sensor_name",
        f"struct({', '.join(SENSOR_PARTS)}) AS parts",
        "numbers",
    )


def build_series_year_rows(
    reports: DataFrame, code_lookup: DataFrame, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Build series from report rows, as one row of twelve ``numbers`` per sensor and year.

    Only the columns of the requested ``metrics`` are read. Each row also has its sensor name components;
    if different components produce the same name, the minimum is used for the whole series. The
    aggregated rows are partitioned by plant so that downstream reports avoid another shuffle.
    """
    means = repartition_by_source_size(
        compute_monthly_distinct_means(
            build_sensor_year_rows(reports, code_lookup, metrics), SENSOR_KEY
        ),
        "plant_id",
    )
    with_canonical_parts = means.withColumn(
        "parts", F.min("parts").over(Window.partitionBy(*SENSOR_KEY))
    )
    return with_canonical_parts.select(*SENSOR_KEY, "parts.*", "year", "numbers")


def build_series(
    reports: DataFrame, code_lookup: DataFrame, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Explode the output of :func:`build_series_year_rows` to one row per month, omitting months with no value."""
    return explode_months(build_series_year_rows(reports, code_lookup, metrics))


def has_monthly_data() -> Column:
    """Return a predicate for report rows with at least one populated month cell, even if its value is invalid."""
    populated_exprs = (
        f"IF({column} != '{PLACEHOLDER}', true, NULL)"
        for family in COLUMN_FAMILIES
        for column in month_columns(family)
    )
    any_populated = expr(f"coalesce({', '.join(populated_exprs)})")
    return (
        is_distinct_from("year", PLACEHOLDER)
        & is_distinct_from(CODE_COLUMNS["fuel"], BLANK_FUEL_CODE)
        & any_populated
    )


def parse_reports(
    reports: DataFrame, code_lookup: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the month cells once for a multi-output job, materializing one row per populated report row and metric.

    ``unreadable`` counts cells with text other than a number or the placeholder. ``year`` is null if invalid, and
    ``sensor_name`` is null if any code fails to decode; :func:`build_series_from_parsed` drops such rows.
    """
    flagged = repartition_to_cores(reports).withColumn(
        "reporting", prevent_inlining(has_monthly_data())
    )
    populated = flagged.filter("plant_id IS NOT NULL AND reporting")
    typed = populated.withColumns(
        {"year": valid_year("year"), "unit": text_or_empty("nuclear_unit_id")}
    )
    unpivoted = unpivot_families(
        decode_production_codes(typed, code_lookup, "left"),
        {metric.family: metric.wording for metric in METRICS},
        "metric",
        ["plant_id", "year", *CODE_COLUMNS, "unit", *keep],
    )
    unreadable_count = " + ".join(
        f"IF(cells[{i}] != '{PLACEHOLDER}' AND numbers[{i}] IS NULL, 1, 0)"
        for i in range(12)
    )
    parsed = unpivoted.withColumn(
        "numbers", prevent_inlining(parse_month_cells("cells"))
    ).selectExpr(
        "plant_id",
        "year",
        *keep,
        "metric",
        "numbers",
        f"{unreadable_count} AS unreadable",
        f"IF(concat(fuel, mover, mer) IS NULL, NULL, {_SENSOR_NAME_EXPR}) AS sensor_name",
    )
    return materialize(parsed, "parsed-reports")


def build_series_from_parsed(parsed: DataFrame) -> DataFrame:
    """Build series from the output of :func:`parse_reports`, as one row of twelve ``numbers`` per sensor and year."""
    valid_rows = parsed.dropna(subset=["year", "sensor_name"]).filter(
        "array_max(numbers) IS NOT NULL"
    )
    return compute_monthly_distinct_means(
        valid_rows.select(*SENSOR_KEY, "year", "numbers"), SENSOR_KEY
    )


def publish_series(
    reports: DataFrame, code_lookup: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``monthly_series`` and each file's count of ``unreadable_cells`` from current rows; return the series."""
    parsed = parse_reports(reports, code_lookup, keep=["file", "record_id"])
    parse_failures = parsed.filter("unreadable > 0 AND year IS NOT NULL").select(
        "file", "record_id", "metric", "unreadable"
    )
    return publish_tables(
        output_dir,
        monthly_series=explode_months(build_series_from_parsed(parsed)).select(
            *SERIES_COLUMNS
        ),
        unreadable_cells=parse_failures.distinct()
        .groupBy("file")
        .agg(F.sum("unreadable").alias("unreadable_cells")),
    )["monthly_series"]


def unpivot_readings(reports: DataFrame) -> DataFrame:
    """Unpivot to one row per record, metric and month with a numeric value, keeping the raw codes."""
    records = filter_valid_rows(
        reports, ["record_id", "file", *METRIC_COLUMNS]
    ).distinct()
    id_columns = [
        "record_id",
        "plant_id",
        *CODE_COLUMNS.values(),
        "unit",
        "file",
        "year",
    ]
    year_rows = (
        unpivot_families(
            records,
            {metric.family: metric.label for metric in METRICS},
            "metric",
            id_columns,
        )
        .withColumn("numbers", parse_month_cells("cells"))
        .withColumnsRenamed(
            {column: f"{kind}_code" for kind, column in CODE_COLUMNS.items()}
        )
    )
    return explode_months(year_rows).select(
        "record_id",
        "metric",
        "measured_on",
        "plant_id",
        "fuel_code",
        "mover_code",
        "mer_code",
        "unit",
        "file",
        "value",
    )


def catalog_sensors(series: DataFrame) -> DataFrame:
    """Return one row per series with its name components, date range and month counts."""
    return series.groupBy(*SENSOR_KEY, *SENSOR_PARTS).agg(
        F.min("measured_on").alias("first_month"),
        F.max("measured_on").alias("last_month"),
        count("*").alias("months"),
        expr("count_if(value = 0) AS zero_months"),
    )


def sum_by_plant_month(series: DataFrame) -> DataFrame:
    """Sum each metric across sensors per plant and month. A metric with no sensors is null."""
    totals = (
        expr(f"sum(value) FILTER (WHERE metric = '{metric.wording}') AS {name}")
        for name, metric in _TOTAL_COLUMNS.items()
    )
    return series.groupBy("plant_id", "measured_on").agg(
        *totals, count("*").alias("sensors")
    )


def aggregate_plant_output(
    generation_years: DataFrame, agg_function: str = "sum"
) -> DataFrame:
    """Aggregate sensors to ``net_mwh`` per plant and month with the SQL ``agg_function``, partitioned by plant."""
    plant_years = repartition_by_source_size(
        aggregate_months(generation_years, ["plant_id"], agg_function), "plant_id"
    )
    return explode_months(plant_years).withColumnRenamed("value", "net_mwh")


def build_plant_series(
    reports: DataFrame, code_lookup: DataFrame, plant_id: int | None
) -> DataFrame:
    """Build one plant's series, with a ``position`` row number ordered by month and sensor name.

    Releases are classified across all ``reports``; the plant filter is pushed down to the scan of the month columns.
    """
    plant_rows = get_current_rows(reports).filter(col("plant_id") == lit(plant_id))
    series = build_series(plant_rows, code_lookup).select(*SERIES_COLUMNS)
    return add_row_numbers(
        series, ["plant_id"], col("measured_on"), ["sensor_name"]
    ).select(*SERIES_COLUMNS, "position")


def find_plant_with_most_records(reports: DataFrame) -> int | None:
    """Return the id of the plant with the most records, breaking ties by lowest id."""
    record_counts = reports.groupBy("plant_id").agg(
        count_distinct("record_id").alias("records")
    )
    top_plant = (
        record_counts.filter("plant_id IS NOT NULL")
        .orderBy(desc("records"), "plant_id")
        .first()
    )
    return top_plant.plant_id if top_plant else None


def load_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the code lookup from ``data_dir``, which may hold the code lists as tables or raw files."""
    code_lists = (
        read_lookup(spark, data_dir, name)
        for name in ("energy_codes", "mover_codes", "mer_codes")
    )
    return build_code_lookup(*code_lists)


def load_series_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the current rows and the code lookup from ``data_dir`` concurrently."""
    return run_concurrently(
        spark,
        lambda: load_current_rows(spark, data_dir),
        lambda: load_code_lookup(spark, data_dir),
    )


def load_series(
    spark: SparkSession, data_dir: str, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Load the current series from ``data_dir``, including the sensor name components."""
    return build_series(*load_series_inputs(spark, data_dir), metrics)


def load_generation_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the net generation series from ``data_dir``, with one row per sensor and year."""
    return build_series_year_rows(
        *load_series_inputs(spark, data_dir), [NET_GENERATION]
    )


def load_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly net generation series from ``data_dir``."""
    return explode_months(load_generation_years(spark, data_dir))


def load_plant_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``net_mwh`` per plant and month from ``data_dir``."""
    return aggregate_plant_output(load_generation_years(spark, data_dir))


def monthly_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot wide yearly production reports into named monthly series for each plant."""
    return publish_series(
        *load_series_inputs(spark, data_dir),
        output_dir or new_working_path(spark, "series"),
    )


def monthly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every current monthly reading with its raw codes and source record."""
    return unpivot_readings(load_current_rows(spark, data_dir))


def sensor_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each plant's series with its fuel, prime mover, metric and date range."""
    return catalog_sensors(load_series(spark, data_dir))


def plant_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each plant's generation and fuel use per month, with one column per metric."""
    return sum_by_plant_month(load_series(spark, data_dir))


def single_plant_series(
    spark: SparkSession, data_dir: str, plant_id: int | None = None
) -> DataFrame:
    """Return one plant's series in export order, defaulting to the plant with the most records."""
    reports = read_table(spark, data_dir, "production_reports")
    selected_plant_id = (
        find_plant_with_most_records(reports) if plant_id is None else plant_id
    )
    return build_plant_series(
        reports, load_code_lookup(spark, data_dir), selected_plant_id
    )


def single_plant_table(
    spark: SparkSession, data_dir: str, plant_id: int | None = None
) -> DataFrame:
    """Preview one plant's export file, with a row per month and a column per sensor."""
    series = materialize(
        single_plant_series(spark, data_dir, plant_id).drop("position"), "plant"
    )
    return pivot_sensors(
        series,
        sorted(
            row.sensor_name for row in series.select("sensor_name").distinct().collect()
        ),
    )
