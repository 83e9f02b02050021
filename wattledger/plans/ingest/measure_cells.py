"""Quarantine non-numeric measure cells, which produce no reading, along with their source location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get

from wattledger.functions.cells import is_populated, number, valid_year, whole_number
from wattledger.operators.sheets import data_rows
from wattledger.plans.ingest.production_sheets import (
    select_generation_sheets,
    build_column_metadata,
    extract_report_rows,
)
from wattledger.plans.production.releases import find_superseded_files
from wattledger.sinks.tables import publish_table
from wattledger.sources.tables import read_table
from wattledger.workspace import new_working_path


def publish_quarantine(
    sheet_rows: DataFrame,
    sheets: DataFrame,
    superseded_files: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write every populated, non-numeric measure cell to ``quarantined_cells`` with its raw value."""
    rows = data_rows(
        sheet_rows,
        sheets,
        "file",
        F.filter(
            build_column_metadata(), lambda column: column["role"] == "measure"
        ).alias("measures"),
        expr("int(array_position(names, 'PLANT ID') - 1) AS plant_column"),
        expr("int(array_position(names, 'YEAR') - 1) AS year_column"),
    )
    cells = rows.selectExpr("*", "inline(measures)").withColumn(
        "cell", get("cells", "column_index")
    )
    invalid_cells = cells.filter(is_populated("cell") & number("cell").isNull()).select(
        "file",
        "path",
        "row_index",
        "column_index",
        "cell",
        "metric",
        "month",
        whole_number(get("cells", "plant_column")).alias("plant_id"),
        valid_year(get("cells", "year_column")).alias("year"),
    )
    flagged_cells = invalid_cells.distinct().join(
        superseded_files.selectExpr("file", "true AS superseded"), "file", "left"
    )
    return publish_table(
        flagged_cells.fillna({"superseded": False}).drop("file"),
        output_dir,
        "quarantined_cells",
    )


def quarantine_measure_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine measure cells that cannot be parsed as numbers, so that no reading is dropped silently."""
    sheet_rows = read_table(spark, data_dir, "production_sheet_rows")
    sheets = select_generation_sheets(sheet_rows)
    superseded_files = find_superseded_files(extract_report_rows(sheet_rows, sheets))
    return publish_quarantine(
        sheet_rows,
        sheets,
        superseded_files,
        output_dir or new_working_path(spark, "quarantine"),
    )
