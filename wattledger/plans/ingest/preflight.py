"""Stage a batch of raw workbooks in the working directory and validate it before any output is overwritten."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, when

from wattledger.errors import RejectedInputError
from wattledger.layouts import PRODUCTION_KEYS, REGISTER_KEYS
from wattledger.operators.sheets import find_missing_key_columns, build_sheet_errors
from wattledger.plans.ingest.files import (
    EXTRACT_ROOT,
    get_linked_paths,
    filter_production_workbooks,
)
from wattledger.plans.ingest.production_sheets import (
    select_generation_sheets,
    extract_report_rows,
)
from wattledger.plans.ingest.register_sheets import route_sheets, extract_snapshot_rows
from wattledger.plans.inventory.reports import find_undated_files
from wattledger.plans.production.releases import (
    get_latest_year_per_file,
    classify_release_files,
)
from wattledger.session import run_concurrently
from wattledger.sinks.tables import publish_table
from wattledger.sources.locations import read_stored_files, read_stored_pages
from wattledger.sources.workbooks import (
    read_workbooks_by_path,
    read_workbooks,
    get_readable_rows,
    get_unreadable_files,
)
from wattledger.workspace import materialize, new_working_path

# Without a report date or a release number, a file cannot be ranked against the others.
UNRANKABLE = ("undated_file", "unnumbered_release")
BLOCKING = ("column_nowhere", *UNRANKABLE)

_FINDING_MESSAGES = {
    "column_nowhere": "No sheet that could be loaded has the column {detail}.",
    "undated_file": "{path} lists plants, but is not named <month>_generator<year>.",
    "unnumbered_release": "{path} holds rows of the latest year, but its name has no M_<n>_<year>.",
    "dead_link": "{path} is linked but not stored.",
    "unreadable": "{path} cannot be read as a workbook.",
    "failed_sheet": "{path} has a sheet that could not be loaded ({detail}).",
    "missing_column": "{path} has a sheet without the column {detail}.",
}
ALL_FINDINGS = tuple(_FINDING_MESSAGES)


@dataclass(frozen=True)
class StagedBatch:
    """One job's staged input: the file ``scan``, validated ``sheets``, extracted ``rows``, errors and findings."""

    scan: DataFrame
    sheets: DataFrame
    rows: DataFrame
    errors: DataFrame
    findings: DataFrame

    def stop_at(self, finding_types: Collection[str]) -> None:
        """Raise ``RejectedInputError``, naming the file or column, if the batch has any of ``finding_types``."""
        matching_findings = self.findings.filter(col("finding").isin(*finding_types))
        if first_match := matching_findings.orderBy(
            asc_nulls_last("path"), "finding", "detail"
        ).first():
            raise RejectedInputError(
                _FINDING_MESSAGES[first_match.finding].format(
                    path=first_match.path, detail=first_match.detail
                )
            )


def stage_registers(
    spark: SparkSession, pages_path: str, workbooks_path: str
) -> StagedBatch:
    """Read each workbook linked from the index pages once. Links are file paths within ``workbooks_path``."""
    files = read_stored_files(spark, workbooks_path, "/")
    links = materialize(get_linked_paths(read_stored_pages(spark, pages_path)), "links")
    scan = materialize(read_workbooks_by_path(files, links), "register-scan")
    sheets = route_sheets(get_readable_rows(scan))
    rows = materialize(
        extract_snapshot_rows(get_readable_rows(scan), sheets), "snapshots"
    )

    dead_links = links.join(files.select("path"), "path", "left_anti").selectExpr(
        "path", "'dead_link' AS problem"
    )
    errors = build_sheet_errors(
        sheets, REGISTER_KEYS, get_unreadable_files(scan), dead_links
    )
    undated_sheets = sheets.join(
        find_undated_files(rows.filter("plant_name IS NOT NULL")), "file"
    )
    findings = _build_findings(
        "inventory",
        errors,
        find_missing_key_columns(sheets, REGISTER_KEYS),
        undated_sheets,
        "undated_file",
    )
    return StagedBatch(scan, sheets, rows, errors, findings)


def stage_production_reports(
    spark: SparkSession,
    extracts_path: str,
    legacy: bool = False,
    root: str = EXTRACT_ROOT,
) -> StagedBatch:
    """Read production workbooks from an extract directory, or a table of files whose paths start with ``root``."""
    workbooks = filter_production_workbooks(
        read_stored_files(spark, extracts_path, root), root
    )
    scan = materialize(read_workbooks(workbooks, legacy), "production-scan")
    sheets = select_generation_sheets(get_readable_rows(scan))
    rows = materialize(extract_report_rows(get_readable_rows(scan), sheets), "reports")

    errors = build_sheet_errors(sheets, PRODUCTION_KEYS, get_unreadable_files(scan))
    unnumbered_files = classify_release_files(
        get_latest_year_per_file(rows, "path")
    ).filter("verdict = 'unnumbered'")
    findings = _build_findings(
        "production",
        errors,
        find_missing_key_columns(sheets, PRODUCTION_KEYS),
        unnumbered_files,
        "unnumbered_release",
    )
    return StagedBatch(scan, sheets, rows, errors, findings)


def run_preflight(
    spark: SparkSession,
    pages_path: str,
    workbooks_path: str,
    extracts_path: str,
    output_dir: str,
    legacy: bool = False,
) -> DataFrame:
    """Validate both jobs' inputs, then write and return the ``findings``. Blocking findings do not raise here."""
    register_batch, production_batch = run_concurrently(
        spark,
        lambda: stage_registers(spark, pages_path, workbooks_path),
        lambda: stage_production_reports(spark, extracts_path, legacy),
    )
    return publish_table(
        register_batch.findings.union(production_batch.findings), output_dir, "findings"
    )


def publication_preflight(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the stored workbooks of both jobs and report which findings would block publication."""
    pages_path = f"{data_dir}/index_pages.parquet"
    files_path = f"{data_dir}/workbook_files.parquet"
    return run_preflight(
        spark,
        pages_path,
        files_path,
        files_path,
        output_dir or new_working_path(spark, "preflight"),
    )


def _build_findings(
    job: str,
    errors: DataFrame,
    missing_columns: DataFrame,
    unrankable_files: DataFrame,
    unrankable_reason: str,
) -> DataFrame:
    problem = col("problem")
    is_sheet_failure = ~problem.isin(*ALL_FINDINGS)
    error_findings = errors.select(
        "path",
        when(is_sheet_failure, "failed_sheet").otherwise(problem).alias("finding"),
        when(is_sheet_failure, problem)
        .when(problem == "missing_column", col("detail"))
        .alias("detail"),
    )
    findings = error_findings.union(
        missing_columns.selectExpr("NULL", "'column_nowhere'", "name")
    ).union(unrankable_files.selectExpr("path", f"'{unrankable_reason}'", "NULL"))
    return findings.distinct().select(
        lit(job).alias("job"), "*", col("finding").isin(*BLOCKING).alias("blocking")
    )
