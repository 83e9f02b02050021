"""Discovery and reading of input files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, min_by, size, split, struct, substr

from wattledger.functions.filenames import base_name, strip_lock_file_prefix
from wattledger.operators.joins import salted_join, with_group_totals
from wattledger.sinks.tables import publish_table
from wattledger.sources.folders import get_file_sizes
from wattledger.sources.lookup_files import (
    incomplete_code_lists,
    malformed_state_mappings,
    parse_code_lists,
    parse_state_mappings,
)
from wattledger.sources.pages import extract_links
from wattledger.sources.tables import read_table, read_tables
from wattledger.sources.workbooks import (
    filter_legacy_files,
    read_workbooks,
    get_readable_rows,
    get_unreadable_files,
)
from wattledger.workspace import materialize, new_working_path

EXTRACT_ROOT = "extracts/"
EXTRACT_DEPTHS = (2, 3)

# Matches any character followed by "xlsx", anywhere in the link.
WORKBOOK_LINK_PATTERN = "(?s).xlsx"


def find_workbook_links(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Extract each page's workbook links, flagging those that exactly match a file path as ``stored``."""
    links = materialize(extract_links(pages, WORKBOOK_LINK_PATTERN), "links")
    stored_paths = files.selectExpr("path AS href", "true AS stored")
    return salted_join(links, stored_paths, ["href"], "page_id", "left").fillna(
        {"stored": False}
    )


def get_linked_paths(pages: DataFrame) -> DataFrame:
    """Return each distinct workbook ``path`` linked from the pages."""
    return (
        extract_links(pages, WORKBOOK_LINK_PATTERN)
        .selectExpr("href AS path")
        .distinct()
    )


def filter_production_workbooks(
    files: DataFrame, root: str = EXTRACT_ROOT
) -> DataFrame:
    """Filter files to production workbooks, based only on their paths."""
    return (
        _filter_under_root(files, root)
        .filter("eligible AND path = resolved")
        .select(*files.columns)
    )


def classify_extracts(files: DataFrame, root: str = EXTRACT_ROOT) -> DataFrame:
    """Classify every file under ``root`` as ``workbook``, ``lock``, ``orphan_lock`` or ``ignored``.

    Workbooks are two or three directories deep, have ``.xls`` in their name, and are not hidden. A lock
    file is resolved to the ``workbook_path`` it belongs to, and is an orphan if there is none.
    """
    workbooks = filter_production_workbooks(files, root).selectExpr(
        "path AS workbook_path"
    )
    return (
        _filter_under_root(get_file_sizes(files), root)
        .join(workbooks, expr("eligible AND resolved = workbook_path"), "left")
        .selectExpr(
            "path",
            "file",
            "depth",
            "size_bytes",
            """CASE WHEN NOT eligible THEN 'ignored'
                WHEN path = resolved THEN 'workbook'
                WHEN workbook_path IS NOT NULL THEN 'lock'
                ELSE 'orphan_lock' END AS verdict""",
            "workbook_path",
        )
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find non-empty duplicate files by content hash, with the earliest modified file as ``original_path``.

    The production job treats a ``renamed`` duplicate as a separate file and may mistake it for
    another release. Only digests are shuffled, never file contents.
    """
    digests = files.filter("length(content) > 0").selectExpr(
        "path", "modified_at", "sha2(content, 256) AS digest"
    )
    earliest_path = min_by("path", struct("modified_at", "path"))
    with_original = with_group_totals(
        materialize(digests, "digests"), ["digest"], "path", original_path=earliest_path
    )
    is_renamed = base_name("path") != base_name("original_path")
    return with_original.filter("path != original_path").select(
        "path", "original_path", is_renamed.alias("renamed")
    )


def scan_files(files: DataFrame, output_dir: str, legacy: bool = False) -> DataFrame:
    """Write the ``sheet_rows`` and ``errors`` tables, and return each non-null cell with its position."""
    scan = publish_table(read_workbooks(files, legacy), output_dir, "sheet_rows")
    publish_table(get_unreadable_files(scan), output_dir, "errors")
    return (
        get_readable_rows(scan)
        .selectExpr(
            "path",
            "sheet_index",
            "sheet_name",
            "row_index",
            "posexplode(cells) AS (column_index, cell)",
        )
        .filter("cell IS NOT NULL")
    )


def scan_legacy_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Run :func:`scan_files` on the binary .xls workbooks in ``files``."""
    return scan_files(filter_legacy_files(files), output_dir, legacy=True)


def workbook_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the workbook links on stored index pages and flag those that have a stored file."""
    return find_workbook_links(
        *read_tables(spark, data_dir, "index_pages", "workbook_files")
    )


def discover_production_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify files under the extract root as production workbooks, lock files or ignored files."""
    return classify_extracts(read_table(spark, data_dir, "workbook_files"))


def duplicate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List production workbooks that are byte-for-byte copies of another, and whether the name differs."""
    return find_duplicate_files(
        filter_production_workbooks(read_table(spark, data_dir, "workbook_files"))
    )


def scan_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse every stored file into text cells with their positions, recording unreadable files and their errors."""
    return scan_files(
        read_table(spark, data_dir, "workbook_files"),
        output_dir or new_working_path(spark, "scan"),
    )


def scan_legacy_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse legacy binary .xls workbooks into the same sheet row and cell schemas as newer files."""
    archived, recent = read_tables(
        spark, data_dir, "legacy_workbook_files", "workbook_files"
    )
    return scan_legacy_files(
        archived.union(recent), output_dir or new_working_path(spark, "legacy-scan")
    )


def read_code_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the fuel, prime-mover and fuel-class lists from raw CSV, recording files with missing columns."""
    files = read_table(spark, data_dir, "lookup_files")
    publish_table(
        incomplete_code_lists(files),
        output_dir or new_working_path(spark, "code-lists"),
        "errors",
    )
    return parse_code_lists(files)


def read_state_mappings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load state names from raw JSON, recording files that are not a single flat object."""
    files = read_table(spark, data_dir, "lookup_files")
    publish_table(
        malformed_state_mappings(files),
        output_dir or new_working_path(spark, "state-names"),
        "errors",
    )
    return parse_state_mappings(files)


def _filter_under_root(files: DataFrame, root: str) -> DataFrame:
    path = col("path")
    depth = size(split(path, "/")) - (root.count("/") + 1)
    is_hidden = substr(path, lit(len(root) + 1)).rlike(r"(\A|/)\.")
    return files.filter(path.startswith(root)).withColumns(
        {
            "file": base_name(path),
            "depth": depth,
            "eligible": depth.isin(*EXTRACT_DEPTHS)
            & base_name(path).contains(".xls")
            & ~is_hidden,
            "resolved": strip_lock_file_prefix(path),
        }
    )
