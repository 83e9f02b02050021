"""Detection and filtering of superseded production files.

The latest year is republished monthly as ``M_<n>_<year>``, and its values change between releases.
Only the highest release is used. All rows of a superseded file are dropped, including those for
earlier years; the rows of all other files are the *current rows*.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from wattledger.errors import RejectedInputError
from wattledger.functions.cells import valid_year
from wattledger.functions.filenames import extract_release_number
from wattledger.operators.joins import broadcast_if_small
from wattledger.sources.tables import read_table
from wattledger.workspace import materialize


def get_latest_year_per_file(reports: DataFrame, *keys: str) -> DataFrame:
    """Return the latest valid year per ``file`` as ``last_year``, materialized because classification reads it twice."""
    files = reports.groupBy(*keys, "file").agg(
        F.max(valid_year("year")).alias("last_year")
    )
    return materialize(files, "file-years")


def classify_release_files(files: DataFrame) -> DataFrame:
    """Add ``release_number`` and ``verdict`` to a DataFrame with ``file`` and ``last_year`` columns.

    A file with no rows for the latest year is ``history``. The others are ``newest``, ``superseded``,
    or ``unnumbered`` if the file name has no release number.
    """
    numbered = files.withColumn(
        "release_number", extract_release_number("file", "last_year")
    )
    latest_release = numbered.selectExpr(
        "max(struct(last_year, release_number))"
    ).scalar()
    return numbered.withColumn("newest", latest_release).selectExpr(
        *files.columns,
        "IF(last_year = newest.last_year, release_number, NULL) AS release_number",
        """CASE WHEN last_year IS NULL OR last_year < newest.last_year THEN 'history'
                WHEN release_number IS NULL THEN 'unnumbered'
                WHEN release_number < newest.release_number THEN 'superseded'
                ELSE 'newest' END AS verdict""",
    )


def find_superseded_files(reports: DataFrame) -> DataFrame:
    """Return the ``file`` names superseded by a later release, with a broadcast hint if the result is small."""
    return broadcast_if_small(
        classify_release_files(get_latest_year_per_file(reports))
        .filter("verdict = 'superseded'")
        .select("file")
    )


def get_current_rows(reports: DataFrame) -> DataFrame:
    """Filter out rows from superseded files."""
    return reports.join(find_superseded_files(reports), "file", "left_anti")


def get_validated_current_rows(reports: DataFrame) -> DataFrame:
    """Like :func:`get_current_rows`, but raise ``RejectedInputError`` if a latest-year file has no release number."""
    excluded_files = broadcast_if_small(
        classify_release_files(get_latest_year_per_file(reports))
        .filter("verdict IN ('superseded', 'unnumbered')")
        .select("file", "verdict")
    )
    unnumbered = excluded_files.filter("verdict = 'unnumbered'").orderBy("file").first()
    if unnumbered:
        raise RejectedInputError(
            f"{unnumbered.file} holds rows of the latest year, but its name has no M_<n>_<year>."
        )
    return reports.join(excluded_files, "file", "left_anti")


def count_release_records(reports: DataFrame) -> DataFrame:
    """Return each file's ``verdict``, record count and number of records outside the latest year."""
    records = reports.select(
        "file", valid_year("year").alias("year"), "record_id"
    ).distinct()
    file_counts = (
        records.groupBy("file", "year")
        .count()
        .groupBy("file")
        .agg(
            F.max("year").alias("last_year"),
            F.sum("count").alias("records"),
            max_by("count", "year").alias("last_year_records"),
        )
    )
    return classify_release_files(materialize(file_counts, "file-records")).selectExpr(
        "file",
        "last_year",
        "release_number",
        "verdict",
        "records",
        "IF(verdict = 'history', records, records - last_year_records) AS other_year_records",
    )


def load_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the production reports from ``data_dir``, excluding superseded files."""
    return get_current_rows(read_table(spark, data_dir, "production_reports"))


def release_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which production files are superseded by a later release and how many rows are dropped as a result."""
    return count_release_records(read_table(spark, data_dir, "production_reports"))
