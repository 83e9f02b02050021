"""Path utilities for any file system that Spark supports."""

import re
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def locate(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern."""
    escaped_folder = "".join(
        f"\\{char}" if char in "\\*?[]{}" else char for char in folder
    )
    file_system, glob = locate(spark, f"{escaped_folder}/{pattern}")
    return [
        status.getPath().toString() for status in file_system.globStatus(glob) or ()
    ]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path with its scheme, as it appears in Spark file listings."""
    file_system, path = locate(spark, location)
    return file_system.makeQualified(path).toString().rstrip("/")


def to_arrow_uri(spark: SparkSession, location: str) -> str:
    """Convert a location to a pyarrow file system URI, for tasks that open files directly."""
    scheme, authority, path = re.match(
        r"(?s)([^:]+):(?://([^/]*))?(.*)", qualify_path(spark, location)
    ).groups("")
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{authority}{quote(path)}"


def get_small_file_write_options(spark: SparkSession, folder: str) -> dict[str, object]:
    """Return writer options for many small files. Skip checksum files on local disk, where file creation is slow."""
    return (
        _NO_CHECKSUM_OPTIONS if qualify_path(spark, folder).startswith("file:") else {}
    )


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder this run created and named. Never pass a path taken from user input or data."""
    file_system, path = locate(spark, folder)
    file_system.delete(path, True)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and any missing parents."""
    file_system, folder = locate(spark, location)
    if not file_system.mkdirs(folder):
        raise OSError(f"Could not create {location}.")


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to ``target``, which must not already exist."""
    file_system, destination = locate(spark, target)
    file_system.mkdirs(destination.getParent())
    if file_system.exists(destination) or not file_system.rename(
        locate(spark, source)[1], destination
    ):
        raise OSError(f"Could not move {source} to {target}.")
