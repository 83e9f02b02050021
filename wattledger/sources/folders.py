"""Recursively list and read the files in a folder, on the executors.

Spark's built-in file sources silently skip empty files and names that start with a dot or an underscore.
Jobs must read or report every file, so folders are accessed through pyarrow's file systems
instead: shared disks, HDFS, S3, Google Cloud Storage and Azure.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, length, lit, substr

from wattledger.errors import RejectedInputError
from wattledger.paths import to_arrow_uri
from wattledger.session import get_shuffle_partitions
from wattledger.sources.tables import scan_in_parallel
from wattledger.workspace import materialize

# Folders are repartitioned at each level down to this depth; below it, each task lists its folders recursively.
_FAN_OUT_LEVELS = 2


def list_files(spark: SparkSession, folder: str, path_prefix: str = "") -> DataFrame:
    """Return a materialized recursive file listing with ``size_bytes`` and ``path`` (``<path_prefix><relative path>``).

    No file is opened until :func:`with_content`, so the listing is cheap to filter and join.
    """
    uri = to_arrow_uri(spark, folder)
    file_system, base_path = fs.FileSystem.from_uri(uri)
    if file_system.get_file_info(base_path).type != fs.FileType.Directory:
        raise RejectedInputError(f"{folder} is not a folder.")

    listings = []
    folders = spark.range(1, numPartitions=1).select(lit(base_path).alias("location"))
    for depth in range(_FAN_OUT_LEVELS + 1):
        listings.append(
            materialize(
                _list_entries(folders, uri, recursive=depth == _FAN_OUT_LEVELS),
                "listing",
            )
        )
        folders = (
            listings[-1]
            .filter("is_folder")
            .repartition(get_shuffle_partitions(spark), "location")
        )
    path = concat(
        lit(path_prefix), substr("location", lit(len(base_path.rstrip("/")) + 2))
    )
    files = reduce(DataFrame.union, listings).filter("NOT is_folder")
    return files.select(
        path.alias("path"), "size_bytes", lit(uri).alias("folder_uri"), "location"
    )


def with_content(files: DataFrame) -> DataFrame:
    """Return each file's ``path`` and ``content``. Files from :func:`list_files` are read one at a time per task."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_systems = {
                uri: fs.FileSystem.from_uri(uri)[0]
                for uri in batch["folder_uri"].unique().to_pylist()
            }
            for file in batch.to_pylist():
                with file_systems[file["folder_uri"]].open_input_stream(
                    file["location"], compression=None
                ) as stream:
                    yield pa.record_batch(
                        {"path": [file["path"]], "content": [stream.read()]}
                    )

    if "content" in files.columns:
        return scan_in_parallel(files.select("path", "content"), "path")
    repartitioned_files = files.repartition(
        get_shuffle_partitions(files.sparkSession), "location"
    )
    return repartitioned_files.select("path", "folder_uri", "location").mapInArrow(
        read_files, "path string, content binary"
    )


def get_file_sizes(files: DataFrame) -> DataFrame:
    """Return the ``path`` and ``size_bytes`` of each file in a table or folder listing."""
    size = (
        length("content").cast("bigint")
        if "content" in files.columns
        else col("size_bytes")
    )
    return files.select("path", size.alias("size_bytes"))


def _list_entries(folders: DataFrame, uri: str, recursive: bool) -> DataFrame:
    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, _ = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for folder in batch["location"].to_pylist():
                if entries := file_system.get_file_info(
                    fs.FileSelector(folder, recursive=recursive)
                ):
                    yield pa.record_batch(
                        {
                            "location": [entry.path for entry in entries],
                            "size_bytes": [entry.size or 0 for entry in entries],
                            "is_folder": [
                                entry.type == fs.FileType.Directory for entry in entries
                            ],
                        }
                    )

    return folders.select("location").mapInArrow(
        list_folders, "location string, size_bytes bigint, is_folder boolean"
    )
