"""Read directories of small files into a DataFrame with one row per file.

Spark's file sources skip empty files and names that start with a dot or an underscore, but in a
corpus those are valid reviews. Files are therefore listed and read on the executors,
using Arrow's file systems (local or mounted, HDFS, S3, GCS, Azure).
"""

import logging
import posixpath
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, isnull, lit, rtrim

from tonesift.session import ship_package
from tonesift.sources import filesystem, scratch, tables

log = logging.getLogger(__name__)

_LISTING_SCHEMA = "folder string, path string, is_folder boolean, modified_at timestamp"
_NAMES_PER_BATCH = 10_000
_FILES_PER_TASK = 50_000


def read_files(root: str, folders_df: DataFrame, suffix: str = ".txt") -> DataFrame:
    """Read the files ending in ``suffix`` from the directories in ``folders_df``, non-recursively.

    ``folders_df`` has a ``folder`` column of paths relative to ``root``; missing directories are logged and
    skipped. Returns ``file_path`` (relative to ``root``), ``modified_at`` and ``file_bytes``.
    Paths are repartitioned before any file is opened, so a large directory is read in parallel.
    """
    listing_df = scratch.materialize(_list_entries(root, folders_df), "listing")
    for missing in listing_df.filter(isnull("path")).repartition(1).toLocalIterator():
        log.warning(
            "Skipping folder %s: it does not exist below %s", missing.folder, root
        )
    return with_content(root, _files(listing_df, suffix))


def list_tree(
    spark: SparkSession, root: str, suffix: str, materialize: scratch.Store
) -> DataFrame:
    """List ``file_path`` and ``modified_at`` of matching files under ``root`` by distributed breadth-first search."""
    listings = []
    folders_df = tables.create_small_df(spark, "folder string", [("",)])
    while not folders_df.isEmpty():
        listings.append(materialize(_list_entries(root, folders_df)))
        folders_df = (
            listings[-1].filter("is_folder").select(col("path").alias("folder"))
        )
    return _files(reduce(DataFrame.union, listings), suffix)


def with_content(root: str, files_df: DataFrame) -> DataFrame:
    """Add a ``file_bytes`` column to a materialized listing of files under ``root``."""
    spark = files_df.sparkSession
    ship_package(spark)
    root_uri = filesystem.qualified_uri(spark, root)

    @arrow_udf("binary")
    def read_content(paths: pa.Array) -> pa.Array:
        arrow_fs, base_path = fs.FileSystem.from_uri(root_uri)
        return pa.array(
            [
                _read_bytes(arrow_fs, f"{base_path}/{path}")
                for path in paths.to_pylist()
            ],
            pa.binary(),
        )

    n_partitions = max(
        spark.sparkContext.defaultParallelism, files_df.count() // _FILES_PER_TASK
    )
    return files_df.repartition(n_partitions, "file_path").withColumn(
        "file_bytes", read_content("file_path")
    )


def _list_entries(root: str, folders_df: DataFrame) -> DataFrame:
    """Return one row per entry of each directory in ``folders_df``, or a null-path row if the directory is missing."""
    spark = folders_df.sparkSession
    ship_package(spark)
    unique_df = folders_df.select(rtrim("folder", lit("/")).alias("folder")).distinct()
    list_fn = partial(_list_folders, filesystem.qualified_uri(spark, root))
    return unique_df.repartition(
        spark.sparkContext.defaultParallelism, "folder"
    ).mapInArrow(list_fn, _LISTING_SCHEMA)


def _files(listing_df: DataFrame, suffix: str) -> DataFrame:
    files_df = listing_df.filter(~col("is_folder") & col("path").endswith(suffix))
    return files_df.select(col("path").alias("file_path"), "modified_at")


def _list_folders(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    arrow_fs, base_path = fs.FileSystem.from_uri(root_uri)
    for batch in batches:
        for folder in batch["folder"].to_pylist():
            paths = [None]
            folder_flags = [None]
            mtimes = [None]
            if (
                arrow_fs.get_file_info(f"{base_path}/{folder}").type
                == fs.FileType.Directory
            ):
                entries = arrow_fs.get_file_info(
                    fs.FileSelector(f"{base_path}/{folder}")
                )
                paths = [posixpath.join(folder, entry.base_name) for entry in entries]
                folder_flags = [not entry.is_file for entry in entries]
                mtimes = [entry.mtime for entry in entries]
            columns = {
                "folder": pa.repeat(folder, len(paths)),
                "path": pa.array(paths, pa.string()),
                "is_folder": pa.array(folder_flags, pa.bool_()),
                "modified_at": pa.array(mtimes, pa.timestamp("us", "UTC")),
            }
            yield from pa.table(columns).to_batches(_NAMES_PER_BATCH)


def _read_bytes(arrow_fs: fs.FileSystem, path: str) -> bytes:
    with arrow_fs.open_input_file(path) as file:
        return file.read()
