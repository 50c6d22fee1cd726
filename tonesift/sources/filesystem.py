"""File and directory operations on any Spark-accessible file system, using the Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_OVERWRITE_EXCEPTIONS = ("ChecksumException", "EOFException", "FileNotFoundException")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with its scheme, so that it resolves identically on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the qualified path with special characters percent-encoded."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_row_groups(spark: SparkSession, uri: str) -> int:
    """Return the number of row groups in the Parquet file at the percent-encoded ``uri``."""
    _, hadoop_path = _resolve(spark, unquote(uri))
    with closing(
        spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
            _hadoop_conf(spark), hadoop_path
        )
    ) as reader:
        return reader.getRowGroups().size()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to transfer a large listing in a single Py4J call.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    names = (path.rpartition("/")[2] for path in listing.split("\0"))
    return sorted(name for name in names if name and not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def write_bytes(
    spark: SparkSession, path: str, content: bytes, overwrite: bool = False
) -> None:
    """Write ``content`` to a file. Fails if the file exists, unless ``overwrite`` is set."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, overwrite)) as stream:
        stream.write(content)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file. Return None if it is missing or a concurrent overwrite interrupts the read."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    try:
        with closing(fs.open(hadoop_path)) as stream:
            return stream.readAllBytes().decode()
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in _OVERWRITE_EXCEPTIONS:
            return None
        raise


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy the file at ``source`` to ``target``. Fails if ``target`` already exists."""
    delete_source = overwrite = False
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_resolve(spark, source),
        *_resolve(spark, target),
        delete_source,
        overwrite,
        _hadoop_conf(spark),
    )


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique path that starts with ``prefix``, and delete it recursively on exit."""
    path = f"{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, path)
    try:
        yield path
    finally:
        recursive = True
        fs.delete(hadoop_path, recursive)


@contextmanager
def drafting(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield a hidden staging path, then atomically rename it to ``folder/name``.

    Readers never see a partial write. If ``folder/name`` exists or the block raises, the staged data is discarded.
    Like streaming checkpoints, this requires atomic renames and a single writer at a time.
    """
    with temporary_folder(spark, f"{folder}/_draft") as staging_dir:
        yield staging_dir
        fs, staging_path = _resolve(spark, staging_dir)
        _, target_path = _resolve(spark, f"{folder}/{name}")
        if not fs.exists(target_path) and not fs.rename(staging_path, target_path):
            raise OSError(f"could not commit {folder}/{name}")


def _hadoop_conf(spark: SparkSession):
    return spark._jsc.hadoopConfiguration()


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(_hadoop_conf(spark)), hadoop_path
