"""Input schemas and helpers for reading, repartitioning and overwriting Parquet tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonesift.sources import filesystem

SCHEMAS = {
    "review_files": "file_path string, modified_at timestamp, file_bytes binary",
    "forum_threads": "thread_id bigint, base_url string, num_pages int, board string",
    "forum_pages": "page_id bigint, url string, fetched_at timestamp, http_status int, html string",
    "topic_messages": (
        "msg_offset bigint, msg_partition int, topic string, msg_key binary, msg_value binary, "
        "msg_time timestamp, msg_time_type int"
    ),
    "raw_logits": (
        "request_id bigint, msg_partition int, msg_offset bigint, answered_at timestamp, "
        "logits array<double>"
    ),
    "subword_vocab": "token_id bigint, piece string",
    "subword_merges": "merge_rank bigint, left_piece string, right_piece string",
    "model_embeddings": "token_id bigint, model_name string, embedding array<float>",
    "model_heads": (
        "model_name string, live_from timestamp, dense_weights array<array<float>>, "
        "dense_bias array<float>, out_weights array<array<float>>, out_bias array<float>"
    ),
    "documents": "doc_id bigint, text string, lang string, source string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# By default a file stream ignores files a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"

_BATCH_BYTES_PER_CORE = 2**29

# Reading Parquet footers to estimate parallelism is only worthwhile for scans within these limits.
_FEW_SPLITS_PER_CORE, _FEW_FILES = 4, 32


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at ``path`` with the schema of the table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def create_small_df(
    spark: SparkSession, schema: str, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a small or empty DataFrame via Arrow, so that reading it needs no Python worker."""
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
        )
    )


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Write ``df`` partitioned by ``partition_col``, overwriting only the partitions it contains.

    Returns the full table after the write.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_col
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream Parquet files from a directory tree as they arrive, or replay a single file.

    Micro-batch size scales with the cluster, so a long replay commits incrementally.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
    )
    reader = reader.option(
        "maxBytesPerTrigger",
        spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE,
    )
    if filesystem.is_file(spark, path):
        # A file stream requires a directory or a glob, so convert the file path to a glob.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return reader.parquet(path)


def spread(df: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Repartition a Parquet scan that has too little parallelism to use every core.

    Larger scans are returned unchanged, so only small inputs incur the shuffle. For a stream,
    pass a batch DataFrame over the same files as ``stored``.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if _has_enough_parallelism(df if stored is None else stored, n_cores)
        else df.repartition(n_cores)
    )


def _has_enough_parallelism(scan_df: DataFrame, n_cores: int) -> bool:
    """Return whether the scan can use all cores.

    A row group is read by one task, however many splits it spans, so a small scan needs enough of both.
    """
    n_splits = scan_df.rdd.getNumPartitions()
    if n_splits < n_cores:
        return False
    files = scan_df.inputFiles() if n_splits <= _FEW_SPLITS_PER_CORE * n_cores else []
    if 0 < len(files) < min(n_cores, _FEW_FILES):
        return (
            sum(
                filesystem.count_row_groups(scan_df.sparkSession, file)
                for file in files
            )
            >= n_cores
        )
    return True
