"""Materialize intermediate results so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tonesift.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory for intermediate data, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tonesift-")
        spark.conf.set(SHARED_FOLDER_SETTING, folder)
    return folder.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, namespaced by application ID."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/tonesift-{app_id}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back to truncate lineage."""
    return _read_materialized(rows, work_folder(rows.sparkSession, purpose))


def materialize_with_metrics(
    rows: DataFrame, purpose: str, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize ``rows`` and also return the values of ``aggregates``, observed in the same pass."""
    metric_names = [f"measure_{i}" for i in range(len(aggregates))]
    observation = Observation()
    metric_cols = (
        aggregate.alias(name) for name, aggregate in zip(metric_names, aggregates)
    )
    materialized_df = materialize(rows.observe(observation, *metric_cols), purpose)
    return materialized_df, [observation.get[name] for name in metric_names]


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materializes DataFrames in a temporary directory, which is deleted on exit.

    Within the context, shuffle files are cleaned up after each step, so a multi-step job needs shuffle space
    for only one. Results that outlive the context must use the module-level ``materialize``.
    """
    with filesystem.temporary_folder(spark, work_folder(spark, purpose)) as folder:
        with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            yield lambda rows: _read_materialized(
                rows, f"{folder}/{uuid.uuid4().hex[:12]}"
            )


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _read_materialized(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
