"""Helpers for starting streaming queries: checkpoints, triggers, and sinks that tolerate batch replay."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tonesift.sources import scratch
from tonesift.sources.keyed_table import KeyedTable

DEFAULT_CONSOLE_ROWS = 20

_POLL_INTERVAL = "1 second"

# Streams that never drop late records accumulate more state than fits on the heap, so use RocksDB to keep it on disk.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Run:
    """Checkpoint and trigger settings for a streaming query.

    Progress is saved to ``checkpoint``, a directory on durable storage. By default, starting a query
    blocks until all available input has been processed. With ``follow``, the query keeps running
    in the background. ``interval`` sets a processing-time trigger, such as ``"10 seconds"``.
    """

    checkpoint: str
    follow: bool = False
    interval: str | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.interval is not None:
            writer = writer.trigger(processingTime=self.interval)
        elif not self.follow:
            writer = writer.trigger(availableNow=True)
        with _use_state_store_defaults(spark):
            query = writer.start()
        if not self.follow:
            self._drain(query)
        return query

    def repeat(self, spark: SparkSession, steps: Iterator[object]) -> StreamingQuery:
        """Advance ``steps`` once per trigger, for input that Spark's built-in sources cannot read as required.

        Each step saves its own progress under ``checkpoint`` and yields a falsy value if there was
        nothing to process. A falsy value stops the query unless ``follow`` is set.
        """
        drained = threading.Event()

        def run_step(batch_df: DataFrame, batch_id: int) -> None:
            if not drained.is_set() and not next(steps) and not self.follow:
                drained.set()

        rate_df = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
        interval = self.interval or (_POLL_INTERVAL if self.follow else None)
        rate_config = replace(
            self,
            checkpoint=scratch.work_folder(spark, "ticks"),
            follow=True,
            interval=interval,
        )
        query = rate_config.start(spark, rate_df.writeStream.foreachBatch(run_step))
        if not self.follow:
            try:
                while not drained.wait(0.05) and query.isActive:
                    pass
            finally:
                query.stop()
            query.awaitTermination()
        return query

    def _drain(self, query: StreamingQuery) -> None:
        try:
            if self.interval is None:
                query.awaitTermination()
            else:
                query.processAllAvailable()
        finally:
            query.stop()


def write_to_console(
    df: DataFrame, run: Run, rows_shown: int = DEFAULT_CONSOLE_ROWS
) -> StreamingQuery:
    """Print the first ``rows_shown`` rows of each batch without truncation. The remaining rows are discarded."""
    writer = df.writeStream.format("console").options(
        truncate=False, numRows=rows_shown
    )
    return run.start(df.sparkSession, writer)


def write_to_files(
    df: DataFrame, output_path: str, run: Run, file_format: str = "parquet"
) -> StreamingQuery:
    """Append each row to ``output_path`` exactly once. Spark readers see only committed batches."""
    writer = df.writeStream.format(file_format).options(
        path=output_path, ignoreNullFields=False
    )
    return run.start(df.sparkSession, writer)


def to_batches(
    df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    run: Run,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and its name.

    Batch names are stable across replays and unique across all queries.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, f"{query_id}-{batch_id}")

    return run.start(
        df.sparkSession,
        df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
    )


def upsert_to_table(
    aggregated_df: DataFrame, table: KeyedTable, run: Run
) -> StreamingQuery:
    """Upsert the updated groups of a streaming aggregation into ``table`` after each batch."""
    return to_batches(aggregated_df, table.upsert, run, "update")


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for a query started in the block. Session settings take precedence."""
    defaults = {
        **STATE_STORE_DEFAULTS,
        "spark.sql.shuffle.partitions": _get_state_partition_count(spark),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return one partition per core, or at least the shuffle partition count under dynamic allocation.

    The count is fixed when a query first starts, so a cluster that can scale out needs headroom.
    """
    cores = spark.sparkContext.defaultParallelism
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return (
        max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
        if dynamic_allocation
        else cores
    )
