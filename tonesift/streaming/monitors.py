"""Streaming metrics per hour and per thread.

Each monitor is a streaming aggregation, so hot keys are partially aggregated in each task
before the shuffle. After each micro-batch, the updated groups are upserted into a table,
which lets late messages correct previously written metrics.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    max_by,
    struct,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tonesift.functions.scores import DEFAULT_THRESHOLD
from tonesift.functions.times import micros_between
from tonesift.models.base import TextModel
from tonesift.operators import messages
from tonesift.operators.messages import MESSAGE_KEY
from tonesift.operators.traffic import count_class
from tonesift.sources.keyed_table import KeyedTable
from tonesift.streaming import runs
from tonesift.streaming.repeats import deduplicate_by_offset
from tonesift.streaming.runs import Run

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Monitor:
    """A streaming aggregation over scored messages, with an optional read-time transform.

    ``aggregate`` computes the rows to store, and ``present`` builds the report from them.
    Input messages have partition, offset and timestamp columns, plus those listed in ``reads``.
    """

    reads: Sequence[str]
    aggregate: Transform
    schema: str
    keys: Sequence[str]
    present: Transform | None = None

    def start(
        self,
        records_df: DataFrame,
        model: TextModel,
        config: Run,
        path: str,
        threshold: float = DEFAULT_THRESHOLD,
        max_lateness: str | None = None,
    ) -> StreamingQuery:
        """Start a query that upserts metrics into the table at ``path``. Records are deduplicated.

        Late data is dropped only if ``max_lateness`` sets a watermark to bound the state.
        """
        # Score first to keep the payloads out of the deduplication shuffle.
        scored_df = messages.score(records_df, model, threshold).select(
            *MESSAGE_KEY, "msg_time", *self.reads
        )
        metrics_df = self.aggregate(deduplicate_by_offset(scored_df, max_lateness))
        return runs.upsert_to_table(
            metrics_df, self._table(records_df.sparkSession, path), config
        )

    def report(self, spark: SparkSession, path: str) -> DataFrame:
        """Return the metrics as of the last completed batch. Safe to call while the stream is running."""
        metrics_df = self._table(spark, path).read()
        return metrics_df if self.present is None else self.present(metrics_df)

    def _table(self, spark: SparkSession, path: str) -> KeyedTable:
        return KeyedTable(spark, path, self.schema, self.keys)


def hourly_counts() -> Monitor:
    """Create a monitor of class counts, failure count and mean score per UTC hour."""

    def aggregate(scored_df: DataFrame) -> DataFrame:
        hourly_df = scored_df.groupBy(window("msg_time", "1 hour")).agg(
            count_class(0),
            count_class(1),
            count_if(isnull("prediction")).alias("n_failed"),
            avg("p1").alias("mean_p1"),
        )
        return hourly_df.withColumn("hour_start", col("window.start")).drop("window")

    schema = "hour_start timestamp, n_class0 bigint, n_class1 bigint, n_failed bigint, mean_p1 double"
    return Monitor(["prediction", "p1"], aggregate, schema, ["hour_start"])


def thread_totals() -> Monitor:
    """Create a monitor of each thread's running totals of scored messages and its latest prediction."""

    def aggregate(scored_df: DataFrame) -> DataFrame:
        return (
            scored_df.filter(isnotnull("thread") & isnotnull("prediction"))
            .groupBy("thread")
            .agg(
                count("*").alias("n_scored"),
                count_class(1),
                avg("p1").alias("mean_p1"),
                F.max("msg_time").alias("last_time"),
                max_by("prediction", struct("msg_time", *MESSAGE_KEY)).alias(
                    "last_prediction"
                ),
            )
        )

    schema = (
        "thread string, n_scored bigint, n_class1 bigint, mean_p1 double, "
        "last_time timestamp, last_prediction int"
    )
    return Monitor(["thread", "prediction", "p1"], aggregate, schema, ["thread"])


def share_alerts(
    length: str = "60 minutes",
    slide: str = "15 minutes",
    min_messages: int = 10,
    min_share: float = 0.75,
) -> Monitor:
    """Create a monitor that flags sliding windows in which a thread has a high share of negative messages.

    A window is stored once it reaches ``min_messages``, since its count never decreases. ``min_share`` is
    applied at read time, so later messages can clear an alert.
    """

    def aggregate(scored_df: DataFrame) -> DataFrame:
        return (
            scored_df.filter(isnotnull("thread") & isnotnull("prediction"))
            .groupBy("thread", window("msg_time", length, slide))
            .agg(count("*").alias("n_scored"), count_class(0))
            .filter(col("n_scored") >= min_messages)
            .withColumn("window_start", col("window.start"))
            .drop("window")
        )

    def filter_alerts(windows_df: DataFrame) -> DataFrame:
        return windows_df.filter(col("n_class0") >= min_share * col("n_scored"))

    schema = "thread string, window_start timestamp, n_scored bigint, n_class0 bigint"
    return Monitor(
        ["thread", "prediction"],
        aggregate,
        schema,
        ["thread", "window_start"],
        filter_alerts,
    )


def thread_bursts(pause_minutes: int = 30) -> Monitor:
    """Create a monitor that sessionizes each thread into bursts, split at gaps longer than ``pause_minutes``.

    The stream pre-aggregates into tumbling windows of the gap duration, so each belongs to one session.
    The report merges adjacent windows, so a late message can merge two sessions, and the row count per
    thread is bounded by elapsed time regardless of message volume.
    """

    def aggregate(scored_df: DataFrame) -> DataFrame:
        return (
            scored_df.filter(isnotnull("thread"))
            .groupBy("thread", window("msg_time", f"{pause_minutes} minutes"))
            .agg(
                F.min("msg_time").alias("first_time"),
                F.max("msg_time").alias("last_time"),
                count("*").alias("n_messages"),
                count_class(0),
                count_class(1),
            )
            .withColumn("slot_start", col("window.start"))
            .drop("window")
        )

    def sessionize(windows_df: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("thread").orderBy("slot_start")
        gap_micros = micros_between(
            lag("last_time").over(window_spec), col("first_time")
        )
        return (
            windows_df.withColumn(
                "after_pause", gap_micros > pause_minutes * 60 * 10**6
            )
            .withColumn("burst_no", count_if("after_pause").over(window_spec))
            .groupBy("thread", "burst_no")
            .agg(
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                *(
                    F.sum(name).alias(name)
                    for name in ("n_messages", "n_class0", "n_class1")
                ),
            )
            .drop("burst_no")
        )

    schema = (
        "thread string, slot_start timestamp, first_time timestamp, last_time timestamp, "
        "n_messages bigint, n_class0 bigint, n_class1 bigint"
    )
    return Monitor(
        ["thread", "prediction"],
        aggregate,
        schema,
        ["thread", "slot_start"],
        sessionize,
    )
