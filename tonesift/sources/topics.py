"""Message topics backed by Kafka or by a directory of Parquet records.

Both backends accept messages (``msg_key``, ``msg_value``, ``msg_headers``) and return records
matching ``RECORD_SCHEMA``, so jobs can use them interchangeably.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    try_element_at,
)

from tonesift.functions.payloads import encode_message
from tonesift.sources import filesystem, parts, tables

COMMENT_TOPIC = "incoming-order"
RESULT_TOPIC = "comment-results"
_HEADERS_TYPE = "array<struct<key:string,value:binary>>"
RECORD_SCHEMA = f"{tables.SCHEMAS['topic_messages']}, msg_headers {_HEADERS_TYPE}"
KAFKA_SCHEME = "kafka://"

# Producer settings: request timeout, how long to wait for a batch to fill, and its size in bytes.
PRODUCER_OPTIONS = {
    "kafka.request.timeout.ms": "60000",
    "kafka.linger.ms": "1000",
    "kafka.batch.size": "16384",
}

# Maps the column names of Spark's Kafka connector to those in RECORD_SCHEMA.
KAFKA_COLUMNS = {
    "offset": "msg_offset",
    "partition": "msg_partition",
    "topic": "topic",
    "key": "msg_key",
    "value": "msg_value",
    "timestamp": "msg_time",
    "timestampType": "msg_time_type",
    "headers": "msg_headers",
}

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33


def to_messages(
    df: DataFrame, text_col: str = "comment", headers: Sequence[str] = ()
) -> DataFrame:
    """Encode each row as a message with a null key, attaching the ``headers`` columns as message headers."""
    return df.select(
        lit(None).cast("binary").alias("msg_key"),
        encode_message(col(text_col)).cast("binary").alias("msg_value"),
        as_headers(headers),
    )


def as_headers(columns: Sequence[str]) -> Column:
    """Build the ``msg_headers`` column, with one header for each of ``columns``."""
    entries = (
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in columns
    )
    return array(*entries).cast(_HEADERS_TYPE).alias("msg_headers")


def header(name: str, data_type: str = "string") -> Column:
    """Extract header ``name`` as a column of the same name; null if it is missing or the cast fails."""
    entry = try_element_at(
        F.filter("msg_headers", lambda item: item["key"] == name), lit(-1)
    )
    return entry["value"].cast("string").try_cast(data_type).alias(name)


class Topic(Protocol):
    def publish(self, messages_df: DataFrame, delivery_id: str | None = None) -> None:
        """Append ``messages_df``. Backends that support idempotent writes ignore a duplicate ``delivery_id``."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all records currently in the topic as a batch DataFrame."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return the topic's records as a streaming DataFrame."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires the ``spark-sql-kafka-0-10`` package.

    ``records_per_batch`` limits the micro-batch size across all partitions. ``options``, such as
    security settings, are passed through to the connector.
    """

    brokers: str
    name: str = COMMENT_TOPIC
    starting_offsets: str = "earliest"
    records_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages_df: DataFrame, delivery_id: str | None = None) -> None:
        records_df = messages_df.withColumnsRenamed(
            {alias: kafka_col for kafka_col, alias in KAFKA_COLUMNS.items()}
        )
        options = {**PRODUCER_OPTIONS, **self._connection(), "topic": self.name}
        records_df.write.format("kafka").options(**options).save()

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark, spark.read, {})

    def subscribe(self, spark: SparkSession) -> DataFrame:
        read_options = {"startingOffsets": self.starting_offsets}
        if self.records_per_batch is not None:
            read_options["maxOffsetsPerTrigger"] = str(self.records_per_batch)
        return self._load(spark, spark.readStream, read_options)

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, **self.options}

    def _load(
        self, spark: SparkSession, reader, read_options: Mapping[str, str]
    ) -> DataFrame:
        options = {
            "subscribe": self.name,
            "includeHeaders": "true",
            # Split a hot partition into offset ranges so that multiple tasks can score it.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            "maxRecordsPerPartition": "1000000",
            **read_options,
            **self._connection(),
        }
        records_df = reader.format("kafka").options(**options).load()
        return records_df.select(
            *(col(kafka_col).alias(alias) for kafka_col, alias in KAFKA_COLUMNS.items())
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet records under ``path``. Can also read an archived Kafka topic.

    Each task writes to the topic partition matching its Spark partition ID, and each delivery has its own
    offset range, so publishing needs neither a shuffle nor a scan of existing records. Deliveries
    are atomic and idempotent. Concurrent publishers are not supported.
    """

    path: str
    name: str = COMMENT_TOPIC

    def publish(self, messages_df: DataFrame, delivery_id: str | None = None) -> None:
        row_index = monotonically_increasing_id() % _ROWS_PER_TASK
        with parts.adding(
            messages_df.sparkSession, self.path, delivery_id or uuid.uuid4().hex
        ) as (part, staging_path):
            records_df = messages_df.select(
                (part.number * _ROWS_PER_TASK + row_index).alias("msg_offset"),
                spark_partition_id().alias("msg_partition"),
                lit(self.name).alias("topic"),
                "msg_key",
                "msg_value",
                current_timestamp().alias("msg_time"),
                lit(0).alias("msg_time_type"),
                "msg_headers",
            )
            records_df.write.parquet(staging_path)

    def read(self, spark: SparkSession) -> DataFrame:
        return parts.read_parts(spark, self.path, RECORD_SCHEMA).filter(
            col("topic") == self.name
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        if not filesystem.exists(spark, self.path):
            filesystem.make_folder(spark, self.path)
        return tables.stream_parquet(spark, self.path, RECORD_SCHEMA).filter(
            col("topic") == self.name
        )


def open_topic(location: str, name: str = COMMENT_TOPIC, **kafka_settings) -> Topic:
    """Return a ``KafkaTopic`` if ``location`` is ``kafka://host:port[,host:port]``, otherwise a ``FolderTopic``."""
    if location.startswith(KAFKA_SCHEME):
        return KafkaTopic(location.removeprefix(KAFKA_SCHEME), name, **kafka_settings)
    if kafka_settings:
        raise ValueError(
            f"{', '.join(kafka_settings)} can be set for a Kafka topic only"
        )
    return FolderTopic(location, name)
