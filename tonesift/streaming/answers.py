"""Match the comment stream with the response stream of an external model server.

Responses can arrive arbitrarily late, so a stream-stream join would have unbounded state. It would also
shuffle all responses for a record to a single task. Instead, both streams append the required columns
to a log, and the join runs at read time.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tonesift.functions.scores import DEFAULT_THRESHOLD
from tonesift.functions.times import micros_between, whole_millis
from tonesift.operators.groups import salted_join
from tonesift.operators.inference import with_labels
from tonesift.operators.messages import MESSAGE_KEY, deduplicate_messages
from tonesift.streaming import runs
from tonesift.streaming.runs import Run

_LOG_SCHEMA = "msg_partition int, msg_offset bigint, msg_time timestamp, request_id bigint, answered_at timestamp, prediction int"


def log_answers(
    records_df: DataFrame,
    responses_df: DataFrame,
    config: Run,
    path: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> StreamingQuery:
    """Append each message's timestamp, and each response's timestamp and label, to the log at ``path``."""
    labelled_df = with_labels(responses_df, threshold).select(
        *MESSAGE_KEY, "request_id", "answered_at", "prediction"
    )
    log_df = records_df.select(*MESSAGE_KEY, "msg_time").unionByName(
        labelled_df, allowMissingColumns=True
    )
    return runs.write_to_files(log_df, path, config)


def read_message_answer_pairs(
    spark: SparkSession,
    path: str,
    clock_skew: timedelta = timedelta(minutes=1),
    deadline: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Join each logged message to its responses timestamped from ``clock_skew`` before it to ``deadline`` after.

    An unmatched message produces one row with a null ``request_id``. Log entries are deduplicated.
    """
    log_df = spark.read.schema(_LOG_SCHEMA).parquet(path)
    sent_at = col("msg_time")
    answered_at = col("answered_at")
    messages_df = deduplicate_messages(log_df.filter(sent_at.isNotNull()), "msg_time")
    responses_df = deduplicate_messages(
        log_df.filter(answered_at.isNotNull()),
        "request_id",
        "answered_at",
        "prediction",
    )
    matched_df = (
        salted_join(responses_df, messages_df, MESSAGE_KEY, "request_id")
        .filter(answered_at.between(sent_at - lit(clock_skew), sent_at + lit(deadline)))
        .withColumn("wait_ms", whole_millis(micros_between(sent_at, answered_at)))
        .select(*MESSAGE_KEY, "request_id", "wait_ms", "prediction")
    )
    unmatched_df = messages_df.drop("msg_time").join(
        deduplicate_messages(matched_df), list(MESSAGE_KEY), "left_anti"
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)
