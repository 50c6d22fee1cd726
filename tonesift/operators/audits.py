"""Data quality checks for a topic archive: payload statistics, missing offsets and late messages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    is_valid_utf8,
    isnull,
    lag,
    length,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from tonesift.functions.times import micros_between, whole_millis
from tonesift.operators.groups import with_preceding_aggregates
from tonesift.operators.inference import with_labels
from tonesift.operators.messages import MESSAGE_KEY, decode

# Topic partitions are processed in blocks of this many offsets, so a large one cannot overload a single task.
OFFSETS_PER_BLOCK = 1 << 14

LATENESS_SECONDS = {"over_minute": 60, "over_hour": 3_600, "over_day": 86_400}


def payload_stats(records: DataFrame) -> DataFrame:
    """Count messages, bytes, null keys and invalid UTF-8 payloads per topic, day and payload kind."""
    keys = ["topic", "msg_day", "kind"]
    n_messages = col("n_messages")
    return (
        decode(records)
        .select(
            *keys,
            *MESSAGE_KEY,
            isnull("msg_key").alias("is_unkeyed"),
            is_valid_utf8(col("msg_value").cast("string")).alias("is_valid"),
            zeroifnull(length("msg_value")).alias("n_bytes"),
        )
        .distinct()
        .groupBy(*keys)
        .agg(
            count("*").alias("n_messages"),
            count_if("is_unkeyed").alias("n_unkeyed"),
            count_if(~col("is_valid")).alias("n_invalid_utf8"),
            F.sum("n_bytes").alias("n_bytes"),
        )
        .withColumn(
            "day_share",
            n_messages / F.sum(n_messages).over(Window.partitionBy("topic", "msg_day")),
        )
    )


def offset_gaps(
    records: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Report the offset range, duplicate records and offset gaps per topic and partition.

    Gaps are detected within each block of offsets, then between adjacent blocks.
    """
    keys = ["topic", "msg_partition"]
    offsets = col("offsets")
    n_pairs = size(offsets) - 1
    gap_sizes = zip_with(
        F.slice(offsets, 1, n_pairs),
        F.slice(offsets, 2, n_pairs),
        lambda a, b: b - a - 1,
    )
    block_stats = (
        records.groupBy(*keys, _offset_block(offsets_per_block))
        .agg(
            sort_array(collect_set("msg_offset")).alias("offsets"),
            count("*").alias("n_rows"),
        )
        .withColumn("gaps", array_remove(gap_sizes, 0))
        .select(
            *keys,
            "n_rows",
            size(offsets).alias("n_offsets"),
            array_min(offsets).alias("first"),
            array_max(offsets).alias("last"),
            size("gaps").alias("n_inner_gaps"),
            array_max("gaps").alias("longest_inner_gap"),
        )
    )
    gap_before = (
        col("first") - lag("last").over(Window.partitionBy(*keys).orderBy("first")) - 1
    )
    return (
        block_stats.withColumn("gap_before", coalesce(gap_before, lit(0)))
        .groupBy(*keys)
        .agg(
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            F.sum("n_offsets").alias("n_messages"),
            (F.sum("n_rows") - F.sum("n_offsets")).alias("n_repeats"),
            (F.sum("n_inner_gaps") + count_if(col("gap_before") > 0)).alias("n_gaps"),
            (F.max("last") - F.min("first") - F.sum("n_offsets") + 1).alias(
                "n_missing"
            ),
            F.max(greatest("longest_inner_gap", "gap_before")).alias("longest_gap"),
        )
    )


def lateness_profile(
    records: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Summarize lateness per partition of one topic, relative to the latest timestamp at earlier offsets."""
    messages = with_preceding_aggregates(
        records.select(*MESSAGE_KEY, "msg_time").distinct(),
        keys=["msg_partition"],
        order=["msg_offset"],
        block=_offset_block(offsets_per_block),
        maxima={"newest_before": col("msg_time")},
    )
    late_micros = micros_between(col("msg_time"), greatest("newest_before", "msg_time"))
    return messages.groupBy("msg_partition").agg(
        count("*").alias("n_messages"),
        *(
            count_if(late_micros > seconds * 10**6).alias(name)
            for name, seconds in LATENESS_SECONDS.items()
        ),
        whole_millis(F.max(late_micros)).alias("max_late_ms"),
    )


def with_position(
    messages: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Add ``position``, each message's zero-based index in its topic partition. Expects deduplicated messages."""
    block = _offset_block(offsets_per_block)
    return with_preceding_aggregates(
        messages, ["msg_partition"], ["msg_offset"], block, sums={"position": lit(1)}
    )


def reconcile(messages: DataFrame, responses: DataFrame) -> DataFrame:
    """Reconcile classified ``messages`` with an external server's latest responses, per partition."""
    latest_responses = (
        with_labels(responses)
        .groupBy(*MESSAGE_KEY)
        .agg(
            max_by("prediction", struct("answered_at", "request_id")).alias("answer"),
            (F.min("request_id") != F.max("request_id")).alias("was_retried"),
        )
    )
    status = (
        when(isnull("was_sent"), "no_message")
        .when(isnull("was_retried"), "no_answer")
        .when(isnull("answer"), "answer_failed")
        .when(isnull("prediction"), "message_failed")
        .when(col("answer") == col("prediction"), "agree")
        .otherwise("disagree")
    )
    return (
        messages.select(*MESSAGE_KEY, "prediction", lit(True).alias("was_sent"))
        .join(latest_responses, list(MESSAGE_KEY), "full")
        .groupBy("msg_partition", status.alias("status"))
        .agg(count("*").alias("n_records"), count_if("was_retried").alias("n_retried"))
    )


def _offset_block(offsets_per_block: int) -> Column:
    return call_function("div", col("msg_offset"), lit(offsets_per_block))
