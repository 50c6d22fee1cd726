"""Streaming classification of a topic with a per-partition rate limit on each batch.

Spark's sources can limit only the number of files or total records per batch. This scorer therefore
checkpoints the last offset of each partition and reads each batch as offset ranges, scanning only
the files that contain them.
"""

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tonesift.functions.scores import DEFAULT_THRESHOLD
from tonesift.models.base import TextModel
from tonesift.operators import messages
from tonesift.operators.audits import with_position
from tonesift.operators.messages import MESSAGE_KEY
from tonesift.sources import filesystem, parts
from tonesift.sources.topics import Topic
from tonesift.streaming.backlog import Backlog
from tonesift.streaming.runs import Run
from tonesift.streaming.scorer import SCORE_COLUMNS, SCORE_SCHEMA

log = logging.getLogger(__name__)

# Messages per partition per batch: 4 per second at a 10-second trigger interval.
DEFAULT_MAX_OFFSETS_PER_PARTITION = 40
OUTPUT_SCHEMA = f"{SCORE_SCHEMA}, batch_no bigint"

# Plan up to this many batches per scan, so a partition with a large backlog is not rescanned for every batch.
_MAX_PLANNED_BATCHES = 1_000


class PartitionBatch(NamedTuple):
    """The last offset and message count that a batch reads from one partition."""

    last_offset: int
    n_messages: int


def score_throttled(
    spark: SparkSession,
    topic: Topic,
    model: TextModel,
    run: Run,
    output_path: str,
    intake: int = DEFAULT_MAX_OFFSETS_PER_PARTITION,
    threshold: float = DEFAULT_THRESHOLD,
) -> StreamingQuery:
    """Write one score per distinct message, reading at most ``intake`` messages per partition per batch.

    ``run.interval`` sets the trigger interval.
    """
    return run.repeat(
        spark,
        write_throttled_batches(
            spark, topic, model, run.checkpoint, output_path, intake, threshold
        ),
    )


def write_throttled_batches(
    spark: SparkSession,
    topic: Topic,
    model: TextModel,
    checkpoint_path: str,
    output_path: str,
    intake: int = DEFAULT_MAX_OFFSETS_PER_PARTITION,
    threshold: float = DEFAULT_THRESHOLD,
) -> Iterator[dict[int, PartitionBatch]]:
    """Write one batch per iteration and yield a ``PartitionBatch`` per partition read, or an empty dict when idle.

    Each batch reads up to ``intake`` of the lowest pending offsets from every partition, including new ones.
    Offset ranges are checkpointed before scoring, so after a crash the same batch completes without duplicates.
    As on a broker, messages must arrive in offset order within each partition.
    """
    if intake < 1:
        raise ValueError("a batch needs room for at least one message")

    def write_batch(
        part: parts.Part,
        start_offsets: Mapping[int, int],
        end_offsets: Mapping[int, int],
    ) -> None:
        if not filesystem.exists(spark, f"{output_path}/{part.label}"):
            updated_offsets = dict(end_offsets.items() - start_offsets.items())
            range_filters = [
                _build_offset_range_filter(p, start_offsets, end)
                for p, end in updated_offsets.items()
            ]
            scored_df = _score_distinct_records(
                backlog.up_to(updated_offsets).filter(_any_of(range_filters)),
                model,
                threshold,
            )
            parts.write_once(
                scored_df.select(*SCORE_COLUMNS, _build_batch_no_column(part)),
                output_path,
                part.label,
            )

    backlog, offsets_path, offsets, planned_batches = (
        Backlog(spark, topic),
        f"{checkpoint_path}/cursors",
        {},
        {},
    )
    if part := parts.latest_part(spark, offsets_path):
        start_offsets, offsets = map(
            dict,
            json.loads(
                filesystem.read_text(spark, f"{offsets_path}/{part.name}/offsets.json")
            ),
        )
        backlog.refresh(start_offsets)
        write_batch(part, start_offsets, offsets)
    elif filesystem.list_names(spark, output_path):
        raise ValueError(
            f"{output_path} holds batches that the checkpoint {checkpoint_path} does not know"
        )

    while True:
        if backlog.refresh(offsets):
            # Partial batches may have grown, so drop them. A partition is rescanned once its queue is empty.
            planned_batches = {
                p: [b for b in queue if b.n_messages == intake]
                for p, queue in planned_batches.items()
            }
        planned_batches = {
            partition: queue for partition, queue in planned_batches.items() if queue
        }
        unplanned_filters = [
            ~col("msg_partition").isin(list(offsets)),
            *(
                _build_offset_range_filter(p, offsets)
                for p in offsets.keys() - planned_batches
            ),
        ]
        planned_batches |= _plan_partition_batches(
            backlog.outside(planned_batches).filter(_any_of(unplanned_filters)), intake
        )
        batch = {
            partition: queue.pop(0)
            for partition, queue in sorted(planned_batches.items())
        }
        if batch:
            start_offsets, offsets = offsets, offsets | {
                partition: b.last_offset for partition, b in batch.items()
            }
            with parts.adding(
                spark, offsets_path, f"batch-{part.number if part else 0}"
            ) as (part, staging_path):
                offsets_json = json.dumps(
                    [list(start_offsets.items()), list(offsets.items())]
                )
                filesystem.write_bytes(
                    spark, f"{staging_path}/offsets.json", offsets_json.encode()
                )
            write_batch(part, start_offsets, offsets)
            log.info(
                "%s took in, by partition: %s",
                part.label,
                {p: b.n_messages for p, b in batch.items()},
            )
        yield batch


def _score_distinct_records(
    batch_df: DataFrame, model: TextModel, threshold: float
) -> DataFrame:
    """Return one scored row per distinct record, deduplicating by payload hash to avoid shuffling payloads."""
    hashed_df = batch_df.select(
        *MESSAGE_KEY, "msg_value", xxhash64("msg_value").alias("payload_hash")
    )
    label = col("prediction")
    # Casting the label to double excludes it from the deduplication key, so duplicates whose scores
    # round to opposite sides of the threshold still produce one row.
    scored_df = messages.score(hashed_df, model, threshold).withColumn(
        "prediction", label.cast("double")
    )
    return messages.deduplicate_messages(
        scored_df, "payload_hash", "prediction", "p1"
    ).withColumn("prediction", label.cast("int"))


def _plan_partition_batches(
    pending_df: DataFrame, max_offsets: int
) -> dict[int, list[PartitionBatch]]:
    """Plan the next batches for each partition.

    Reads only offsets and collects at most ``_MAX_PLANNED_BATCHES`` rows per partition to the driver.
    """
    ranked_df = with_position(pending_df.select(*MESSAGE_KEY).distinct()).filter(
        col("position") < max_offsets * _MAX_PLANNED_BATCHES
    )
    batch_groups = ranked_df.groupBy(
        "msg_partition", call_function("div", col("position"), lit(max_offsets))
    )
    planned_batches = {}
    for partition, _, *batch_stats in sorted(
        batch_groups.agg(F.max("msg_offset"), count("*")).collect()
    ):
        planned_batches.setdefault(partition, []).append(PartitionBatch(*batch_stats))
    return planned_batches


def _build_batch_no_column(part: parts.Part) -> Column:
    return lit(part.number - 1).cast("bigint").alias("batch_no")


def _build_offset_range_filter(
    partition: int, offsets: Mapping[int, int], last_offset: int = 2**63 - 1
) -> Column:
    """Build a filter for messages in ``partition`` after its entry in ``offsets``, if any, through ``last_offset``.

    The predicate can be pushed down to Parquet to skip row groups.
    """
    predicate = (col("msg_partition") == partition) & (col("msg_offset") <= last_offset)
    return (
        predicate & (col("msg_offset") > offsets[partition])
        if partition in offsets
        else predicate
    )


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR in a balanced tree, since a chain of thousands would be too deep for the planner."""
    middle = len(conditions) // 2
    return (
        _any_of(conditions[:middle]) | _any_of(conditions[middle:])
        if middle
        else conditions[0]
    )
