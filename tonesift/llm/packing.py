"""Pack documents into training sequences with shortest-pack-first histogram packing (Krell et al., 2021).

The plan is built from the length histogram, so its cost scales with sequence length rather than corpus size.
Segments are then joined to the plan by their rank among segments of the same length.
"""

import heapq
import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    isnotnull,
    lit,
    pmod,
    posexplode,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tonesift.llm.frames import broadcast_if_small, unwrap_rows, wrap_rows
from tonesift.llm.tokens import ChunkingConfig, token_id_segments
from tonesift.sources.scratch import materialize
from tonesift.sources.tables import create_small_df

SEQUENCE_TOKENS = 4096

# Segments of a frequent length are ranked in several hash buckets (``lot``). Buckets grow to keep their number bounded.
MIN_LOT_PIECES, MAX_EXTRA_LOTS = 256, 2**18

_CHUNKING = ChunkingConfig(huge=2**16)


class Placement(NamedTuple):
    """Assignment of ``n_pieces`` equal-length segments to consecutive sequences, ``per_sequence`` each from ``offset``."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    offset: int
    per_sequence: int


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_definition: str,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it into segments only if it exceeds ``capacity``.

    Returns ``doc_id, start, length, doc_tokens`` and ``ids``, encoded as little-endian uint32. A null or empty
    text produces only ``eos_id``. Every row is processed, including duplicates and rows with a null id.
    """
    tokenized = docs.select(
        "doc_id",
        token_id_segments(
            docs.sparkSession, tokenizer_definition, eos_id, capacity, _CHUNKING
        ).alias("pieces"),
    )
    n_bytes = aggregate(
        "pieces", lit(0).cast("long"), lambda acc, segment: acc + F.length(segment)
    )
    segments = tokenized.withColumn("n_bytes", n_bytes).select(
        "*", posexplode("pieces").alias("number", "ids")
    )
    return segments.select(
        "doc_id",
        (col("number").cast("long") * capacity).alias("start"),
        (F.length("ids") / 4).cast("long").alias("length"),
        (col("n_bytes") / 4).cast("long").alias("doc_tokens"),
        "ids",
    )


def with_placements(segments: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, keeping each sequence's ``length`` within ``capacity``.

    Duplicate rows are placed separately. A segment whose length is null, below 1 or above the capacity gets nulls.
    Segments of equal length are ordered by a hash of ``doc_id`` and ``start``, regardless of input order or
    partitioning; only those that share both values may swap positions. The rows are shuffled once.
    """
    spark = segments.sparkSession
    is_valid_length = col("length").between(1, capacity)
    usable_length = when(is_valid_length, col("length")).otherwise(0).cast("long")
    rows = materialize(
        wrap_rows(segments, length=usable_length, draw=xxhash64("doc_id", "start")),
        "pieces",
    )
    histogram = dict(rows.groupBy("length").count().collect())
    placements = shortest_pack_first(
        {length: count for length, count in histogram.items() if length}, capacity
    )
    plan = create_small_df(
        spark, ", ".join(f"{name} long" for name in Placement._fields), placements
    )

    bucket_size = max(MIN_LOT_PIECES, sum(histogram.values()) / MAX_EXTRA_LOTS)
    buckets_per_length = [
        (length, math.ceil(count / bucket_size)) for length, count in histogram.items()
    ]
    rows = rows.join(
        broadcast(
            create_small_df(spark, "length long, n_lots long", buckets_per_length)
        ),
        "length",
    )
    rows = rows.withColumn("lot", pmod("draw", "n_lots"))
    preceding_window = (
        Window.partitionBy("length")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_offset = zeroifnull(F.sum("count").over(preceding_window)).alias("before")
    bucket_offsets = materialize(
        rows.groupBy("length", "lot").count().select("length", "lot", rank_offset),
        "lots",
    )

    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "lot").orderBy("draw")) - 1
    )
    ranked = rows.join(
        broadcast_if_small(bucket_offsets), ["length", "lot"]
    ).withColumn("rank", col("before") + rank_in_bucket)
    rank_in_placement = col("rank") - col("first_rank")
    join_condition = (
        (col("length") == col("planned"))
        & (rank_in_placement >= 0)
        & (rank_in_placement < col("n_pieces"))
    )
    return unwrap_rows(
        ranked.join(
            broadcast_if_small(plan.withColumnRenamed("length", "planned")),
            join_condition,
            "left",
        ),
        sequence_id=col("first_sequence")
        + call_function("div", rank_in_placement, col("per_sequence")),
        offset=col("offset") + rank_in_placement % col("per_sequence") * col("length"),
    )


def build_sequences(
    placed_segments: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate segments into ``sequence_id, n_tokens``, the segment ``offsets``, and ``ids`` padded to ``capacity``.

    A sequence whose length is a power of two is not padded, as it can be batched with others of that length.
    Segments with a null ``sequence_id`` are dropped.
    """
    sequences = (
        placed_segments.filter(isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        )
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, segment: concat(acc, segment))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padded_ids = rpad(
        ids, 4 * padded_length.cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign segments, longest first, to the shortest sequences, opening new sequences when none has room.

    Sequences with the same pattern of lengths share one heap entry, a range of consecutive ids, and are extended
    together. New sequences take as many segments of one length as fit, so very frequent lengths also pack well.
    """
    heap, placements, n_sequences = [], [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        remaining = count
        while remaining:
            if heap and heap[0][0] + length <= capacity:
                offset, first_sequence, n_available = heapq.heappop(heap)
                per_sequence = 1
                n_used = min(n_available, remaining)
                if n_used < n_available:
                    heapq.heappush(
                        heap, (offset, first_sequence + n_used, n_available - n_used)
                    )
            else:
                per_sequence = min(capacity // length, remaining)
                offset = 0
                first_sequence = n_sequences
                n_used = remaining // per_sequence
                n_sequences += n_used
            placements.append(
                Placement(
                    length,
                    count - remaining,
                    n_used * per_sequence,
                    first_sequence,
                    offset,
                    per_sequence,
                )
            )
            heapq.heappush(
                heap, (offset + per_sequence * length, first_sequence, n_used)
            )
            remaining -= n_used * per_sequence
    return placements
