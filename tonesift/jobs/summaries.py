"""Approximate distinct counts of comments and threads over any period, from stored daily HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from tonesift.functions.times import week_start
from tonesift.operators import messages
from tonesift.sources import tables

# HyperLogLog with 2^14 registers: about 16 KiB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14


def write_daily_sketches(records_df: DataFrame, output_path: str) -> DataFrame:
    """Write one row per day with the count of messages that have a comment, plus comment and thread sketches.

    Partitions for days absent from ``records_df`` are left unchanged. Returns the full table.
    """
    hashes_df = messages.comments(records_df).select(
        *messages.MESSAGE_KEY,
        "msg_day",
        xxhash64("comment").alias("comment_hash"),
        when(isnotnull("msg_key"), xxhash64("msg_key")).alias("thread_hash"),
    )
    daily_sketches_df = (
        hashes_df.distinct()
        .groupBy("msg_day")
        .agg(
            count("*").alias("n_messages"),
            hll_sketch_agg("comment_hash", SKETCH_BITS).alias("comments"),
            hll_sketch_agg("thread_hash", SKETCH_BITS).alias("threads"),
        )
    )
    return tables.replace_partitions(daily_sketches_df, output_path, "msg_day")


def distinct_counts(daily_sketches_df: DataFrame) -> DataFrame:
    """Count messages and estimate distinct comments and threads per day, per week and in total."""

    def aggregate_sketches(grain: str, *period_columns: Column) -> DataFrame:
        return daily_sketches_df.groupBy(
            *(start.alias("period_start") for start in period_columns)
        ).agg(
            lit(grain).alias("grain"),
            zeroifnull(F.sum("n_messages")).alias("n_messages"),
            hll_sketch_estimate(hll_union_agg("comments")).alias("n_comments"),
            hll_sketch_estimate(hll_union_agg("threads")).alias("n_threads"),
        )

    day = col("msg_day")
    period_counts_df = aggregate_sketches("day", day).unionByName(
        aggregate_sketches("week", week_start(day))
    )
    return period_counts_df.unionByName(
        aggregate_sketches("total"), allowMissingColumns=True
    ).select("grain", "period_start", "n_messages", "n_comments", "n_threads")
