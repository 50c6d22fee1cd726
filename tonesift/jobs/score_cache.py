"""Persistent score cache with one row per distinct comment, so inference runs only on cache misses."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    greatest,
    isnull,
    least,
    sha2,
    struct,
    unhex,
    when,
    zeroifnull,
)

from tonesift.functions.scores import DEFAULT_THRESHOLD
from tonesift.functions.times import week_start
from tonesift.models.base import TextModel
from tonesift.operators import messages
from tonesift.operators.inference import classify
from tonesift.operators.messages import MESSAGE_KEY
from tonesift.sources import filesystem, scratch, tables
from tonesift.sources.keyed_table import KeyedTable

_COUNTED_SCHEMA = "msg_partition int, msg_offset bigint"

# Reading a weekly batch twice to avoid shuffling the cache pays off only if the cache is this many times larger.
_SIZE_RATIO = 10


def cache_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the cache at ``path``, keyed by each comment's SHA-256 ``digest``. It is valid for one model and threshold."""
    schema = (
        "digest binary, comment string, prediction int, p1 double, n_seen bigint, "
        "first_seen timestamp, last_seen timestamp, scored_week date"
    )
    return KeyedTable(spark, path, schema, ["digest"])


def merge_weekly_batches(
    cache: KeyedTable,
    records_df: DataFrame,
    model: TextModel,
    threshold: float = DEFAULT_THRESHOLD,
) -> list[date]:
    """Merge the messages that the cache has not counted yet, one calendar week at a time, oldest first.

    Late-arriving messages are counted exactly once, and reloading a week is idempotent. Returns the start
    dates (Mondays) of the weeks that had new messages.
    """
    spark = cache.spark
    uncounted_df = messages.deduplicate_messages(
        records_df, "msg_value", "msg_time"
    ).join(_read_counted_messages(cache), list(MESSAGE_KEY), "anti")
    week_column = week_start(col("msg_day")).alias("week")
    new_comments_df = messages.comments(uncounted_df).select(
        *MESSAGE_KEY, "comment", "msg_time", week_column
    )
    with filesystem.temporary_folder(
        spark, scratch.work_folder(spark, "weekly-comments")
    ) as staging_dir:
        staged_df = tables.replace_partitions(new_comments_df, staging_dir, "week")
        weeks = [
            date.fromisoformat(name.removeprefix("week="))
            for name in filesystem.list_names(spark, staging_dir)
        ]
        for week in weeks:
            batch_df, change_id = (
                staged_df.filter(col("week") == week),
                f"{week}-{uuid.uuid4().hex}",
            )
            batch_df.select(*MESSAGE_KEY).write.parquet(
                f"{cache.path}/_counted/{change_id}"
            )
            use_broadcast = _should_broadcast(
                filesystem.size_in_bytes(spark, f"{staging_dir}/week={week}"), cache
            )
            cache.upsert(
                _merged(batch_df, cache, model, threshold, use_broadcast), change_id
            )
    return weeks


def _read_counted_messages(cache: KeyedTable) -> DataFrame:
    """Read the keys of already counted messages. Keys are written before their upsert and ignored until it is applied."""
    counted_dir = f"{cache.path}/_counted"
    committed_paths = [
        f"{counted_dir}/{change_id}"
        for change_id in filesystem.list_names(cache.spark, counted_dir)
        if cache.has_applied(change_id)
    ]
    if not committed_paths:
        return tables.create_small_df(cache.spark, _COUNTED_SCHEMA)
    return cache.spark.read.schema(_COUNTED_SCHEMA).parquet(*committed_paths)


def _should_broadcast(n_bytes: int, cache: KeyedTable) -> bool:
    """Check whether a batch of this size is within the broadcast threshold and much smaller than the cache."""
    broadcast_threshold = (
        cache.spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )
    return n_bytes <= min(broadcast_threshold, cache.size_in_bytes() / _SIZE_RATIO)


def _merged(
    batch_df: DataFrame,
    cache: KeyedTable,
    model: TextModel,
    threshold: float,
    use_broadcast: bool,
) -> DataFrame:
    """Build the rows to upsert for a weekly batch, incrementing counts for cache hits and scoring cache misses."""
    hashed_df = batch_df.withColumn("digest", unhex(sha2("comment", 256)))
    # Group by the digest alone so that the join does not shuffle the comments again.
    comment_stats_df = hashed_df.groupBy("digest").agg(
        first("comment").alias("comment"),
        first("week").alias("week"),
        count("*").alias("n_seen"),
        F.min("msg_time").alias("first_seen"),
        F.max("msg_time").alias("last_seen"),
    )
    cache_entry = struct(
        "prediction", "p1", "n_seen", "first_seen", "last_seen", "scored_week"
    )
    if use_broadcast:
        cache_hits_df = cache.read(hashed_df.select("digest").distinct())
        comment_stats_df = comment_stats_df.join(
            cache_hits_df.select("digest", cache_entry.alias("known")), "digest", "left"
        )
    else:
        comment_stats_df = cache.attach(comment_stats_df, "known", cache_entry)
    uncached_text = when(isnull("known"), col("comment"))
    return classify(comment_stats_df, uncached_text, model, threshold).select(
        "digest",
        "comment",
        coalesce("known.prediction", "prediction").alias("prediction"),
        coalesce("known.p1", "p1").alias("p1"),
        (zeroifnull("known.n_seen") + col("n_seen")).alias("n_seen"),
        least("known.first_seen", "first_seen").alias("first_seen"),
        greatest("known.last_seen", "last_seen").alias("last_seen"),
        coalesce("known.scored_week", "week").alias("scored_week"),
    )
