"""Stateful deduplication of streaming records.

State persists across batches and restarts. By default there is no watermark, so state is
never evicted. Setting ``max_lateness``, for example to ``"7 days"``, evicts older state
and drops rows that arrive behind the watermark.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    length,
    lit,
    pandas_udf,
    sha2,
    struct,
    unhex,
    unix_micros,
)

from tonesift.operators.messages import MESSAGE_KEY


def deduplicate_by_offset(
    records_df: DataFrame, max_lateness: str | None = None
) -> DataFrame:
    """Keep one row per topic partition and offset."""
    return deduplicate_by_keys(records_df, MESSAGE_KEY, "msg_time", max_lateness)


def deduplicate_producer_retries(
    records_df: DataFrame, max_lateness: str | None = None
) -> DataFrame:
    """Drop duplicates caused by producer retries, which differ from the original only in their offset.

    The state holds a SHA-256 digest of key and payload instead of the payload itself.
    """
    hash_cols = ("msg_key", "msg_value")
    # Length prefixes make the key/value boundary unambiguous and distinguish null from empty.
    lengths = (coalesce(length(name), lit(-1)) for name in hash_cols)
    digest = unhex(sha2(concat_ws(":", *lengths, *hash_cols), 256)).alias("_digest")
    hashed_df = records_df.select("msg_partition", *hash_cols, "msg_time", digest)
    return deduplicate_by_keys(
        hashed_df, ["msg_partition", "_digest"], "msg_time", max_lateness
    ).drop("_digest")


def deduplicate_by_keys(
    df: DataFrame, keys: Sequence[str], time_col: str, max_lateness: str | None = None
) -> DataFrame:
    """Keep one row per key, assuming duplicates have the same event time in ``time_col``."""
    prefiltered_df = _deduplicate_within_batches(df, keys, time_col)
    if max_lateness is not None:
        prefiltered_df = prefiltered_df.withWatermark(time_col, max_lateness)
    return prefiltered_df.dropDuplicates([*keys, time_col])


def _deduplicate_within_batches(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Keep one row per key within each Arrow batch.

    Stateful operators have no map-side combine, so without this step every copy of a heavily
    duplicated record would be shuffled to the same task.
    """

    @pandas_udf("boolean")
    def is_first_occurrence(keys_pdf: pd.DataFrame) -> pd.Series:
        return ~keys_pdf.duplicated()

    return df.where(
        is_first_occurrence.asNondeterministic()(struct(*keys, unix_micros(time_col)))
    )
