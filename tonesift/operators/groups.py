"""Per-group rankings, running aggregates and counts that stay parallel under data skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    greatest,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from tonesift.sources.scratch import materialize

_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_NUM_SALTS = 1024


def salt(*columns: str) -> Column:
    """Hash ``columns`` to one of a fixed number of salt values, for splitting skewed groups."""
    return pmod(xxhash64(*columns), lit(_NUM_SALTS))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows per group by ``order``, numbered from 1 in ``rank_col``.

    Spark's window group limit keeps only ``k`` rows per group in each task before the shuffle. If
    ``k`` is too large for that optimization, a salted top-k pass runs before the final ranking.
    """

    def take_top_k(
        candidates: DataFrame, partition_cols: Sequence[str | Column]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn(rank_col, row_number).filter(col(rank_col) <= k)

    if k >= int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        df = take_top_k(df, [*keys, salt(*df.columns)])
    return take_top_k(df, keys)


def top_distinct_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Like ``top_per_group``, but deduplicates rows. Only exact duplicates may tie in ``order``.

    Each task selects its local top ``k`` before deduplication, so the remaining rows are never shuffled.
    """
    local_rank = dense_rank().over(Window.partitionBy(*keys, "_task").orderBy(*order))
    ranked = df.withColumn("_task", spark_partition_id()).withColumn(
        rank_col, local_rank
    )
    return top_per_group(
        ranked.filter(col(rank_col) <= k).drop("_task", rank_col).distinct(),
        keys,
        order,
        k,
        rank_col,
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order`` values."""
    return top_per_group(
        df, keys, [desc(column) for column in order], 1, "_place"
    ).drop("_place")


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    block: Column,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running ``sums`` and ``maxima`` over the preceding rows in each group, excluding the current row.

    A plain window would sort a whole group in one task. Instead, ``block``, which must be
    non-decreasing in ``order``, splits the group into blocks. One window aggregates within each
    block and a second accumulates the totals of earlier blocks. A group's first row gets sums of 0
    and null maxima.

    ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    agg_specs = [(name, value, F.sum, _add) for name, value in (sums or {}).items()]
    agg_specs += [
        (name, value, F.max, greatest) for name, value in (maxima or {}).items()
    ]
    preceding_frame = (Window.unboundedPreceding, -1)
    cross_block_window = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(*preceding_frame)
    )
    in_block_window = (
        Window.partitionBy("_block", *keys)
        .orderBy(*order)
        .rowsBetween(*preceding_frame)
    )
    # Wrapping the join keys in a struct makes the join null-safe.
    join_key = struct(*keys, "_block")

    bucketed = df.withColumn("_block", block)
    totals = bucketed.groupBy(*keys, "_block").agg(
        *(agg_fn(value).alias(name) for name, value, agg_fn, _ in agg_specs)
    )
    prior_totals = struct(
        *(
            agg_fn(name).over(cross_block_window).alias(name)
            for name, _, agg_fn, _ in agg_specs
        )
    )
    running_aggs = {
        name: combine_fn(col("_carry")[name], agg_fn(value).over(in_block_window))
        for name, value, agg_fn, combine_fn in agg_specs
    }
    # Every row has a matching block. The left join only prevents Spark from broadcasting the input rows.
    return (
        bucketed.withColumn("_run", join_key)
        .join(
            totals.select(join_key.alias("_run"), prior_totals.alias("_carry")),
            "_run",
            "left",
        )
        .withColumns(running_aggs)
        .drop("_run", "_block", "_carry")
    )


def with_range_bucket(
    df: DataFrame, order: Sequence[str], bucket_col: str
) -> DataFrame:
    """Range-partition rows by ``order`` into similarly sized buckets and add the bucket ID as ``bucket_col``.

    Use this as the ``block`` for ``with_preceding_aggregates`` when values may be arbitrarily skewed.
    The result is materialized because range boundaries can change between evaluations.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(bucket_col, spark_partition_id()),
        "ranges",
    )


def with_group_size(df: DataFrame, key: str, id_col: str, size_col: str) -> DataFrame:
    """Add ``size_col``, the row count per non-null ``key``, without shuffling a whole group to one task."""
    salted = df.withColumn("_salt", salt(id_col))
    partial_counts = salted.groupBy(key, "_salt").count()
    group_sizes = partial_counts.select(
        key, "_salt", F.sum("count").over(Window.partitionBy(key)).alias(size_col)
    )
    return salted.join(group_sizes.hint("merge"), [key, "_salt"]).select(
        *df.columns, size_col
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *id_cols: str,
    how: str = "inner"
) -> DataFrame:
    """Join ``df`` with ``lookup``, which has few rows per key, spreading skewed keys across tasks.

    ``df`` is salted on ``id_cols``, and lookup rows are replicated only for the salt values in use.
    """
    salted = df.withColumn("_salt", salt(*id_cols))
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def _add(left: Column, right: Column) -> Column:
    return zeroifnull(left) + zeroifnull(right)
