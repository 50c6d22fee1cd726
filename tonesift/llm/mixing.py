"""Mix sources to target weights with hash-based sampling, using only built-in Spark functions.

Each document's id is hashed into ``draw``. A source is repeated for as many full epochs as its target allows,
and documents that hash below its threshold get one extra copy. Thresholds are computed from histograms of
the hashes, so documents are never sorted. Samples are nested: raising a target only adds documents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    col,
    desc,
    greatest,
    least,
    lit,
    nanvl,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tonesift.llm.frames import (
    fits_broadcast,
    broadcast_or_salted_join,
    compute_salt,
    salt_bitmask,
    unwrap_rows,
    wrap_rows,
)
from tonesift.operators.groups import with_preceding_aggregates
from tonesift.sources.scratch import Store, materialize, workspace

_DRAW_BITS, _BUCKET_BITS = 60, 12


def round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning ``cycle`` round-robin to the sources sorted by code point, nulls last."""
    order = asc_nulls_last("source")
    sources = materialize(
        _with_range_ids(docs.select("source").distinct(), order), "sources"
    )
    indexed_sources = with_preceding_aggregates(
        sources, [], [order], col("range"), sums={"place": lit(1)}
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    return indexed_sources.select(
        "source", weights[col("place") % len(cycle)].alias("weight")
    )


def with_copy_counts(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's number of ``copies`` in the mix, along with its source's ``source_size`` and ``target``.

    A ``fraction`` of the total ``size`` is allocated to sources according to ``weights`` (``source, weight``).
    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight.
    A source's sampled size is within half a document of its target, rounded to an integer.

    A null source is treated like any other, and a null size counts as 0. Sources with zero size or without
    a positive weight are not sampled. Rows of one source with the same ``doc_id``, including null, are sampled
    together as one document. The result depends on ``seed``, but not on row order or partitioning.
    """
    sample_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _DRAW_BITS)
    # Wrap the source in a struct to make the join key null-safe.
    rows = wrap_rows(
        docs,
        key=struct("source"),
        salt=compute_salt("doc_id"),
        draw=sample_hash,
        size=zeroifnull(size),
    )
    with workspace(docs.sparkSession, "mixing") as store:
        doc_sizes = store(rows.drop("row"))
        totals = doc_sizes.groupBy("key").agg(
            F.sum("size").alias("source_size"), salt_bitmask("salt").alias("salts")
        )
        source_weights = weights.groupBy(struct("source").alias("key")).agg(
            F.max("weight").alias("weight")
        )
        sources = store(
            _with_targets(
                totals.join(source_weights, "key", "left"), fraction, max_epochs, store
            )
        )
        use_broadcast = fits_broadcast(sources)
        plan = materialize(
            sources.join(
                _find_sampling_thresholds(doc_sizes, sources, use_broadcast, store),
                "key",
                "left",
            ),
            "mix-plan",
        )
    copies = col("epochs") + (col("draw") < zeroifnull("threshold")).cast("long")
    joined = broadcast_or_salted_join(rows, plan, "key", use_broadcast)
    return unwrap_rows(
        joined, source_size=col("source_size"), target=col("target"), copies=copies
    )


def _with_targets(
    sources: DataFrame, fraction: float, max_epochs: float, store: Store
) -> DataFrame:
    """Add each source's ``target`` size and its breakdown into full ``epochs`` and a ``remaining`` size.

    Uses water-filling: for each source, assume that those that saturate before it are at their caps and the
    others split the remaining budget. This never overestimates the size per unit of weight and is exact for
    one source, so the maximum is the correct value.
    """
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    cap = when(weight > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    saturation_desc = [desc("full_at"), "key"]
    sources = store(
        sources.withColumns(
            {"weight": weight, "cap": cap, "full_at": try_divide(cap, weight)}
        )
    )
    total_size, total_cap = sources.agg(
        zeroifnull(F.sum("source_size")), zeroifnull(F.sum("cap"))
    ).first()

    running_sums = {"later_caps": col("cap"), "later_weight": col("weight")}
    ordered = with_preceding_aggregates(
        store(_with_range_ids(sources, *saturation_desc)),
        [],
        saturation_desc,
        col("range"),
        running_sums,
    )
    remaining_budget = fraction * total_size - (
        total_cap - col("later_caps") - col("cap")
    )
    size_per_weight = ordered.agg(
        F.max(try_divide(remaining_budget, col("later_weight") + col("weight")))
    ).first()[0]

    target = least("cap", col("weight") * (size_per_weight or 0.0))
    budget = F.round(target).cast("long")
    size = greatest("source_size", lit(1))
    epochs = call_function("div", budget, size).alias("epochs")
    remaining = (budget % size).alias("remaining")
    return sources.select(
        "key", "salts", "source_size", target.alias("target"), epochs, remaining
    )


def _find_sampling_thresholds(
    doc_sizes: DataFrame, sources: DataFrame, use_broadcast: bool, store: Store
) -> DataFrame:
    """Return ``key, threshold``. Each pass refines only the bucket where a source's cumulative size crosses ``remaining``."""
    initial_bounds = lit(0).alias("low"), lit(2**_DRAW_BITS).alias("high")
    boundaries = sources.filter(col("remaining") > 0).select(
        "key", "salts", "remaining", *initial_bounds
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        histogram = (
            broadcast_or_salted_join(
                doc_sizes, boundaries.drop("size"), "key", use_broadcast
            )
            .filter(col("draw").between(col("low"), col("high")) & (col("size") > 0))
            .groupBy("key", "remaining", shiftright("draw", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("size"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
                salt_bitmask("salt").alias("salts"),
            )
            .withColumn(
                "remaining",
                col("remaining") - zeroifnull(F.sum("size").over(preceding_window)),
            )
        )
        boundaries = store(
            histogram.filter((col("remaining") >= 0) & (col("remaining") < col("size")))
        )
        if boundaries.filter(col("low") < col("high")).isEmpty():
            break
    include_boundary_doc = col("remaining") * 2 > col("size")
    return boundaries.select(
        "key", (col("low") + include_boundary_doc.cast("long")).alias("threshold")
    )


def _with_range_ids(df: DataFrame, *order: str | Column) -> DataFrame:
    """Range-partition by ``order`` and add the partition id as ``range``.

    Callers must materialize the result, because partition bounds change between evaluations.
    """
    return df.repartitionByRange(*order).withColumn("range", spark_partition_id())
