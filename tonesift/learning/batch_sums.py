"""Sum NumPy statistics over all rows of a DataFrame, the aggregation step of iterative training algorithms."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonesift.session import ship_package

_ENTRIES_PER_CHUNK = 2**16


def sum_over_batches(
    df: DataFrame,
    statistic_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``statistic_fn``, which returns an array of ``shape``, over all Arrow batches of ``df``.

    Each task computes a partial sum and Spark aggregates them, so only one array is collected to the driver.
    """

    def add_batch(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        sums += statistic_fn(batch)

    return accumulate_batches(df, add_batch, shape)


def accumulate_batches(
    df: DataFrame,
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Like ``sum_over_batches``, but ``add_batch`` updates the sums in place, so each task holds only one copy."""
    ship_package(df.sparkSession)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            add_batch(sums, batch)
        for start in range(0, sums.size, _ENTRIES_PER_CHUNK):
            nonzero_indices = start + np.flatnonzero(
                sums.ravel()[start : start + _ENTRIES_PER_CHUNK]
            )
            yield pa.record_batch(
                {"entry": nonzero_indices, "value": sums.flat[nonzero_indices]}
            )

    partial_sums_df = df.mapInArrow(sum_partition, "entry bigint, value double")
    entries = (
        partial_sums_df.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    )
    totals = np.zeros(shape)
    totals.flat[entries["entry"].to_numpy()] = entries["value"].to_numpy()
    return totals


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a NumPy matrix with one row per list."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
