"""Helpers that limit Python worker memory usage, regardless of a task's row count or row size."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tonesift.session import ship_package

SLICE_BYTES = 2**21

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the workers and cap the Arrow batch size, unless the session already sets one."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def apply_in_slices(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``func`` to contiguous slices of ``texts`` and concatenate the results.

    Individual texts are never split. Each slice is smaller than ``SLICE_BYTES``, excluding its last text.
    """
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    split_indices = (
        np.flatnonzero(np.diff((byte_lengths.cumsum() - byte_lengths) // SLICE_BYTES))
        + 1
    )
    return pa.concat_arrays(
        [
            func(texts[start:stop])
            for start, stop in pairwise([0, *split_indices, len(texts)])
        ]
    )
