"""Size-bounded batching for Python workers, regardless of text and group sizes."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import from_arrow_type

from tonesift.llm.words import run_starts
from tonesift.workers import prepare_workers

SLICE_BYTES = 2**20

# Per-row overhead counted towards the slice size, so that a slice of empty texts is bounded too.
ROW_BYTES = 128


def utf8(text: str | Column) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield row slices and their whole texts. Each slice is under ``slice_bytes``, excluding its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    for start, stop in pairwise(
        [*run_starts((np.cumsum(sizes) - sizes) // slice_bytes), len(texts)]
    ):
        yield slice(start, stop), texts[start:stop].to_pylist()


def map_text_slices(
    spark: SparkSession,
    text: str | Column,
    function: Callable[[list[bytes]], Iterable],
    result_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``function`` to slices of texts, with one result per text. The column is evaluated once even if reused."""
    prepare_workers(spark)

    def map_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(function(part), result_type)
            for _, part in iter_text_slices(texts, slice_bytes)
        ]
        return pa.chunked_array(results, result_type).combine_chunks()

    return arrow_udf(map_batch, from_arrow_type(result_type)).asNondeterministic()(
        utf8(text)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch],
    key: str,
    size_fn: Callable[[pa.Table], np.ndarray],
    target_size: int,
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by the integer ``key`` into tables of about ``target_size``, never splitting a key."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        sizes = size_fn(table)
        group_starts = run_starts(table[key].to_numpy())
        offsets = group_starts[
            run_starts((np.cumsum(sizes) - sizes)[group_starts] // target_size)
        ]
        for start, stop in pairwise(offsets):
            yield table[start:stop]
        pending = table[offsets.max(initial=0) :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)
