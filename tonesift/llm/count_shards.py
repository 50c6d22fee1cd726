"""Sharded integer tables, with thousands of records packed into each compressed row.

One row per n-gram would shuffle many times the corpus size. A packed trigram takes about seven bytes.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard

from tonesift.llm.words import run_starts, mix64

SCHEMA = "shard long, narrow binary, wide binary"

_RECORDS_PER_ROW = 2**15
_RECORDS_BETWEEN_MERGES = 2**20

# Sentinel in ``narrow`` for values that are negative or at least this large; ``wide`` stores them in full.
_WIDE_THRESHOLD = 0xFF000000


def pack_records(
    shards: np.ndarray, columns: Sequence[np.ndarray], groups: np.ndarray | None = None
) -> pa.RecordBatch:
    """Pack the records in ``columns`` into ``SCHEMA`` rows by shard, preserving their order within each shard.

    Small values compress well, as does a first column that changes little between records.
    Adjacent records with equal ``groups`` stay in the same row.
    """
    order = np.sort(shards << 32 | np.arange(len(shards))) & 2**32 - 1
    offsets = (
        np.arange(0, len(order), _RECORDS_PER_ROW)
        if groups is None
        else run_starts(groups[order])
    )
    starts = np.union1d(
        run_starts(shards[order]), offsets[run_starts(offsets // _RECORDS_PER_ROW)]
    )
    compressor = zstandard.ZstdCompressor(level=1)
    narrow = []
    wide = []
    for start, stop in pairwise([*starts, len(order)]):
        values = np.stack([column[order[start:stop]] for column in columns]).view(
            np.uint64
        )
        values[0, 1:] = values[0, 1:] ^ values[0, :-1]
        byte_planes = (
            np.minimum(values, _WIDE_THRESHOLD)
            .astype("<u4")
            .view(np.uint8)
            .reshape(-1, 4)
            .T
        )
        narrow.append(compressor.compress(np.ascontiguousarray(byte_planes)))
        wide.append(values[values >= _WIDE_THRESHOLD].tobytes())
    payload = {
        "narrow": pa.array(narrow, pa.binary()),
        "wide": pa.array(wide, pa.binary()),
    }
    return pa.record_batch({"shard": shards[order[starts]]} | payload)


def unpack_records(rows: pa.Table | pa.RecordBatch, n_columns: int) -> np.ndarray:
    """Unpack ``rows`` into an array of shape ``(n_columns, n_records)``."""
    parts = [np.zeros((n_columns, 0), np.int64)]
    for narrow, wide in zip(rows["narrow"], rows["wide"]):
        byte_planes = np.frombuffer(
            zstandard.decompress(narrow.as_py()), np.uint8
        ).reshape(4, -1)
        values = (
            np.stack(byte_planes, axis=1)
            .view("<u4")
            .reshape(n_columns, -1)
            .astype(np.int64)
        )
        values[values == _WIDE_THRESHOLD] = np.frombuffer(wide.as_py(), np.int64)
        values[0] = np.bitwise_xor.accumulate(values[0])
        parts.append(values)
    return np.concatenate(parts, axis=1)


def ngram_keys(*words: np.ndarray) -> np.ndarray:
    """Hash each n-gram to a 64-bit key, given one array per word position. A unigram is its own key."""
    return reduce(lambda key, word: mix64(key).view(np.int64) + word, words)


def assign_shards(keys: np.ndarray, n_shards: int | np.ndarray) -> np.ndarray:
    return (mix64(keys) >> 32).view(np.int64) * n_shards >> 32


def aggregate_counts(counts: np.ndarray, *words: np.ndarray) -> np.ndarray:
    """Sum the counts of each distinct n-gram, returning the same columns as the input."""
    group_ids, unique_keys = pd.factorize(ngram_keys(*words))
    record_indices = np.empty(len(unique_keys), np.int64)
    record_indices[group_ids] = np.arange(len(group_ids))
    return np.stack(
        [
            np.bincount(group_ids, counts).astype(np.int64),
            *(word[record_indices] for word in words),
        ]
    )


def merge_packed_counts(
    batches: Iterable[pa.RecordBatch], n_columns: int
) -> np.ndarray:
    """Apply ``aggregate_counts`` to a stream of packed rows. Memory scales with distinct n-grams, not row count."""
    parts = [np.zeros((n_columns, 0), np.int64)]
    for batch in batches:
        parts.append(unpack_records(batch, n_columns))
        if sum(part.shape[1] for part in parts[1:]) > max(
            _RECORDS_BETWEEN_MERGES, parts[0].shape[1]
        ):
            parts = [aggregate_counts(*np.concatenate(parts, axis=1))]
    return aggregate_counts(*np.concatenate(parts, axis=1))


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of values for each key."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(values[order], starts)


def lookup_values(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Return the value for each query key, or 0 if it is missing. ``keys`` must be unique."""
    return np.append(values, 0)[pd.Index(keys).get_indexer(query_keys)]


def floats_to_bits(values: np.ndarray) -> np.ndarray:
    """Return the float32 bit patterns of ``values`` as integers that can be packed."""
    return values.astype(np.float32).view(np.uint32).astype(np.int64)


def bits_to_floats(bits: np.ndarray) -> np.ndarray:
    return bits.astype(np.uint32).view(np.float32).astype(np.float64)
