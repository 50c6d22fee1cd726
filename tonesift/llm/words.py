"""Word tokenization on ASCII whitespace, for Spark columns and NumPy arrays."""

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, size

# Matches the same words as ``bytes.split()``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 16


def split_words(text: str | Column) -> Column:
    """Split text into an array of words. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def count_words(text: str | Column) -> Column:
    return size(split_words(text)).cast("long")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = values.view(np.uint64)
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


class WordBatch:
    """The words of a batch of UTF-8 texts, stored in one contiguous buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` spans the word indices ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([b"", *texts, b" " * _SHORT_WORD_BYTES])
        byte_values = np.frombuffer(self.data, np.uint8)
        boundaries = run_starts(
            (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))
        )
        self.starts = boundaries[1::2]
        self.ends = boundaries[2::2]
        self.bounds = np.searchsorted(
            self.starts, np.cumsum([1, *(len(text) + 1 for text in texts)])
        )

    def hashes(self) -> np.ndarray:
        """Return a uint64 hash of each word. Short words are read as two integers and hashed in a vectorized pass."""
        lengths = self.ends - self.starts
        uint64_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        head = uint64_windows[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        tail = (
            uint64_windows[self.starts + 8]
            & _PREFIX_BYTE_MASKS[np.clip(lengths - 8, 0, 8)]
        )
        hashes = mix64(mix64(head) + mix64(tail) * 31 + lengths.view(np.uint64))
        for i in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes
