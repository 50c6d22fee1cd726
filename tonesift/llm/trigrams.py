"""Integer encoding and shard keys for word trigrams.

The vocabulary is unbounded. Frequent words are encoded compactly by frequency rank, and all other words
by a 63-bit hash stored as a negative integer. Whether a word or bigram is frequent affects only where
its statistics are stored, never their values.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, zeroifnull

from tonesift.llm.batches import iter_text_slices
from tonesift.llm.count_shards import aggregate_counts, ngram_keys
from tonesift.llm.words import WordBatch
from tonesift.sources.scratch import Store

START, END = 0, 1
SLICE_BYTES = 2**22

# A word or bigram is frequent if its relative frequency exceeds 1 / limit. At most that limit can
# qualify, which keeps them small enough to broadcast.
MAX_COMMON_WORDS, MAX_COMMON_PAIRS = 2**21, 2**16


@dataclass(frozen=True)
class FrequentNgrams:
    """Hashes of the frequent ``words`` in rank order, and keys of their frequent bigrams (``pairs``)."""

    words: pd.Index
    pairs: pd.Index

    def ranked(self, hashes: np.ndarray) -> np.ndarray:
        ranks = self.words.get_indexer(hashes)
        return np.where(ranks < 0, hashes, ranks)

    def by_context(self, u: np.ndarray, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Return shard keys that co-locate trigrams by context (u, v), salting frequent contexts to avoid skew."""
        contexts = ngram_keys(u, v)
        return contexts + w * (self.pairs.get_indexer(contexts) >= 0)

    def by_ending(self, u: np.ndarray, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Return shard keys that co-locate trigrams by suffix (v, w), salting frequent suffixes to avoid skew.

        All suffixes that start with the same rare word share a key.
        """
        suffixes = ngram_keys(v, w)
        return np.where(
            v < 0, v, suffixes + u * (self.pairs.get_indexer(suffixes) >= 0)
        )


def extract_trigrams(
    texts: Sequence[bytes], encode_hashes: Callable = np.asarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the trigram columns ``u, v, w`` and the number of trigrams per text.

    There is one trigram per word and per end-of-text token. ``encode_hashes`` maps word hashes to ids.
    """
    words = WordBatch(texts)
    columns = [
        encode_hashes(
            np.insert((words.hashes() | 2**63).view(np.int64), words.bounds[1:], END)
        )
    ]
    for _ in range(2):
        columns.insert(0, np.roll(columns[0], 1))
        columns[0][words.bounds[:-1] + np.arange(len(texts))] = START
    return columns, np.diff(words.bounds) + 1


def find_frequent_ngrams(texts: DataFrame, store: Store) -> FrequentNgrams:
    """Find the frequent words and bigrams in the ``text`` column.

    Bigrams are counted only in slices where they exceed half the frequency threshold.
    """
    partial_counts = texts.mapInArrow(
        partial(_partial_ngram_counts, 2 * MAX_COMMON_PAIRS), "v long, w long, n long"
    )
    totals = store(partial_counts.groupBy("v", "w").agg(F.sum("n").alias("n")))
    words, bigrams = totals.where(isnull("v")), totals.where(isnotnull("v"))
    n_words = words.agg(zeroifnull(F.sum("n"))).first()[0]

    words = (
        words.where((col("n") > n_words / MAX_COMMON_WORDS) & (col("w") != END))
        .select("w", "n")
        .toArrow()
    )
    hashes = words.sort_by([("n", "descending"), ("w", "ascending")])["w"].to_numpy()
    frequent = FrequentNgrams(pd.Index(np.r_[START, END, hashes]), pd.Index([]))
    bigrams = bigrams.where(col("n") > n_words / MAX_COMMON_PAIRS).toArrow()
    v, w = (frequent.ranked(bigrams[name].to_numpy()) for name in "vw")
    return replace(frequent, pairs=pd.Index(ngram_keys(v, w)[(v >= 0) & (w >= 0)]))


def _partial_ngram_counts(
    one_pair_in: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-slice counts of all words (with null ``v``) and of candidate frequent bigrams."""
    for batch in batches:
        for _, texts in iter_text_slices(batch["text"], SLICE_BYTES):
            (_, v, w), _ = extract_trigrams(texts)
            n, words = aggregate_counts(np.ones_like(w), w)
            yield pa.record_batch(
                {"v": pa.nulls(len(n), pa.int64()), "w": words, "n": n}
            )
            bigram_counts = aggregate_counts(np.ones_like(w), v, w)
            n, v, w = bigram_counts[:, bigram_counts[0] > max(len(w) / one_pair_in, 1)]
            yield pa.record_batch({"v": v, "w": w, "n": n})
