"""Count n-grams and estimate discounts for an interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998).

Counts and vocabulary grow with the trusted corpus, so they stay sharded. Totals are broadcast only for
frequent words and word pairs, whose n-grams would otherwise skew the shards.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from tonesift.learning.batch_sums import sum_over_batches
from tonesift.llm.batches import iter_text_slices
from tonesift.llm.count_shards import (
    SCHEMA,
    aggregate_counts,
    ngram_keys,
    lookup_values,
    merge_packed_counts,
    pack_records,
    assign_shards,
    unpack_records,
)
from tonesift.llm.trigrams import (
    SLICE_BYTES,
    START,
    FrequentNgrams,
    find_frequent_ngrams,
    extract_trigrams,
)
from tonesift.sources.scratch import materialize, workspace

# The discounted unigram mass is spread uniformly over the vocabulary plus this many unknown words.
UNKNOWN_WORDS = 2**21

_FALLBACK_DISCOUNTS = (0, 0.5, 1, 1.5)
_COUNT_HISTOGRAM_CAP = 5


@dataclass(frozen=True)
class ModelSummary:
    """Model statistics broadcast to every worker. ``discounts[n - 1][c]`` is the discount for an n-gram with count c.

    ``words`` and ``pairs`` have one column per frequent word or pair, plus a trailing sentinel column that must
    not be used. The rows hold its count, its total count as a context, and its discounted mass as a context.
    """

    common: FrequentNgrams
    discounts: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    unigram_total: int
    unknown_probability: float

    def discount(self, order: int, counts: np.ndarray) -> np.ndarray:
        return self.discounts[order - 1][np.minimum(counts, 3).astype(np.int64)]

    def unigram_probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts - self.discount(1, counts)) / max(
            self.unigram_total, 1
        ) + self.unknown_probability


@dataclass(frozen=True)
class TrigramModel:
    """A sharded trigram model. ``trigrams`` packs ``count, u, v, w``; an infrequent context never spans rows.

    ``rare_words`` packs the count of each infrequent word x, as ``count, v, x`` for
    every observed preceding word v, and once more as ``count, x, START``.
    """

    trigrams: DataFrame
    rare_words: DataFrame
    n_shards: int
    summary: ModelSummary


def estimate(texts: DataFrame, n_shards: int) -> TrigramModel:
    """Estimate an unpruned trigram model from the binary ``text`` column."""
    spark = texts.sparkSession
    with workspace(spark, "ngrams") as store:
        common = find_frequent_ngrams(texts, store)
        common_broadcast = spark.sparkContext.broadcast(common)
        trigrams = texts.mapInArrow(
            partial(_trigram_counts, common_broadcast, n_shards), SCHEMA
        )
        trigrams = materialize(_merge_partial_counts(3, trigrams), "trigrams")
        common_broadcast.destroy()
        bigrams = store(
            _merge_partial_counts(
                2,
                trigrams.mapInArrow(partial(_lower_order_counts, 3, n_shards), SCHEMA),
            )
        )
        unigrams = _merge_partial_counts(
            1, bigrams.mapInArrow(partial(_lower_order_counts, 2, n_shards), SCHEMA)
        )
        histograms = [
            _count_of_counts(counts) for counts in (unigrams, bigrams, trigrams)
        ]
        discounts = np.array(
            [_estimate_discounts(histogram) for histogram in histograms]
        )
        word_totals = _totals(
            pd.RangeIndex(len(common.words)), bigrams, 2, discounts[1]
        )
        pair_totals = _totals(common.pairs, trigrams, 3, discounts[2])
        rare_words = bigrams.mapInArrow(
            partial(_shard_by_rare_word, n_shards), SCHEMA
        ).groupBy("shard")
        rare_words = materialize(
            rare_words.applyInArrow(_rare_word_counts, SCHEMA), "rare-words"
        )

    n_words = histograms[0].sum()
    n_bigrams = histograms[1].sum()
    backoff_weight = (
        histograms[0]
        @ discounts[0][np.minimum(np.arange(_COUNT_HISTOGRAM_CAP + 1), 3)]
        / n_bigrams
        if n_bigrams
        else 1
    )
    summary = ModelSummary(
        common,
        discounts,
        word_totals,
        pair_totals,
        n_bigrams,
        backoff_weight / (n_words + UNKNOWN_WORDS),
    )
    return TrigramModel(trigrams, rare_words, n_shards, summary)


def continuation_counts(counts: np.ndarray, words: Sequence[np.ndarray]) -> np.ndarray:
    """Return each n-gram's contribution to the continuation count of its suffix.

    This is 1, except that a suffix beginning with ``START`` has no preceding word and uses the raw count.
    """
    return np.where(words[1] == START, counts, 1)


def _trigram_counts(
    common: Broadcast, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in iter_text_slices(batch["text"], SLICE_BYTES):
            words, _ = extract_trigrams(texts, common.value.ranked)
            table = aggregate_counts(np.ones_like(words[0]), *words)
            yield pack_records(
                assign_shards(common.value.by_context(*table[1:]), n_shards), table
            )


def _lower_order_counts(
    order: int, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, *words = unpack_records(batch, order + 1)
        table = aggregate_counts(continuation_counts(counts, words), *words[1:])
        yield pack_records(assign_shards(ngram_keys(*table[1:]), n_shards), table)


def _merge_partial_counts(order: int, partial_counts: DataFrame) -> DataFrame:
    """Merge partial counts into one record per n-gram, clustered by context.

    The first row of each shard holds that shard's histogram in ``seen``, for ``_count_of_counts``.
    """

    def merge_shard(
        shard: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        table = merge_packed_counts(batches, order + 1)
        contexts = ngram_keys(*table[1:3] if order == 3 else table[1:2])
        sort_indices = np.argsort(contexts)
        # Cluster contexts by first word so that they pack more compactly.
        sort_indices = sort_indices[
            np.argsort(table[1, sort_indices].astype(np.uint16), kind="stable")
        ]
        result = pack_records(
            np.full(len(contexts), shard[0].as_py()),
            table.take(sort_indices, axis=1),
            contexts[sort_indices],
        )
        histogram = np.bincount(
            np.minimum(table[0], _COUNT_HISTOGRAM_CAP),
            minlength=_COUNT_HISTOGRAM_CAP + 1,
        )
        if order == 3:
            # Exclude start-of-text entries, which are stored as trigrams but are really bigrams.
            histogram -= np.bincount(
                np.minimum(table[0, table[2] == START], _COUNT_HISTOGRAM_CAP),
                minlength=_COUNT_HISTOGRAM_CAP + 1,
            )
        yield result.append_column(
            "seen",
            pa.array([histogram, *[None] * (len(result) - 1)], pa.list_(pa.int64())),
        )

    return partial_counts.groupBy("shard").applyInArrow(
        merge_shard, f"{SCHEMA}, seen array<long>"
    )


def _count_of_counts(counts: DataFrame) -> np.ndarray:
    """Return the number of n-grams with each count. The last entry includes all higher counts."""
    return np.array(
        counts.agg(
            *(
                zeroifnull(F.sum(col("seen")[count]))
                for count in range(_COUNT_HISTOGRAM_CAP + 1)
            )
        ).first()
    )


def _estimate_discounts(histogram: np.ndarray) -> Sequence[float]:
    if not histogram[1:_COUNT_HISTOGRAM_CAP].all():
        return _FALLBACK_DISCOUNTS
    base_discount = histogram[1] / (histogram[1] + 2 * histogram[2])
    estimates = [
        count - (count + 1) * base_discount * histogram[count + 1] / histogram[count]
        for count in (1, 2, 3)
    ]
    return (0, *estimates) if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def _totals(
    keys: pd.Index, ngrams: DataFrame, order: int, discounts: np.ndarray
) -> np.ndarray:
    """Compute the ``ModelSummary`` table for the frequent ``keys``.

    ``ngrams`` holds n-grams of ``order`` words, one more than the keys have.
    """

    def compute_batch_totals(batch: pa.RecordBatch) -> np.ndarray:
        counts, *words = unpack_records(batch, order + 1)
        suffixes, contexts = (
            keys.get_indexer(ngram_keys(*part)) % (len(keys) + 1)
            for part in (words[1:], words[:-1])
        )
        ngram_discounts = discounts[np.minimum(counts, 3)]
        terms = (
            (suffixes, continuation_counts(counts, words)),
            (contexts, counts),
            (contexts, ngram_discounts),
        )
        return np.stack(
            [np.bincount(indices, values, len(keys) + 1) for indices, values in terms]
        )

    return sum_over_batches(
        ngrams.drop("seen"), compute_batch_totals, (3, len(keys) + 1)
    )


def _shard_by_rare_word(
    n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bigrams = unpack_records(batch, 3)
        bigrams = bigrams.compress(bigrams[2] < 0, axis=1)
        yield pack_records(assign_shards(bigrams[2], n_shards), bigrams)


def _rare_word_counts(bigrams: pa.Table) -> pa.Table:
    _, v, w = unpack_records(bigrams, 3)
    counts, words = aggregate_counts(np.ones_like(w), w)
    table = np.hstack(
        [
            [lookup_values(words, counts, w), v, w],
            [counts, words, np.full_like(words, START)],
        ]
    )
    return pa.table(
        pack_records(np.full(table.shape[1], bigrams["shard"][0].as_py()), table)
    )
