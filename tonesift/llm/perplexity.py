"""Score quality as perplexity by joining with the sharded counts of an interpolated modified Kneser-Ney trigram model.

With g(u, v) the backoff weight of a context, and r(u, v, w) a trigram's discounted count divided by
its context's backoff mass (the sum of its discounts),

    P(w | u, v) = g(u, v) * (r(u, v, w) + P(w | v)).

The shard for (v, w) can compute the term in parentheses, as well as g(v, w), which the next word needs. It
lacks only P(w) for a rare word never observed after v. In that case P(w) is just a multiplicative factor, so
for rare words it is deferred to the word's own shard, which receives the next trigram. A document's
log-probability is therefore a sum of per-shard partial scores, with one lookup per word and no join back to
word positions.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    length,
    lit,
    log,
    struct,
    when,
    zeroifnull,
)

from tonesift.learning.batch_sums import sum_over_batches
from tonesift.llm import count_shards
from tonesift.llm.batches import prepare_workers, iter_text_slices, utf8
from tonesift.llm.count_shards import (
    floats_to_bits,
    aggregate_counts,
    bits_to_floats,
    ngram_keys,
    lookup_values,
    pack_records,
    assign_shards,
    sum_by_key,
    unpack_records,
)
from tonesift.llm.frames import (
    fits_broadcast,
    broadcast_or_salted_join,
    compute_salt,
    salt_bitmask,
    unwrap_rows,
    wrap_rows,
)
from tonesift.llm.kneser_ney import (
    ModelSummary,
    TrigramModel,
    continuation_counts,
    estimate,
)
from tonesift.llm.trigrams import SLICE_BYTES, START, extract_trigrams
from tonesift.llm.words import run_starts
from tonesift.sources.scratch import materialize, workspace

# Target bytes of text (training or scored) per shard, and target word lookups per task.
SHARD_TEXT_BYTES, LOOKUPS_PER_TASK = 2**22, 2**20

_MAX_SHARDS = 2**20
_BINS_PER_LOG_UNIT = 1000

# An entry packs ``kind, u, v, w, value``. Depending on the kind, the value is r, log g or a rare word's count.
_SHARE, _WEIGHT, _RARE_COUNT = _KINDS = range(3)
_ENTRY_SCHEMA = "tasks array<long>, narrow binary, wide binary"


def train(trusted_docs: DataFrame) -> TrigramModel:
    """Train an unpruned trigram model on ``text``. Nulls are treated as empty texts, and rows are not deduplicated.

    If an order has too few counts to estimate its discounts, they fall back to 0.5, 1 and 1.5. An empty
    corpus gives a uniform distribution over words.
    """
    prepare_workers(trusted_docs.sparkSession)
    texts = trusted_docs.select(utf8("text").alias("text"))
    return estimate(texts, _estimate_shard_count(texts))


def with_perplexity(docs: DataFrame, model: TrigramModel, passes: int = 5) -> DataFrame:
    """Add the per-word ``perplexity`` of each full text, counting the end-of-text token as a word.

    The shard join is split into ``passes`` passes. Each pass rereads the texts, but shuffle disk usage drops
    by the same factor. A larger corpus splits the model into more shards, so the model is shuffled roughly
    once. Only hot shards are replicated, with their lookups partitioned by document.

    For a null text or one with no words, only the end-of-text token is scored. Rows that share a ``doc_id``,
    including null, are scored as one document, which does not affect the score of duplicate rows.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    join_key = coalesce(col("doc_id").cast("long"), lit(-(2**63)))
    texts = docs.select(join_key.alias("key"), utf8("text").alias("text"))
    summary_broadcast = spark.sparkContext.broadcast(model.summary)
    n_shards = max(model.n_shards, _estimate_shard_count(texts))
    lookup_counts = sum_over_batches(
        texts, partial(_shard_loads, summary_broadcast, n_shards), (n_shards,)
    )
    replica_counts = np.ceil(lookup_counts / LOOKUPS_PER_TASK).astype(np.int64)

    def score_pass(pass_index: int) -> DataFrame:
        tasks = np.r_[
            0,
            np.cumsum(
                replica_counts * (np.arange(len(replica_counts)) % passes == pass_index)
            ),
        ]
        lookups = texts.mapInArrow(
            partial(_lookup_requests, summary_broadcast, tasks), count_shards.SCHEMA
        )
        entries = model.trigrams.mapInArrow(
            partial(_trigram_entries, summary_broadcast, tasks), _ENTRY_SCHEMA
        )
        entries = entries.union(
            model.rare_words.mapInArrow(
                partial(_word_entries, summary_broadcast, tasks), _ENTRY_SCHEMA
            )
        )
        replicated_entries = entries.select(
            explode("tasks").alias("shard"), "narrow", "wide"
        )
        cogrouped = replicated_entries.groupBy("shard").cogroup(
            lookups.groupBy("shard")
        )
        partial_scores = cogrouped.applyInArrow(
            lambda entries, lookups: _partial_document_scores(
                entries, lookups, summary_broadcast.value, tasks[-1]
            ),
            count_shards.SCHEMA,
        )
        return partial_scores.groupBy("shard").applyInArrow(
            _sum_document_scores, "key long, log_p double, n double"
        )

    with workspace(spark, "perplexity") as store:
        pass_scores = [
            store(score_pass(pass_index))
            for pass_index in range(min(passes, len(replica_counts)))
        ]
        # Round so that summation order does not affect the result and duplicates tie exactly.
        perplexity = exp(F.round(-F.sum("log_p") / F.sum("n"), 8)).alias("perplexity")
        scores = materialize(
            reduce(DataFrame.union, pass_scores).groupBy("key").agg(perplexity),
            "perplexities",
        )
    summary_broadcast.destroy()
    return unwrap_rows(
        wrap_rows(docs, key=join_key).join(scores, "key", "left"),
        perplexity=col("perplexity"),
    )


def with_language_threshold(scored_docs: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Add ``threshold``, the ``quantile`` of ``perplexity`` per ``lang``, and flag rows at or below it as ``kept``.

    The quantile is computed from a histogram of all rows and rounded up by at most 0.1%, so ties are kept
    together. A null ``lang`` forms its own group. Rows with a null perplexity are not kept.
    """
    bin_index = ceil(log("perplexity") * _BINS_PER_LOG_UNIT)
    rows = wrap_rows(
        scored_docs,
        language=struct("lang"),
        salt=compute_salt("doc_id"),
        level=bin_index,
    )
    histogram = rows.groupBy("language", "level").agg(
        count("level").alias("n"), salt_bitmask("salt").alias("salts")
    )
    language_window = Window.partitionBy("language")
    reaches_quantile = (
        F.sum("n").over(language_window.orderBy("level"))
        >= F.sum("n").over(language_window) * quantile
    )
    cutoffs = histogram.withColumn("cut", when(reaches_quantile, col("level"))).groupBy(
        "language"
    )
    cutoffs = materialize(
        cutoffs.agg(F.min("cut").alias("cut"), bit_or("salts").alias("salts")),
        "language-cuts",
    )
    rows = broadcast_or_salted_join(rows, cutoffs, "language", fits_broadcast(cutoffs))
    within_threshold = coalesce(col("level") <= col("cut"), lit(False))
    return unwrap_rows(
        rows, threshold=exp(col("cut") / _BINS_PER_LOG_UNIT), kept=within_threshold
    )


def _estimate_shard_count(texts: DataFrame) -> int:
    n_bytes = texts.agg(zeroifnull(F.sum(length("text")))).first()[0]
    return min(n_bytes // SHARD_TEXT_BYTES + 1, _MAX_SHARDS)


def _shard_loads(shared: Broadcast, n_shards: int, batch: pa.RecordBatch) -> np.ndarray:
    common = shared.value.common
    shard_keys = (
        common.by_ending(*extract_trigrams(texts, common.ranked)[0])
        for _, texts in iter_text_slices(batch["text"])
    )
    return sum(
        np.bincount(assign_shards(keys, n_shards), minlength=n_shards)
        for keys in shard_keys
    )


def _lookup_requests(
    shared: Broadcast, tasks: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield packed lookup requests, each a document key followed by a trigram.

    ``tasks`` holds offsets: shard ``s`` is served by the tasks in ``range(tasks[s], tasks[s + 1])``.
    """
    common = shared.value.common
    replica_counts = np.diff(tasks)
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"], SLICE_BYTES):
            words, lengths = extract_trigrams(texts, common.ranked)
            shards = assign_shards(common.by_ending(*words), len(replica_counts))
            active_indices = np.flatnonzero(replica_counts[shards])
            doc_keys = np.repeat(batch["key"][rows].to_numpy(), lengths)[active_indices]
            shards = shards[active_indices]
            yield pack_records(
                tasks[shards] + assign_shards(doc_keys, replica_counts[shards]),
                [doc_keys, *(word[active_indices] for word in words)],
            )


def _trigram_entries(
    shared: Broadcast, tasks: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert trigram counts to r and log g entries. A start-of-text entry has no r and stores its raw count instead."""
    summary = shared.value
    for batch in batches:
        counts, u, v, w = unpack_records(batch, 4)
        contexts = ngram_keys(u, v)
        discounts = summary.discount(3, counts)
        context_starts = run_starts(contexts)
        pair_indices = summary.common.pairs.get_indexer(contexts[context_starts])
        backoff_mass = _select_common_or_local(
            np.add.reduceat(discounts, context_starts), pair_indices, summary.pairs[2]
        )
        ratios = (counts - discounts) / np.repeat(
            backoff_mass, np.diff(context_starts, append=len(counts))
        )
        yield _pack_entries(
            summary, tasks, _SHARE, (u, v, w), np.where(v == START, counts, ratios)
        )

        log_weights = np.log(backoff_mass / np.add.reduceat(counts, context_starts))[
            pair_indices < 0
        ]
        context_starts = context_starts[pair_indices < 0]
        yield _pack_entries(
            summary,
            tasks,
            _WEIGHT,
            (np.zeros_like(context_starts), u[context_starts], v[context_starts]),
            log_weights,
        )


def _word_entries(
    shared: Broadcast, tasks: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, v, w = unpack_records(batch, 3)
        yield _pack_entries(
            shared.value, tasks, _RARE_COUNT, (np.zeros_like(v), v, w), counts
        )


def _pack_entries(
    summary: ModelSummary,
    tasks: np.ndarray,
    kind: int,
    words: Sequence[np.ndarray],
    values: np.ndarray,
) -> pa.RecordBatch:
    """Pack entries of one kind, sharded by suffix and tagged with every task that serves their shard."""
    shards = assign_shards(summary.common.by_ending(*words), len(tasks) - 1)
    active_indices = np.flatnonzero(np.diff(tasks)[shards])
    columns = [
        np.full_like(active_indices, kind),
        *(word[active_indices] for word in words),
        floats_to_bits(values[active_indices]),
    ]
    entries = pack_records(shards[active_indices], columns)
    task_ids = [
        np.arange(tasks[shard], tasks[shard + 1])
        for shard in entries["shard"].to_numpy()
    ]
    return entries.set_column(0, "tasks", pa.array(task_ids, pa.list_(pa.int64())))


def _partial_document_scores(
    entries: pa.Table, lookups: pa.Table, summary: ModelSummary, n_groups: int
) -> pa.Table:
    """Compute this shard's partial log-probability and length for each document, packed by document group."""
    shard = _Shard(entries, summary)
    doc_keys, *words = unpack_records(lookups, 4)
    starts = run_starts(doc_keys)
    log_p = np.add.reduceat(shard.log_factors(*words), starts)
    lengths = np.diff(starts, append=len(doc_keys))
    return pa.table(
        pack_records(
            assign_shards(~doc_keys[starts], n_groups),
            [doc_keys[starts], floats_to_bits(log_p), lengths],
        )
    )


class _Shard:
    """Lookup tables for one model shard, each stored as a pair of unique keys and their values."""

    def __init__(self, entries: pa.Table, summary: ModelSummary):
        table = unpack_records(entries, 5)
        ratios, log_weights, rare_counts = (
            table[1:].compress(table[0] == kind, axis=1) for kind in _KINDS
        )
        self._summary = summary
        self._shares = ngram_keys(*ratios[:3]), np.where(
            ratios[1] == START, 0, bits_to_floats(ratios[3])
        )
        self._weights, self._rare_counts = (
            (ngram_keys(v, w), bits_to_floats(bits))
            for _, v, w, bits in (log_weights, rare_counts)
        )
        counts, v, w = aggregate_counts(
            continuation_counts(bits_to_floats(ratios[3]), ratios), *ratios[1:3]
        )
        self._bigrams = ngram_keys(v, w), counts
        self._totals, self._spares = (
            sum_by_key(v[v < 0], values[v < 0])
            for values in (counts, summary.discount(2, counts))
        )

    def log_factors(self, u: np.ndarray, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Return each trigram's contribution to the log-probability of its document."""
        summary = self._summary
        suffixes = ngram_keys(v, w)
        pair_indices = summary.common.pairs.get_indexer(suffixes)
        unigram_probs = summary.unigram_probability(
            _select_common_or_local(
                lookup_values(*self._rare_counts, suffixes), w, summary.words[0]
            )
        )
        counts = _select_common_or_local(
            lookup_values(*self._bigrams, suffixes), pair_indices, summary.pairs[0]
        )
        factors = lookup_values(
            *self._shares, ngram_keys(u, v, w)
        ) + self._after_one_word(v, counts, unigram_probs)

        factors[w < 0] /= unigram_probs[w < 0]
        factors[v < 0] *= summary.unigram_probability(
            lookup_values(*self._rare_counts, ngram_keys(v[v < 0], START))
        )
        _, totals, backoff_mass = summary.pairs
        common_log_weights = np.log(
            np.divide(backoff_mass, totals, out=np.ones_like(totals), where=totals > 0)
        )
        return np.log(factors) + _select_common_or_local(
            lookup_values(*self._weights, suffixes), pair_indices, common_log_weights
        )

    def _after_one_word(
        self, v: np.ndarray, counts: np.ndarray, unigram_probs: np.ndarray
    ) -> np.ndarray:
        """Return the bigram probability P(w | v), given the ``counts`` of (v, w) and P(w) in ``unigram_probs``."""
        total = _select_common_or_local(
            lookup_values(*self._totals, v), v, self._summary.words[1]
        )
        backoff_mass = _select_common_or_local(
            lookup_values(*self._spares, v), v, self._summary.words[2]
        )
        discounted_counts = counts - self._summary.discount(2, counts)
        return np.divide(
            discounted_counts + backoff_mass * unigram_probs,
            total,
            out=unigram_probs.copy(),
            where=total > 0,
        )


def _select_common_or_local(
    local_values: np.ndarray, indices: np.ndarray, common_values: np.ndarray
) -> np.ndarray:
    """Return ``common_values`` at ``indices``, falling back to ``local_values`` where the index is negative."""
    return np.where(indices < 0, local_values, common_values[np.maximum(indices, -1)])


def _sum_document_scores(answers: pa.Table) -> pa.Table:
    doc_keys, log_p, lengths = unpack_records(answers, 3)
    doc_keys, sums = sum_by_key(
        doc_keys, np.stack([bits_to_floats(log_p), lengths], axis=1)
    )
    return pa.table({"key": doc_keys, "log_p": sums[:, 0], "n": sums[:, 1]})
