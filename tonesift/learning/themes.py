"""Topic modelling of recurring themes in a set of comments.

A short comment covers a single topic, so the model is a mixture of unigrams: every comment draws its
words from one theme. It is fitted by expectation maximisation (EM), with one pass over the comments per iteration.
Feature hashing bounds the model size without dropping any words.
"""

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
)

from tonesift.learning.batch_sums import accumulate_batches
from tonesift.operators.groups import top_per_group
from tonesift.operators.inference import share
from tonesift.operators.traffic import with_board
from tonesift.sources.scratch import materialize, workspace

log = logging.getLogger(__name__)

WORD_BUCKETS = 2**18

# Additive smoothing count per word and theme, and the standard deviation of the random initial log probabilities.
_SMOOTHING = 0.1
_INIT_NOISE = 0.05


def find_themes(
    comments: DataFrame,
    n_themes: int = 10,
    n_typical_words: int = 10,
    tolerance: float = 1e-4,
    max_iterations: int = 500,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Fit themes on the ``comment`` column; return the rows with their ``theme_no``, and the themes.

    Comments are deduplicated before fitting, so a repeated stock phrase does not become a theme.
    No words are filtered out, and only a comment without any words has a null theme.

    Fitting stops when an iteration improves the log-likelihood per word by less than ``tolerance``. The themes
    include that ``log_likelihood``, a ``converged`` flag, and ``typical_words`` computed from exact counts.
    """
    comments = materialize(comments, "comments")
    words = regexp_extract_all(lower("comment"), lit(r"[\p{L}\p{M}]+"), 0)
    with workspace(comments.sparkSession, "themes") as store:
        tokenized = store(
            comments.select("comment").distinct().select(words.alias("words"))
        )
        encoded = store(
            tokenized.select(_hash_to_buckets(col("words")).alias("buckets"))
        )
        buckets = np.sort(
            encoded.select(explode("buckets")).distinct().toArrow()[0].to_numpy()
        )
        initial_log_probs = np.random.default_rng(seed).normal(
            0, _INIT_NOISE, (n_themes, len(buckets) + 1)
        )
        log_probs, log_likelihood, converged = _fit_em(
            encoded, buckets, initial_log_probs, tolerance, max_iterations
        )
        model = share(comments, (buckets, log_probs))

        @arrow_udf("int")
        def predict_theme(texts: pa.Array) -> pa.Array:
            buckets, log_probs = model.value
            themes = _theme_scores(
                texts, np.searchsorted(buckets, texts.flatten()), log_probs
            ).argmax(axis=0)
            return pa.array(
                themes,
                pa.int32(),
                mask=texts.value_lengths().fill_null(0).to_numpy() == 0,
            )

        assigned = tokenized.withColumn(
            "theme_no", predict_theme(_hash_to_buckets(col("words")))
        )
        counts = store(
            assigned.withColumn("word", explode("words"))
            .groupBy("theme_no", "word")
            .count()
        )
        fit_metrics = {
            "log_likelihood": lit(log_likelihood),
            "converged": lit(converged),
        }
        themes = materialize(
            _typical_words(counts, n_typical_words).withColumns(fit_metrics), "themes"
        )
    return (
        comments.withColumn("theme_no", predict_theme(_hash_to_buckets(words))).drop(
            "comment"
        ),
        themes,
    )


def shares_by_board(
    assigned: DataFrame, themes: DataFrame, threads: DataFrame
) -> DataFrame:
    """Return the comment count, share of the board's comments, and theme columns for each board and theme."""
    n_comments = col("n_comments")
    return (
        with_board(assigned.groupBy("thread", "theme_no").count(), threads)
        .groupBy("board", "theme_no")
        .agg(F.sum("count").alias("n_comments"))
        .withColumn(
            "board_share",
            n_comments / F.sum(n_comments).over(Window.partitionBy("board")),
        )
        .join(themes, "theme_no", "left")
        .select(
            "board",
            "theme_no",
            "n_comments",
            "board_share",
            *themes.drop("theme_no").columns
        )
    )


def _hash_to_buckets(words: Column) -> Column:
    return transform(words, lambda word: pmod(F.hash(word), lit(WORD_BUCKETS)))


def _fit_em(
    encoded: DataFrame,
    buckets: np.ndarray,
    log_probs: np.ndarray,
    tolerance: float,
    max_iterations: int,
) -> tuple[np.ndarray, float, bool]:
    """Run EM; return log probabilities for ``buckets``, the log-likelihood per word, and whether it converged."""
    log_likelihood, gain = -math.inf, math.inf
    for iteration in range(1, max_iterations + 1):
        sums = _expected_counts(encoded, buckets, log_probs)
        by_word = sums[:, :-2] + _SMOOTHING
        by_text = sums[:, -2] + _SMOOTHING
        log_probs = np.log(
            np.column_stack(
                [by_word / by_word.sum(axis=1, keepdims=True), by_text / by_text.sum()]
            )
        )
        # The random initialization is not a valid distribution, and gains near it are small but increasing.
        if iteration > 1:
            current = float(sums[:, -1].sum() / (sums[:, :-2].sum() or 1))
            log_likelihood, gain, previous_gain = (
                current,
                abs(current - log_likelihood),
                gain,
            )
            if gain < tolerance and gain <= previous_gain < math.inf:
                log.info(
                    "Themes settled after %d passes, at a log-likelihood of %.4f per word",
                    iteration,
                    log_likelihood,
                )
                return log_probs, log_likelihood, True
    log.warning(
        "Themes had not settled after %d passes; the last one gained %g per word",
        max_iterations,
        gain,
    )
    return log_probs, log_likelihood, False


def _theme_scores(
    texts: pa.ListArray, columns: np.ndarray, log_probs: np.ndarray
) -> np.ndarray:
    """Score each text under each theme. ``columns`` maps words into ``log_probs``, whose last column holds priors."""
    text_indices = texts.value_parent_indices().to_numpy()
    return np.array(
        [
            np.bincount(text_indices, theme.take(columns), len(texts)) + theme[-1]
            for theme in log_probs
        ]
    )


def _expected_counts(
    encoded: DataFrame, buckets: np.ndarray, log_probs: np.ndarray
) -> np.ndarray:
    """Run the E-step: return each theme's expected bucket counts, text count and log-likelihood, in that order.

    Each worker holds one copy of the model and one of the sums, which it updates one theme at a time.
    """
    model = share(encoded, (buckets, log_probs))

    def add_counts(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        buckets, log_probs = model.value
        texts = batch["buckets"]
        columns = np.searchsorted(buckets, texts.flatten())
        lengths = texts.value_lengths().to_numpy()
        scores = _theme_scores(texts, columns, log_probs)
        log_likelihoods = np.logaddexp.reduce(scores)
        posteriors = np.exp(scores - log_likelihoods)
        for by_word, theme_posteriors in zip(sums[:, :-2], posteriors):
            by_word += np.bincount(
                columns, theme_posteriors.repeat(lengths), len(buckets)
            )
        sums[:, -2] += posteriors.sum(axis=1)
        sums[:, -1] += posteriors @ log_likelihoods

    try:
        return accumulate_batches(
            encoded, add_counts, (len(log_probs), len(buckets) + 2)
        )
    finally:
        model.destroy()


def _typical_words(counts: DataFrame, n_words: int) -> DataFrame:
    """Return the words that contribute most to each theme's KL divergence from the overall word distribution."""
    totals = counts.groupBy("theme_no").agg(F.sum("count").alias("in_theme"))
    totals = totals.withColumn(
        "in_all", F.sum("in_theme").over(Window.partitionBy(lit(0)))
    )
    p_theme = col("count") / col("in_theme")
    p_corpus = F.sum("count").over(Window.partitionBy("word")) / col("in_all")
    # The broadcast side has one row per theme.
    scored = counts.join(broadcast(totals), "theme_no").withColumn(
        "divergence", p_theme * F.log(p_theme / p_corpus)
    )
    top_words = top_per_group(
        scored, ["theme_no"], [desc("divergence"), "word"], n_words
    )
    ranked_words = sort_array(collect_list(struct("place", "word")))["word"]
    return top_words.groupBy("theme_no").agg(ranked_words.alias("typical_words"))
