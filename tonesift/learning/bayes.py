"""A multinomial naive Bayes classifier whose model is a table of word weights.

Training is one aggregation and prediction is one join, so the vocabulary can be of any size.
Input rows need a ``comment`` column and, for training, a ``label`` column.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    avg,
    broadcast,
    col,
    count_if,
    explode,
    explode_outer,
    get,
    lit,
    octet_length,
    pmod,
    rint,
    when,
    xxhash64,
    zeroifnull,
)

from tonesift.functions import text
from tonesift.functions.scores import sigmoid
from tonesift.functions.text import VIETNAMESE_LETTERS
from tonesift.models.base import ModelError
from tonesift.models.words import WordSumModel, WordTokenizer
from tonesift.sources.filesystem import exists
from tonesift.sources.scratch import materialize
from tonesift.sources.tables import create_small_df

log = logging.getLogger(__name__)

# Weight tables up to this size are broadcast. Larger ones use a shuffle join, where adaptive
# query execution splits the skewed partitions caused by very common words.
MAX_BROADCAST_BYTES = 128 * 2**20
_BYTES_PER_ROW = 48

# Weights are quantized to multiples of this step, so sums are exact regardless of aggregation order.
_WEIGHT_STEP = 2.0**-30

# Sentinel word whose counts hold the number of examples per label. Real words are never empty.
_ALL_EXAMPLES_KEY = ""


@dataclass(frozen=True)
class WordModel:
    """Log odds per ``word``, the prior log odds, and the ``letters`` used for text cleaning.

    ``prior`` is None if the training data did not contain both labels; such a model predicts null.
    """

    weights: DataFrame
    prior: float | None
    letters: str
    n_bytes: int

    _SETTINGS = "prior double, letters string, n_bytes bigint"

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``comment`` with ``p1``. The remaining columns must form a unique key."""
        return self.predict_from_words(to_words(df, self.letters))

    def predict_from_words(self, df: DataFrame) -> DataFrame:
        """Like ``predict``, for rows already tokenized by ``to_words``."""
        evidence_df = _with_evidence(df, self.weights, ["word"], self.n_bytes)
        return evidence_df.withColumn(
            "p1", sigmoid(col("evidence") + lit(self.prior))
        ).drop("evidence")

    def for_serving(self, name: str) -> WordSumModel:
        """Convert to an in-memory model for batch and streaming scoring. It must be small enough to broadcast."""
        if self.prior is None:
            raise ModelError(f"model {name} was not trained on both labels")
        if self.n_bytes > MAX_BROADCAST_BYTES:
            raise ModelError(
                f"model {name} takes {self.n_bytes} bytes, too many to broadcast; use score-by-words"
            )
        table = self.weights.toArrow()
        tokenizer = WordTokenizer(table["word"].combine_chunks(), self.letters)
        return WordSumModel(name, tokenizer, table["weight"].to_numpy(), self.prior)

    def save(self, folder: str) -> None:
        """Write the model and its preprocessing settings to a new folder."""
        self.weights.write.parquet(f"{folder}/weights")
        settings = [(self.prior, self.letters, self.n_bytes)]
        create_small_df(
            self.weights.sparkSession, self._SETTINGS, settings
        ).write.parquet(f"{folder}/settings")

    @staticmethod
    def is_saved_in(spark: SparkSession, folder: str) -> bool:
        return all(
            exists(spark, f"{folder}/{part}") for part in ("weights", "settings")
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "WordModel":
        settings = (
            spark.read.schema(cls._SETTINGS).parquet(f"{folder}/settings").first()
        )
        return cls(
            spark.read.schema("word string, weight double").parquet(
                f"{folder}/weights"
            ),
            *settings,
        )


def to_words(df: DataFrame, letters: str = VIETNAMESE_LETTERS) -> DataFrame:
    """Clean and tokenize ``comment``, replacing it with a ``words`` column."""
    return df.withColumn(
        "words", text.words(text.clean_text(col("comment"), letters))
    ).drop("comment")


def train(examples: DataFrame, letters: str = VIETNAMESE_LETTERS) -> WordModel:
    """Fit a model with add-one smoothing."""
    return model_from_counts(word_counts(to_words(examples, letters)), letters)


def word_counts(examples: DataFrame, *keys: str) -> DataFrame:
    """Count the occurrences of each word in ``words`` per label, as ``n_0`` and ``n_1``."""
    occurrences = examples.select(
        *keys, "label", explode(array_append("words", _ALL_EXAMPLES_KEY)).alias("word")
    )
    return occurrences.groupBy(*keys, "word").agg(
        *(count_if(col("label") == label).alias(f"n_{label}") for label in (0, 1))
    )


def merge_word_counts(counts: DataFrame, *keys: str) -> DataFrame:
    """Sum the counts per word across a union of ``word_counts`` results."""
    return counts.groupBy(*keys, "word").agg(
        F.sum("n_0").alias("n_0"), F.sum("n_1").alias("n_1")
    )


def model_from_counts(counts: DataFrame, letters: str) -> WordModel:
    """Build a model from the ``word_counts`` of text that was cleaned with ``letters``."""
    counts = materialize(counts, "word-counts")
    totals = counts.agg(*_totals()).first()
    log_odds = _log_odds(lit(_smoothed_total_ratio(totals))).alias("weight")
    weights = counts.filter(col("word") != _ALL_EXAMPLES_KEY).select("word", log_odds)
    return WordModel(weights, _prior_log_odds(totals), letters, totals.n_bytes)


def cross_validate(
    examples: DataFrame,
    n_folds: int = 5,
    seed: int = 0,
    letters: str = VIETNAMESE_LETTERS,
) -> DataFrame:
    """Run k-fold cross-validation, replacing ``comment`` with ``fold`` and the out-of-fold prediction ``p1``.

    Comments that are identical after cleaning share a fold. Words are counted once per fold, and each
    fold's model is built by summing the other folds' counts. Logs the accuracy of each fold.
    """
    fold = pmod(xxhash64(lit(seed), "words"), lit(n_folds)).cast("int")
    examples = materialize(
        to_words(examples, letters).withColumn("fold", fold), "folds"
    )
    other_folds = explode(array_remove(lit(list(range(n_folds))), col("fold")))
    counts = materialize(
        merge_word_counts(
            word_counts(examples, "fold").withColumn("fold", other_folds), "fold"
        ),
        "word-counts",
    )
    totals = {row.fold: row for row in counts.groupBy("fold").agg(*_totals()).collect()}

    def lookup_fold_stat(stat_fn: Callable[[Row], float | None]) -> Column:
        values = [
            stat_fn(totals[fold_id]) if fold_id in totals else None
            for fold_id in range(n_folds)
        ]
        return get(lit(values).cast("array<double>"), "fold")

    log_odds = _log_odds(lookup_fold_stat(_smoothed_total_ratio)).alias("weight")
    weights = counts.filter(col("word") != _ALL_EXAMPLES_KEY).select(
        "fold", "word", log_odds
    )
    n_bytes = sum(row.n_bytes for row in totals.values())
    evidence_df = _with_evidence(examples, weights, ["fold", "word"], n_bytes)
    held_out = evidence_df.withColumn(
        "p1", sigmoid(col("evidence") + lookup_fold_stat(_prior_log_odds))
    ).drop("evidence")
    held_out = materialize(held_out, "held-out")
    for row in sorted(held_out.groupBy("fold").agg(accuracy()).collect()):
        log.info("Fold %d has accuracy %s", row.fold, row.accuracy)
    return held_out


def accuracy() -> Column:
    """Return an aggregate expression for the fraction of scored rows whose predicted class matches ``label``."""
    return avg(((col("p1") > 0.5).cast("int") == col("label")).cast("double")).alias(
        "accuracy"
    )


def _totals() -> list[Column]:
    is_word = col("word") != _ALL_EXAMPLES_KEY
    sums = {
        "n_words": when(is_word, 1),
        "n_bytes": octet_length("word") + _BYTES_PER_ROW,
    }
    for label in (0, 1):
        sums[f"occurrences_{label}"] = when(is_word, col(f"n_{label}"))
        sums[f"examples_{label}"] = when(~is_word, col(f"n_{label}"))
    return [zeroifnull(F.sum(value)).alias(name) for name, value in sums.items()]


def _prior_log_odds(totals: Row) -> float | None:
    return (
        math.log(totals.examples_1 / totals.examples_0)
        if totals.examples_0 and totals.examples_1
        else None
    )


def _smoothed_total_ratio(totals: Row) -> float:
    smoothing = max(totals.n_words, 1)
    return (totals.occurrences_1 + smoothing) / (totals.occurrences_0 + smoothing)


def _log_odds(total_ratio: Column) -> Column:
    unrounded = F.log((col("n_1") + 1) / (col("n_0") + 1) / total_ratio)
    return rint(unrounded / _WEIGHT_STEP) * _WEIGHT_STEP


def _with_evidence(
    df: DataFrame, weights: DataFrame, keys: list[str], n_bytes: int
) -> DataFrame:
    """Replace ``words`` with ``evidence``, the sum of their weights. Out-of-vocabulary words are ignored."""
    id_cols = df.drop("words").columns
    return (
        df.select(*id_cols, explode_outer("words").alias("word"))
        .join(
            broadcast(weights) if n_bytes <= MAX_BROADCAST_BYTES else weights,
            keys,
            "left",
        )
        .groupBy(*id_cols)
        .agg(zeroifnull(F.sum("weight")).alias("evidence"))
    )
