"""Self-training: adapt a classifier to unlabelled comments by retraining it on high-confidence pseudo-labels."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tonesift.functions import text
from tonesift.functions.text import VIETNAMESE_LETTERS
from tonesift.learning import bayes
from tonesift.learning.bayes import WordModel
from tonesift.sources.scratch import materialize, materialize_with_metrics
from tonesift.sources.tables import create_small_df

REPORT_SCHEMA = "generation int, n_adopted_class0 bigint, n_adopted_class1 bigint, test_accuracy double, saved boolean"


@dataclass(frozen=True)
class Generation:
    """A model and the number of pseudo-labelled comments of each class it was trained on."""

    model: WordModel
    n_adopted_class0: int = 0
    n_adopted_class1: int = 0


def self_train(
    labelled_df: DataFrame,
    unlabelled_df: DataFrame,
    n_generations: int = 2,
    min_confidence: float = 0.95,
    adopted_weight: float = 0.1,
    letters: str = VIETNAMESE_LETTERS,
) -> Iterator[Generation]:
    """Yield a baseline model trained on ``labelled_df`` only, then each retrained generation.

    Each generation rescores the deduplicated unlabelled comments and pseudo-labels those that reach
    ``min_confidence``. Regardless of their count, their total weight is ``adopted_weight`` times that
    of the labelled examples, so they extend the vocabulary without outweighing the human labels.
    Stops early if no prediction reaches the threshold.
    """
    labelled_df, (n_labelled,) = materialize_with_metrics(
        bayes.to_words(labelled_df.select("label", "comment"), letters),
        "labelled",
        count("*"),
    )
    labelled_counts = materialize(bayes.word_counts(labelled_df), "word-counts")
    model = bayes.model_from_counts(labelled_counts, letters)
    yield Generation(model)

    # Assign IDs before materializing, so they are stable across reads of the pool.
    distinct_df = unlabelled_df.select(
        text.clean_text(col("comment"), letters).alias("cleaned")
    ).distinct()
    pool = materialize(
        distinct_df.withColumn("comment_id", monotonically_increasing_id()),
        "unlabelled",
    )
    words = text.words(col("cleaned")).alias("words")
    p1 = col("p1")
    label = col("label")
    for _ in range(n_generations):
        confident_df = model.predict_from_words(
            pool.select("comment_id", words)
        ).filter(greatest(p1, 1 - p1) >= min_confidence)
        pseudo_labels = confident_df.select(
            "comment_id", (p1 > 0.5).cast("int").alias("label")
        )
        pseudo_labels, class_counts = materialize_with_metrics(
            pseudo_labels, "guesses", count_if(label == 0), count_if(label == 1)
        )
        if not any(class_counts):
            return
        weight = adopted_weight * n_labelled / sum(class_counts)
        pseudo_label_counts = bayes.word_counts(
            pool.join(pseudo_labels, "comment_id").select(label, words)
        )
        weighted_counts = pseudo_label_counts.withColumns(
            {column: col(column) * weight for column in ("n_0", "n_1")}
        )
        model = bayes.model_from_counts(
            bayes.merge_word_counts(labelled_counts.unionByName(weighted_counts)),
            letters,
        )
        yield Generation(model, *class_counts)


def self_train_and_save(
    labelled_df: DataFrame,
    unlabelled_df: DataFrame,
    test_df: DataFrame,
    output: str,
    letters: str = VIETNAMESE_LETTERS,
) -> DataFrame:
    """Save the best generation to the new folder ``output`` and return one row of metrics per generation.

    The best generation is selected in a separate run that holds out a fifth of ``labelled_df`` for validation;
    ties go to the earliest. ``test_accuracy`` is measured on the labelled comments in ``test_df``, which are
    not used for training or model selection.
    """

    def compute_accuracies(
        generations: Iterable[Generation], examples: DataFrame
    ) -> list[float | None]:
        words = materialize(bayes.to_words(examples, letters), "held-out")
        return [
            gen.model.predict_from_words(words).agg(bayes.accuracy()).first()[0]
            for gen in generations
        ]

    generations, validation_scores = list(
        self_train(labelled_df, unlabelled_df, letters=letters)
    ), [None]
    if len(generations) > 1:
        is_validation = pmod(xxhash64("comment"), lit(5)) == 0
        validation_run = self_train(
            labelled_df.filter(~is_validation),
            unlabelled_df,
            len(generations) - 1,
            letters=letters,
        )
        validation_scores = compute_accuracies(
            validation_run, labelled_df.filter(is_validation)
        )
    best_index = max(
        range(len(validation_scores)), key=lambda i: validation_scores[i] or 0
    )
    generations[best_index].model.save(output)
    rows = [
        (i, gen.n_adopted_class0, gen.n_adopted_class1, accuracy, i == best_index)
        for i, (gen, accuracy) in enumerate(
            zip(generations, compute_accuracies(generations, test_df))
        )
    ]
    return create_small_df(labelled_df.sparkSession, REPORT_SCHEMA, rows)
