"""Commands that train and save a model. A saved classifier can be passed to any command as ``--model``."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonesift.cli import options
from tonesift.cli.options import (
    CORPUS_OPTIONS,
    LETTERS_OPTION,
    MODEL_NAME_OPTION,
    OUTPUT_OPTION,
    RELEASE_OPTION,
    THRESHOLD_OPTION,
    TOPIC_OPTIONS,
    CommandRegistry,
    option,
)
from tonesift.learning import (
    bayes,
    clusters,
    compounds,
    distillation,
    fine_tuning,
    refit,
    self_training,
)
from tonesift.models import release
from tonesift.operators import corpus, inference, messages
from tonesift.operators.corpus import TEST_SPLIT, TRAIN_SPLIT
from tonesift.operators.messages import MESSAGE_KEY
from tonesift.sources import tables

commands = CommandRegistry()


@commands.taking(CORPUS_OPTIONS, OUTPUT_OPTION, LETTERS_OPTION)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a naive Bayes classifier on the training reviews and save it."""
    bayes.train(_load_examples(spark, args, TRAIN_SPLIT), args.letters).save(
        args.output
    )


@commands.taking(CORPUS_OPTIONS, TOPIC_OPTIONS, OUTPUT_OPTION, LETTERS_OPTION)
def self_train(spark: SparkSession, args: Namespace) -> None:
    """Train on the reviews, adapt the classifier to a topic's comments, save it and print its accuracy."""
    labelled_df = _load_examples(spark, args, TRAIN_SPLIT)
    test_df = _load_examples(spark, args, TEST_SPLIT)
    unlabelled_df = messages.comments(options.read_archive(spark, args))
    self_training.self_train_and_save(
        labelled_df, unlabelled_df, test_df, args.output, args.letters
    ).show()


@commands.taking(
    CORPUS_OPTIONS, RELEASE_OPTION, MODEL_NAME_OPTION, OUTPUT_OPTION, LETTERS_OPTION
)
def refit_output(spark: SparkSession, args: Namespace) -> None:
    """Refit a stored model's output layer and save the result as a release."""
    model = release.load_model(spark, args.model, args.model_name)
    refitted_model, _ = refit.refit_output_layer(
        _load_reviews(spark, args), model, model.name
    )
    release.save_model(spark, refitted_model, args.output)


@commands.taking(
    CORPUS_OPTIONS, RELEASE_OPTION, MODEL_NAME_OPTION, OUTPUT_OPTION, LETTERS_OPTION
)
def calibrate(spark: SparkSession, args: Namespace) -> None:
    """Calibrate a stored model's probabilities, save it as a release and print the calibration report."""
    model = release.load_model(spark, args.model, args.model_name)
    report_df = refit.calibrate(
        inference.classify_with_models(_load_reviews(spark, args), "cleaned", [model]),
        [model.name],
    )
    slope, intercept = report_df.select("slope", "intercept").first()
    release.save_model(
        spark, refit.with_calibration(model, slope, intercept), args.output
    )
    report_df.show()


@commands.taking(
    CORPUS_OPTIONS,
    option("--model", "folder with config.json, model.pth and tokenizer files"),
    OUTPUT_OPTION,
    LETTERS_OPTION,
    option(
        "--epochs",
        "passes over the reviews",
        type=int,
        default=fine_tuning.TrainingConfig.n_epochs,
    ),
    option(
        "--learning-rate",
        "Adam's step size",
        type=float,
        default=fine_tuning.TrainingConfig.learning_rate,
    ),
)
def fine_tune(spark: SparkSession, args: Namespace) -> None:
    """Fine-tune a PyTorch transformer on the training reviews."""
    reviews_df = _load_reviews(spark, args).filter(col("split") == TRAIN_SPLIT)
    examples_df = reviews_df.select("label", col("cleaned").alias("comment"))
    fine_tuning.fine_tune(
        examples_df,
        args.model,
        args.output,
        fine_tuning.TrainingConfig(args.epochs, args.learning_rate),
    )


@commands.taking(
    TOPIC_OPTIONS,
    RELEASE_OPTION,
    MODEL_NAME_OPTION,
    OUTPUT_OPTION,
    option("--clusters", "how many to form", type=int, default=8),
)
def cluster(spark: SparkSession, args: Namespace) -> None:
    """Cluster a topic's comments by their embeddings and write the members and means subfolders."""
    model = release.load_model(spark, args.model, args.model_name)
    assignments_df, centroids_df = clusters.cluster(
        messages.vectors(options.read_archive(spark, args), model), args.clusters
    )
    assignments_df.write.parquet(f"{args.output}/members")
    centroids_df.write.parquet(f"{args.output}/means")


@commands.taking(
    TOPIC_OPTIONS,
    option("--answers", "Parquet table of the server's answers"),
    option(
        "--cutoff",
        "ISO 8601 time from which messages are held out",
        type=options.instant,
    ),
    THRESHOLD_OPTION,
    OUTPUT_OPTION,
)
def distill(spark: SparkSession, args: Namespace) -> None:
    """Distill an external server's model, score a topic's comments and write the model and scores subfolders."""
    comments_df = messages.comments(
        messages.deduplicate_messages(
            options.read_archive(spark, args), "msg_value", "msg_time"
        )
    )
    teacher_logits_df = tables.read_table(spark, args.answers, "raw_logits")
    scores_df = distillation.distill(
        comments_df,
        teacher_logits_df,
        args.cutoff,
        f"{args.output}/model",
        args.threshold,
    )
    scores_df.write.parquet(f"{args.output}/scores")


@commands.taking(CORPUS_OPTIONS, OUTPUT_OPTION)
def learn_compounds(spark: SparkSession, args: Namespace) -> None:
    """Extract underscore-joined compound words from the reviews and save them."""
    compounds.learn_compounds(
        corpus.reviews(options.read_corpus_files(spark, args)), args.output
    )


@commands.taking(
    TOPIC_OPTIONS, option("--compounds", "what learn-compounds saved"), OUTPUT_OPTION
)
def segment(spark: SparkSession, args: Namespace) -> None:
    """Write a topic's comments with their compound words joined, ready for classify --column segmented."""
    comments_df = messages.comments(
        messages.deduplicate_messages(options.read_archive(spark, args), "msg_value")
    )
    known_compounds = compounds.load_compounds(spark, args.compounds)
    compounds.segment(
        comments_df.select(*MESSAGE_KEY, "comment"), list(MESSAGE_KEY), known_compounds
    ).write.parquet(args.output)


def _load_reviews(spark: SparkSession, args: Namespace) -> DataFrame:
    return corpus.reviews(options.read_corpus_files(spark, args), args.letters)


def _load_examples(spark: SparkSession, args: Namespace, split: str) -> DataFrame:
    return corpus.examples(_load_reviews(spark, args), split, args.letters)
