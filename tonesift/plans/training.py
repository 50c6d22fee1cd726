"""Queries that train new models and refine the stored ones."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, nullif

from tonesift.functions.scores import threshold_label
from tonesift.learning import (
    bayes,
    clusters,
    compounds,
    distillation,
    refit,
    self_training,
    themes,
)
from tonesift.learning.bayes import WordModel
from tonesift.models import release
from tonesift.operators import inference, messages
from tonesift.operators.corpus import TEST_SPLIT, TRAIN_SPLIT
from tonesift.operators.messages import MESSAGE_KEY
from tonesift.plans.inputs import Inputs
from tonesift.plans.streams import create_run
from tonesift.sources import parts, scratch
from tonesift.streaming import scorer

HELD_OUT_FROM = datetime(2024, 3, 25, tzinfo=UTC)


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier on the training reviews, save it, and score the test reviews with the reloaded model."""
    inputs = Inputs(spark, data_dir)
    model_dir = scratch.work_folder(spark, "word-model")
    bayes.train(inputs.examples(TRAIN_SPLIT)).save(model_dir)
    scored = WordModel.load(spark, model_dir).predict(inputs.examples(TEST_SPLIT))
    return scored.withColumn("prediction", threshold_label(col("p1")))


def serve_trained_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the topic as a stream with a model trained on the reviews, without pretrained weights.

    All scores are null unless the training reviews include both labels.
    """
    inputs, (run, output_dir) = Inputs(spark, data_dir), create_run(spark)
    scorer.write_word_model_scores(
        inputs.record_stream(spread=False),
        bayes.train(inputs.examples(TRAIN_SPLIT)),
        run,
        output_dir,
    )
    return parts.read_parts(spark, output_dir, scorer.SCORE_SCHEMA)


def distill_outside_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distill a model from an external server's logged responses and score every comment on the topic with it."""
    inputs = Inputs(spark, data_dir)
    model_dir = scratch.work_folder(spark, "distilled-model")
    comments = inputs.decoded_messages("msg_time").filter(isnotnull("comment"))
    return distillation.distill(
        comments, inputs.table("raw_logits"), HELD_OUT_FROM, model_dir
    )


def segment_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the topic's comments using compound words learned from the reviews, and classify both versions."""
    inputs = Inputs(spark, data_dir)
    compounds_dir = scratch.work_folder(spark, "compounds")
    compounds.learn_compounds(inputs.reviews(), compounds_dir)
    comments = (
        inputs.decoded_messages()
        .filter(isnotnull("comment"))
        .select(*MESSAGE_KEY, "comment")
    )
    segmented = compounds.segment(
        comments, list(MESSAGE_KEY), compounds.load_compounds(spark, compounds_dir)
    )
    # Null out text that segmentation did not change to avoid scoring it twice.
    with_changes = segmented.withColumn("changed", nullif("segmented", "comment"))
    scored = inference.with_p1_per_text_column(
        with_changes, inputs.model, new_p1="changed", old_p1="comment"
    )
    p1 = coalesce("new_p1", "old_p1")
    old_prediction = threshold_label(col("old_p1")).alias("old_prediction")
    prediction = threshold_label(p1).alias("prediction")
    return scored.select(
        *MESSAGE_KEY,
        "segmented",
        "n_joined",
        p1.alias("p1"),
        prediction,
        old_prediction,
    )


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's out-of-fold score to estimate how well the classifier generalises."""
    return bayes.cross_validate(Inputs(spark, data_dir).examples())


def self_train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-train a review classifier on the topic's comments, save it, and return one row of metrics per generation.

    Generation 0 uses only the training reviews. Accuracy is measured on the test reviews.
    """
    inputs = Inputs(spark, data_dir)
    model_dir = scratch.work_folder(spark, "word-model")
    train_examples = inputs.examples(TRAIN_SPLIT)
    test_examples = inputs.examples(TEST_SPLIT)
    return self_training.self_train_and_save(
        train_examples, inputs.comments(), test_examples, model_dir
    )


def refit_output_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the production model's output layer, save the model as a release, and compare the scores."""
    inputs = Inputs(spark, data_dir)
    model, comparison = refit.refit_output_layer(
        inputs.reviews(), inputs.model, f"{inputs.model.name}-refit"
    )
    release.save_model(spark, model, scratch.work_folder(spark, "release"))
    return comparison


def fit_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each model's probability calibration parameters (scale and shift)."""
    inputs = Inputs(spark, data_dir)
    output_dir = scratch.work_folder(spark, "calibration")
    refit.calibrate(inputs.scored_reviews(), list(inputs.models)).write.parquet(
        output_dir
    )
    return spark.read.schema(refit.CALIBRATION_SCHEMA).parquet(output_dir)


def cluster_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the topic's comments into eight clusters using the model's embeddings, and save the centroids."""
    inputs = Inputs(spark, data_dir)
    assignments, centroids = clusters.cluster(
        messages.vectors(inputs.records(), inputs.model)
    )
    centroids.write.parquet(scratch.work_folder(spark, "cluster-means"))
    return assignments


def discover_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find themes in negative comments and return their representative words and share per board."""
    inputs = Inputs(spark, data_dir)
    negative_comments = (
        inputs.classified_texts("msg_key")
        .filter(col("prediction") == 0)
        .select("thread", "comment")
    )
    return themes.shares_by_board(
        *themes.find_themes(negative_comments), inputs.table("forum_threads")
    )
