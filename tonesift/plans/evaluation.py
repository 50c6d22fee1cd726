"""Queries that evaluate the stored models against the labelled reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonesift.functions.scores import threshold_label
from tonesift.operators import evaluation, inference
from tonesift.operators.corpus import TEST_SPLIT
from tonesift.plans.inputs import CURRENT_MODEL, SUCCESSOR_MODEL, Inputs


def evaluate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 at the production threshold."""
    return evaluation.classification_metrics(Inputs(spark, data_dir).scored_reviews())


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare true and false positives at every threshold from 0 to 100 percent."""
    inputs = Inputs(spark, data_dir)
    return evaluation.threshold_sweep(inputs.scored_reviews(), list(inputs.models))


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold with the best training F1 and evaluate it on the test split."""
    inputs = Inputs(spark, data_dir)
    return evaluation.tune_threshold(inputs.scored_reviews(), list(inputs.models))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold-independent metrics: ROC AUC and average precision."""
    return evaluation.ranking_metrics(Inputs(spark, data_dir).scored_reviews())


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed rates per bin to check probability calibration."""
    return evaluation.calibration_bins(Inputs(spark, data_dir).scored_reviews())


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most confident misclassifications per model and label, for error analysis."""
    errors = evaluation.worst_errors(Inputs(spark, data_dir).scored_reviews())
    return errors.select("model_name", "label", "place", "file_path", "p1", "comment")


def cleaning_label_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often cleaning changes a prediction, since published text is cleaned but typed input is not."""
    inputs = Inputs(spark, data_dir)
    scored = inference.with_p1_per_text_column(
        inputs.reviews(), inputs.model, raw_p1="comment", cleaned_p1="cleaned"
    )
    return evaluation.label_flips(scored)


def accuracy_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bootstrap intervals for both models' test accuracy and their difference, for release decisions."""
    inputs = Inputs(spark, data_dir)
    models = {name: inputs.models[name] for name in (CURRENT_MODEL, SUCCESSOR_MODEL)}
    test_reviews = inputs.reviews().filter(col("split") == TEST_SPLIT)
    scored = inference.with_p1_per_model(test_reviews, "cleaned", **models)
    predictions = scored.withColumns(
        {name: threshold_label(col(name)) for name in models}
    )
    return evaluation.accuracy_interval(predictions, CURRENT_MODEL, SUCCESSOR_MODEL)
