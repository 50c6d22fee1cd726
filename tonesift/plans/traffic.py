"""Reports on the topic archive, covering classifier predictions and topic health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonesift.jobs import summaries
from tonesift.operators import audits, inference, messages, traffic, wording
from tonesift.operators.corpus import TEST_SPLIT
from tonesift.plans.inputs import SUCCESSOR_MODEL, Inputs
from tonesift.sources import scratch


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily disagreement between the production model and its successor."""
    inputs = Inputs(spark, data_dir)
    scored = inference.with_p1_per_model(
        inputs.comments(),
        "comment",
        old_p1=inputs.model,
        new_p1=inputs.models[SUCCESSOR_MODEL],
    )
    return traffic.model_disagreement(
        messages.deduplicate_messages(scored, "msg_day", "old_p1", "new_p1")
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 least confident predictions per day, for manual review."""
    return traffic.borderline_messages(Inputs(spark, data_dir).scored_records())


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample of 20 predictions per day and class, with sampling weights."""
    return traffic.stratified_sample(Inputs(spark, data_dir).scored_records())


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily score drift, using the labelled corpus as the baseline."""
    inputs = Inputs(spark, data_dir)
    baseline = inference.classify(inputs.reviews(), "cleaned", inputs.model)
    return traffic.score_drift(inputs.scored_messages("msg_day"), baseline)


def estimate_true_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily positive-class prevalence, corrected for the classifier's error rates on the test reviews."""
    inputs = Inputs(spark, data_dir)
    test_scores = inference.classify(
        inputs.reviews().filter(col("split") == TEST_SPLIT), "cleaned", inputs.model
    )
    return traffic.estimate_prevalence(inputs.scored_messages("msg_day"), test_scores)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily score percentiles to show how a threshold would split the traffic."""
    return traffic.score_quantiles(Inputs(spark, data_dir).scored_messages("msg_day"))


def board_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and positive share by forum board and day, with subtotals and a grand total."""
    inputs = Inputs(spark, data_dir)
    return traffic.board_rollup(
        inputs.classified_messages("thread", "msg_day"), inputs.table("forum_threads")
    )


def class_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most distinctive words for each predicted class."""
    return wording.class_words(Inputs(spark, data_dir).classified_texts())


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bigrams that account for at least 0.05% of all bigrams in a predicted class."""
    return wording.frequent_phrases(Inputs(spark, data_dir).scored_messages("comment"))


def approx_distinct_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct comment and thread counts per day, per week and overall from stored daily sketches."""
    records = Inputs(spark, data_dir).records()
    output_dir = scratch.work_folder(spark, "sketches")
    return summaries.distinct_counts(
        summaries.write_daily_sketches(records, output_dir)
    )


def payload_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily traffic by topic and payload kind to identify producers whose messages cannot be scored."""
    return audits.payload_stats(Inputs(spark, data_dir).spread("topic_messages"))


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and duplicate records per topic and partition, as a check before a replay."""
    return audits.offset_gaps(Inputs(spark, data_dir).table("topic_messages"))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late out-of-order messages arrive, to help choose a watermark delay for streaming reports."""
    return audits.lateness_profile(Inputs(spark, data_dir).records(spread=False))


def reconcile_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with an external model server's log to find missing, failed and mismatched responses."""
    inputs = Inputs(spark, data_dir)
    return audits.reconcile(inputs.classified_messages(), inputs.table("raw_logits"))
