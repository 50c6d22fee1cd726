"""Distillation of a local classifier from the logged responses of an external model server."""

import logging
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    isnotnull,
    lit,
    max_by,
    posexplode,
    struct,
)

from tonesift.functions.scores import DEFAULT_THRESHOLD, threshold_label
from tonesift.operators.inference import with_labels
from tonesift.operators.messages import MESSAGE_KEY
from tonesift.sources.scratch import materialize, workspace

log = logging.getLogger(__name__)

WORD_BUCKETS = 2**17


def distill(
    messages: DataFrame,
    responses: DataFrame,
    cutoff: datetime,
    output: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Train on the server's responses to messages before ``cutoff``, save the model and score all messages.

    ``messages`` has one row per message, with ``msg_time`` and ``comment``. Each output row has ``held_out``,
    ``server_p1`` from the latest response, and the saved model's ``p1`` and ``prediction``. Logs the mean squared
    error on the held-out responses. If there are no training examples, no model is saved and the scores are null.
    """
    latest_p1 = max_by("p1", struct("answered_at", "request_id")).alias("server_p1")
    joined_df = messages.join(
        with_labels(responses).groupBy(*MESSAGE_KEY).agg(latest_p1),
        list(MESSAGE_KEY),
        "left",
    )
    columns = [*MESSAGE_KEY, "held_out", "server_p1"]
    with workspace(messages.sparkSession, "distillation") as store:
        df = store(
            joined_df.withColumn("held_out", col("msg_time") >= lit(cutoff)).select(
                *columns, "comment"
            )
        )
        examples, p1 = store(df.filter(~col("held_out") & isnotnull("server_p1"))), lit(
            None
        ).cast("double")
        if not examples.isEmpty():
            train(examples).save(output)
            df, p1 = (
                PipelineModel.load(output).transform(df),
                vector_to_array(col("probability"))[1],
            )
        scored_df = materialize(df.select(*columns, p1.alias("p1")), "distilled")
    mse = (
        scored_df.filter("held_out")
        .agg(avg((col("p1") - col("server_p1")) ** 2))
        .first()[0]
    )
    log.info("The mean squared error against the held-out answers is %s", mse)
    return scored_df.withColumn("prediction", threshold_label(col("p1"), threshold))


def train(examples: DataFrame, penalty: float = 0.3) -> PipelineModel:
    """Fit a text featurization and logistic regression pipeline that predicts ``server_p1`` from ``comment``.

    Uses soft labels: each example appears once per class, weighted by the server's probability for that class.
    """
    class_probs = array(1 - col("server_p1"), "server_p1")
    weighted_df = examples.select(
        "comment", posexplode(class_probs).alias("label", "weight")
    )
    stages = [
        RegexTokenizer(
            inputCol="comment",
            outputCol="words",
            gaps=False,
            pattern=r"[\p{L}\p{M}]+|\p{N}+|[^\s_]",
        ),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_BUCKETS),
        Normalizer(inputCol="counts", outputCol="features"),
        LogisticRegression(
            weightCol="weight",
            regParam=penalty / examples.count(),
            standardization=False,
            tol=1e-4,
        ),
    ]
    return Pipeline(stages=stages).fit(weighted_df)
