"""Decode topic records into comments and score them. Both steps are stateless, so they also work on streams."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, isnotnull, to_json

from tonesift.functions import payloads, scores, text, times
from tonesift.functions.scores import DEFAULT_THRESHOLD
from tonesift.models.base import TextModel
from tonesift.models.pooled import PooledModel
from tonesift.operators.inference import classify, with_vector

# Uniquely identifies a record within its topic. Rows with the same key are duplicates.
MESSAGE_KEY = ("msg_partition", "msg_offset")


def decode(records_df: DataFrame) -> DataFrame:
    """Decode the payload into ``value``, ``kind`` and ``comment``.

    Also derives ``thread`` from ``msg_key`` and ``msg_day`` from ``msg_time`` when those columns exist.
    """
    decoded_cols = {"value": text.decode_utf8(col("msg_value"))}
    if "msg_key" in records_df.columns:
        decoded_cols["thread"] = text.decode_utf8(col("msg_key"))
    if "msg_time" in records_df.columns:
        decoded_cols["msg_day"] = times.utc_date(col("msg_time"))
    parsed_df = records_df.withColumns(decoded_cols).withColumn(
        "_payload", payloads.read_payload(col("value"))
    )
    # A single-row generator blocks filter pushdown, which would parse the payload a second time.
    return parsed_df.select("*", inline(array("_payload"))).drop("_payload")


def comments(records_df: DataFrame) -> DataFrame:
    """Return the decoded records that have a comment."""
    return decode(records_df).filter(isnotnull("comment"))


def score(
    records_df: DataFrame, model: TextModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Decode and classify each record. Records without a comment are kept with null scores."""
    return classify(decode(records_df), "comment", model, threshold)


def deduplicate_messages(records_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate a single topic's archived messages, returning the message key and ``columns``.

    Duplicates are identical, so hash aggregation removes them, starting map-side. If the text is not needed
    downstream, call this after scoring to shuffle a few numeric columns instead of every payload.
    """
    selected_df = records_df.select(*MESSAGE_KEY, *columns)
    # Exclude scores from the comparison: duplicates scored in different batches may differ by floating-point error.
    score_cols = [
        name
        for name, dtype in selected_df.dtypes
        if dtype in ("double", "array<double>")
    ]
    return selected_df.dropDuplicates(
        [name for name in selected_df.columns if name not in score_cols]
    )


def vectors(records_df: DataFrame, model: PooledModel) -> DataFrame:
    """Return the partition, offset and pooled embedding ``vector`` of each archived message with a comment."""
    embedded_df = with_vector(comments(records_df), "comment", model).filter(
        isnotnull("vector")
    )
    return deduplicate_messages(embedded_df, "vector")


def format_results(scored_df: DataFrame) -> DataFrame:
    """Select the scorer's output: the full payload, the label as a float and the probabilities as JSON."""
    return scored_df.select(
        "value",
        col("prediction").cast("float"),
        to_json(scores.probabilities(col("p0"), col("p1"))).alias("probabilities"),
    )
