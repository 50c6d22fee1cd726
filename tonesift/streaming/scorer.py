"""Streaming classification jobs. Each record produces one row, and malformed records do not fail the query."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tonesift.functions.scores import DEFAULT_THRESHOLD, encode_result, threshold_label
from tonesift.learning.bayes import WordModel
from tonesift.models.base import TextModel
from tonesift.models.pooled import PooledModel
from tonesift.operators import messages
from tonesift.operators.inference import classify_with_live_model
from tonesift.operators.messages import MESSAGE_KEY
from tonesift.sources import parts, scratch
from tonesift.sources.topics import Topic, as_headers
from tonesift.streaming import runs
from tonesift.streaming.repeats import deduplicate_producer_retries
from tonesift.streaming.runs import Run

SCORE_COLUMNS = (*MESSAGE_KEY, "prediction", "p1")

# Output schemas of the jobs below, for downstream readers.
SCORE_SCHEMA = "msg_partition int, msg_offset bigint, prediction int, p1 double"
RESULT_SCHEMA = "value string, prediction float, probabilities string"
VERSIONED_SCORE_SCHEMA = (
    "msg_partition int, msg_offset bigint, model_name string, prediction int, p1 double"
)
DEDUPLICATED_SCORE_SCHEMA = "msg_partition int, thread string, msg_time timestamp, msg_value binary, prediction int, p1 double"
ROUTE_SCHEMAS = {
    "class_0": "msg_partition int, msg_offset bigint, comment string, p1 double",
    "class_1": "msg_partition int, msg_offset bigint, comment string, p1 double",
    "quarantine": "msg_partition int, msg_offset bigint, reason string, raw_value binary",
}


def write_results(
    records_df: DataFrame,
    model: TextModel,
    run: Run,
    output_path: str | None = None,
    file_format: str = "json",
    threshold: float = DEFAULT_THRESHOLD,
    rows_shown: int = runs.DEFAULT_CONSOLE_ROWS,
) -> StreamingQuery:
    """Append each record's payload, label and probabilities to ``output_path``.

    If no path is given, print ``rows_shown`` rows per batch to the console instead.
    """
    results_df = messages.format_results(messages.score(records_df, model, threshold))
    if output_path is None:
        return runs.write_to_console(results_df, run, rows_shown)
    return runs.write_to_files(results_df, output_path, run, file_format)


def publish_results(
    records_df: DataFrame,
    model: TextModel,
    run: Run,
    topic: Topic,
    threshold: float = DEFAULT_THRESHOLD,
) -> StreamingQuery:
    """Publish a JSON result for each record to a separate ``topic`` for downstream consumers.

    Each result keeps the source record's key and carries its partition and offset in headers.
    """
    results_df = messages.score(records_df, model, threshold).select(
        "msg_key",
        encode_result(col("prediction"), col("p0"), col("p1"))
        .cast("binary")
        .alias("msg_value"),
        as_headers(MESSAGE_KEY),
    )
    return runs.to_batches(results_df, topic.publish, run)


def write_scores(
    records_df: DataFrame,
    model: TextModel,
    run: Run,
    output_path: str,
    columns: Sequence[str | Column] = SCORE_COLUMNS,
    threshold: float = DEFAULT_THRESHOLD,
) -> StreamingQuery:
    """Select ``columns`` from each record and its typed scores, and append them to a Parquet table."""
    return runs.write_to_files(
        messages.score(records_df, model, threshold).select(*columns), output_path, run
    )


def write_word_model_scores(
    records_df: DataFrame,
    model: WordModel,
    run: Run,
    output_path: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> StreamingQuery:
    """Score each batch by joining it with a word model of any size, and append it as a part in ``output_path``."""

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        counts_df = messages.decode(batch_df.groupBy(*MESSAGE_KEY, "msg_value").count())
        is_text = isnotnull("comment").alias("is_text")
        scored_df = model.predict(
            counts_df.select(*MESSAGE_KEY, "count", is_text, "comment")
        )
        p1 = when(col("is_text"), col("p1"))
        copy_index = explode(sequence(lit(1), "count"))
        results_df = scored_df.select("*", copy_index).select(
            *MESSAGE_KEY, threshold_label(p1, threshold), p1
        )
        parts.write_once(results_df.toDF(*SCORE_COLUMNS), output_path, batch_name)

    return runs.to_batches(records_df, write_batch, run)


def write_versioned_scores(
    records_df: DataFrame,
    models: Sequence[PooledModel],
    run: Run,
    output_path: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> StreamingQuery:
    """Score each record with the model that was live at its event time, and write the model name with the score.

    Model selection uses only the producer timestamp, so late or replayed records score the same as on-time ones.
    """
    scored_df = classify_with_live_model(
        messages.decode(records_df), "comment", "msg_time", models, threshold
    )
    return runs.write_to_files(
        scored_df.select(*MESSAGE_KEY, "model_name", "prediction", "p1"),
        output_path,
        run,
    )


def write_deduplicated_scores(
    records_df: DataFrame,
    model: TextModel,
    run: Run,
    output_path: str,
    threshold: float = DEFAULT_THRESHOLD,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Score and write each message once, dropping producer retries and duplicate reads before inference."""
    scored_df = messages.score(
        deduplicate_producer_retries(records_df, max_lateness), model, threshold
    )
    columns = ["msg_partition", "thread", "msg_time", "msg_value", "prediction", "p1"]
    return runs.write_to_files(scored_df.select(*columns), output_path, run)


def route_results(
    records_df: DataFrame,
    model: TextModel,
    run: Run,
    output_paths: Mapping[str, str],
    threshold: float = DEFAULT_THRESHOLD,
) -> StreamingQuery:
    """Route each record to one of three ``output_paths``, keyed by the route names in ``ROUTE_SCHEMAS``.

    A quarantined record keeps its raw bytes. Its ``reason`` is the payload's ``kind``, or
    ``model_error`` if it has a comment that the model failed to score.
    """
    if set(output_paths) != set(ROUTE_SCHEMAS):
        raise ValueError(
            f"outputs are needed for exactly these routes: {', '.join(ROUTE_SCHEMAS)}"
        )
    failed = isnull("prediction")
    routed_df = messages.score(records_df, model, threshold).select(
        when(failed, "quarantine")
        .otherwise(concat_ws("_", lit("class"), "prediction"))
        .alias("route"),
        *MESSAGE_KEY,
        "comment",
        "p1",
        when(isnull("comment"), col("kind"))
        .when(failed, "model_error")
        .alias("reason"),
        when(failed, col("msg_value")).alias("raw_value"),
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        with scratch.cached(batch_df):
            for route, output_path in output_paths.items():
                route_columns = (
                    ("reason", "raw_value")
                    if route == "quarantine"
                    else ("comment", "p1")
                )
                output_df = batch_df.filter(col("route") == route).select(
                    *MESSAGE_KEY, *route_columns
                )
                parts.write_once(output_df, output_path, batch_name)

    return runs.to_batches(routed_df, write_batch, run)
