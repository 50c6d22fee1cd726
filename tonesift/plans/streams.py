"""Queries that run the streaming jobs over the stored tables until all available data is processed."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from tonesift.functions.payloads import decode_sent_comment
from tonesift.functions.scores import parse_probability, parse_result
from tonesift.functions.text import decode_utf8
from tonesift.jobs import collect
from tonesift.operators.messages import MESSAGE_KEY
from tonesift.plans.inputs import Inputs
from tonesift.sources import exports, parts, scratch, tables
from tonesift.sources.topics import RESULT_TOPIC, FolderTopic, Topic, header
from tonesift.streaming import answers, monitors, scorer, throttle
from tonesift.streaming.monitors import Monitor
from tonesift.streaming.runs import Run

BACKLOG_BATCHES = 5


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the topic as a stream and return each record's payload, prediction and probabilities."""
    inputs, (run, output_dir) = Inputs(spark, data_dir), create_run(spark)
    scorer.write_results(
        inputs.record_stream(), inputs.model, run, output_dir, "parquet"
    )
    return spark.read.schema(scorer.RESULT_SCHEMA).parquet(output_dir)


def score_stream_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the classifier's results to a JSON Lines sink and read them back."""
    inputs, (run, output_dir) = Inputs(spark, data_dir), create_run(spark)
    scorer.write_results(inputs.record_stream(), inputs.model, run, output_dir, "json")
    results = exports.read_json_lines(spark, output_dir, scorer.RESULT_SCHEMA)
    probabilities = (
        parse_probability(col("probabilities"), label).alias(f"p{label}")
        for label in (0, 1)
    )
    return results.select("value", "prediction", *probabilities)


def score_stream_throttled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the archive as a backlog, rate-limited to take about five micro-batches."""
    inputs, (run, output_dir) = Inputs(spark, data_dir), create_run(spark)
    archive = FolderTopic(tables.table_path(data_dir, "topic_messages"))
    throttle.score_throttled(
        spark,
        archive,
        inputs.model,
        run,
        output_dir,
        backlog_batch_limit(archive.read(spark)),
    )
    return parts.read_parts(spark, output_dir, throttle.OUTPUT_SCHEMA)


def ingest_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: publish the cleaned corpus to a topic, then consume and classify it."""
    inputs = Inputs(spark, data_dir)
    work_dir = scratch.work_folder(spark, "ingest")
    topic = FolderTopic(f"{work_dir}/topic")
    collect.ingest_reviews(inputs.spread("review_files"), f"{work_dir}/snapshot", topic)
    return _score_topic(inputs, topic)


def harvest_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the extracted forum comments to a topic, then consume and classify them."""
    inputs = Inputs(spark, data_dir)
    topic = FolderTopic(scratch.work_folder(spark, "topic"))
    collect.publish_forum_comments(
        inputs.table("forum_threads"), inputs.table("forum_pages"), topic
    )
    return _score_topic(inputs, topic, *collect.forum_header_columns())


def stream_publish_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each record's result to the result topic and return the results as a consumer would parse them."""
    inputs, (run, output_dir) = Inputs(spark, data_dir), create_run(spark)
    topic = FolderTopic(output_dir, RESULT_TOPIC)
    scorer.publish_results(inputs.record_stream(), inputs.model, run, topic)
    parsed = topic.read(spark).withColumn(
        "result", parse_result(col("msg_value").cast("string"))
    )
    return parsed.select(
        header("msg_partition", "int"),
        header("msg_offset", "bigint"),
        decode_utf8(col("msg_key")).alias("thread"),
        "result.prediction",
        parse_probability(col("result.probabilities"), 1).alias("p1"),
    )


def stream_route_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route records to one sink per class and a quarantine sink, and return the union of all three."""
    inputs, (run, output_dir) = Inputs(spark, data_dir), create_run(spark)
    route_dirs = {route: f"{output_dir}/{route}" for route in scorer.ROUTE_SCHEMAS}
    scorer.route_results(inputs.record_stream(), inputs.model, run, route_dirs)
    route_dfs = (
        parts.read_parts(spark, route_dirs[route], schema).select(
            lit(route).alias("route"), "*"
        )
        for route, schema in scorer.ROUTE_SCHEMAS.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), route_dfs
    )


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sent comment once, dropping duplicates caused by retries and repeated reads."""
    inputs, (run, output_dir) = Inputs(spark, data_dir), create_run(spark)
    scorer.write_deduplicated_scores(
        inputs.record_stream(spread=False), inputs.model, run, output_dir
    )
    return spark.read.schema(scorer.DEDUPLICATED_SCORE_SCHEMA).parquet(output_dir)


def stream_model_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message with the model version that was live when it was sent."""
    inputs, (run, output_dir) = Inputs(spark, data_dir), create_run(spark)
    scorer.write_versioned_scores(
        inputs.record_stream(), list(inputs.models.values()), run, output_dir
    )
    return spark.read.schema(scorer.VERSIONED_SCORE_SCHEMA).parquet(output_dir)


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming hourly counts of positive, negative and failed comments."""
    return _run_monitor(Inputs(spark, data_dir), monitors.hourly_counts())


def stream_share_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in negative comments per thread, over one-hour windows sliding every 15 minutes."""
    return _run_monitor(Inputs(spark, data_dir), monitors.share_alerts())


def stream_thread_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each thread's bursts of activity, with their size and sentiment."""
    return _run_monitor(Inputs(spark, data_dir), monitors.thread_bursts())


def stream_join_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each message to the external server's responses that arrived within the time limit."""
    inputs, (run, output_dir) = Inputs(spark, data_dir), create_run(spark)
    answers.log_answers(
        inputs.record_stream(spread=False), inputs.stream("raw_logits"), run, output_dir
    )
    return answers.read_message_answer_pairs(spark, output_dir)


def backlog_batch_limit(records: DataFrame) -> int:
    """Return the offset limit that drains the largest partition in ``BACKLOG_BATCHES``, or the default if higher."""
    partition_counts = (
        records.select(*MESSAGE_KEY).distinct().groupBy("msg_partition").count()
    )
    max_count = partition_counts.agg(zeroifnull(F.max("count"))).first()[0]
    return max(
        throttle.DEFAULT_MAX_OFFSETS_PER_PARTITION,
        math.ceil(max_count / BACKLOG_BATCHES),
    )


def create_run(spark: SparkSession) -> tuple[Run, str]:
    """Return a run config with a new checkpoint location, and a sibling output path."""
    work_dir = scratch.work_folder(spark, "stream")
    return Run(f"{work_dir}/checkpoint"), f"{work_dir}/output"


def _score_topic(inputs: Inputs, topic: Topic, *metadata_columns: Column) -> DataFrame:
    run, output_dir = create_run(inputs.spark)
    records = topic.subscribe(inputs.spark)
    passthrough_columns = [*metadata_columns, decode_sent_comment(col("msg_value"))]
    scorer.write_scores(
        records,
        inputs.model,
        run,
        output_dir,
        [*passthrough_columns, "prediction", "p1"],
    )
    schema = (
        records.select(*passthrough_columns)
        .schema.add("prediction", "integer")
        .add("p1", "double")
    )
    return inputs.spark.read.schema(schema).parquet(output_dir)


def _run_monitor(inputs: Inputs, monitor: Monitor) -> DataFrame:
    run, table_path = create_run(inputs.spark)
    monitor.start(inputs.record_stream(), inputs.model, run, table_path)
    return monitor.report(inputs.spark, table_path)
