"""Commands for batch classification and reporting."""

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.functions import desc, desc_nulls_first

from tonesift.cli import options
from tonesift.cli.options import (
    MODEL_OPTIONS,
    OUTPUT_OPTION,
    SINCE_OPTION,
    TEXT_TABLE_OPTIONS,
    TOPIC_OPTIONS,
    CommandRegistry,
    option,
)
from tonesift.jobs import results, score_cache, summaries
from tonesift.operators import inference
from tonesift.plans.catalog import named_queries
from tonesift.sources import tables

commands = CommandRegistry()


@commands.taking(TEXT_TABLE_OPTIONS, MODEL_OPTIONS, OUTPUT_OPTION)
def classify(spark: SparkSession, args: Namespace) -> None:
    """Classify a table's text column and write a copy with the predicted label and probabilities added."""
    input_df = tables.spread(spark.read.parquet(args.input))
    inference.classify(
        input_df, args.column, options.model(spark, args), args.threshold
    ).write.parquet(args.output)


@commands.taking(TOPIC_OPTIONS, MODEL_OPTIONS, OUTPUT_OPTION)
def score_archive(spark: SparkSession, args: Namespace) -> None:
    """Classify all messages in a topic and write the scores to a table partitioned by day."""
    results.write_daily_scores(
        options.read_archive(spark, args),
        options.model(spark, args),
        args.output,
        args.threshold,
    )


@commands.taking(TOPIC_OPTIONS, MODEL_OPTIONS, OUTPUT_OPTION)
def export_csv(spark: SparkSession, args: Namespace) -> None:
    """Export a topic's comments and their labels to CSV, overwriting any previous export."""
    results.export_csv(
        options.read_archive(spark, args),
        options.model(spark, args),
        args.output,
        args.threshold,
    )


@commands.taking(TOPIC_OPTIONS, MODEL_OPTIONS, OUTPUT_OPTION, SINCE_OPTION)
def update_results(spark: SparkSession, args: Namespace) -> None:
    """Populate a results table or, with --since, upsert a new model's scores for recent messages."""
    table = results.results_table(spark, args.output)
    records_df = options.read_archive(spark, args)
    model = options.model(spark, args)
    if args.since is None:
        results.load_results(table, records_df, model, args.threshold)
    else:
        results.rescore_since(table, records_df, model, args.since, args.threshold)


@commands.taking(TOPIC_OPTIONS, MODEL_OPTIONS, OUTPUT_OPTION)
def update_cache(spark: SparkSession, args: Namespace) -> None:
    """Merge a topic's new messages into the score cache, which stores one score per distinct comment."""
    cache = score_cache.cache_table(spark, args.output)
    score_cache.merge_weekly_batches(
        cache,
        options.read_archive(spark, args),
        options.model(spark, args),
        args.threshold,
    )


@commands.taking(TOPIC_OPTIONS, OUTPUT_OPTION)
def count_distinct(spark: SparkSession, args: Namespace) -> None:
    """Write a topic's daily sketches and print distinct comment and thread counts for all stored days."""
    counts_df = summaries.distinct_counts(
        summaries.write_daily_sketches(options.read_archive(spark, args), args.output)
    )
    counts_df.orderBy(desc_nulls_first("period_start"), desc("grain")).show()


@commands.taking(
    option("--name", "one of: %(choices)s", choices=named_queries(), metavar="NAME"),
    option("--data", "folder of the input tables"),
    option(
        "--output",
        "Parquet folder for the result; its first rows are printed if omitted",
        default=None,
    ),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of tables."""
    result_df = named_queries()[args.name](spark, args.data)
    if args.output is None:
        result_df.show(truncate=80)
    else:
        result_df.write.parquet(args.output)
