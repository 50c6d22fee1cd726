"""Commands for ingesting comments."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tonesift.cli import options
from tonesift.cli.options import (
    CORPUS_OPTIONS,
    LETTERS_OPTION,
    OUTPUT_OPTION,
    HARVEST_RULE_OPTIONS,
    STREAM_OPTIONS,
    TEXT_TABLE_OPTIONS,
    TOPIC_OPTIONS,
    CommandRegistry,
    option,
)
from tonesift.jobs import collect
from tonesift.operators.harvest import DEFAULT_PAGES
from tonesift.sources import tables, topics
from tonesift.streaming import collect as watching

commands = CommandRegistry()

SNAPSHOT_OPTION = option("--snapshot", "folder of the CSV snapshot, which is replaced")
PAGES_OPTION = option("--pages", "Parquet table of stored fetches")
THREAD_OPTIONS = [
    *option("--address", "the thread's address; its page n is at <address>/page-<n>"),
    *option("--page-count", "how many pages to read", type=int, default=DEFAULT_PAGES),
]


@commands.taking(CORPUS_OPTIONS, SNAPSHOT_OPTION, TOPIC_OPTIONS, LETTERS_OPTION)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Clean a corpus of reviews, save a CSV snapshot and publish one message per review."""
    collect.ingest_reviews(
        options.read_corpus_files(spark, args),
        args.snapshot,
        options.topic(args),
        args.letters,
    )


@commands.taking(
    option("--threads", "Parquet table of the threads to harvest"),
    PAGES_OPTION,
    TOPIC_OPTIONS,
    HARVEST_RULE_OPTIONS,
)
def harvest(spark: SparkSession, args: Namespace) -> None:
    """Extract, clean and publish comments from the stored pages of the listed forum threads."""
    threads_df = tables.read_table(spark, args.threads, "forum_threads")
    pages_df = tables.read_table(spark, args.pages, "forum_pages")
    collect.publish_forum_comments(
        threads_df, pages_df, options.topic(args), options.build_harvest_rules(args)
    )


@commands.taking(THREAD_OPTIONS, PAGES_OPTION, HARVEST_RULE_OPTIONS)
def harvest_thread(spark: SparkSession, args: Namespace) -> None:
    """Print the cleaned comments from one thread's stored pages, one message per line."""
    pages_df = tables.read_table(spark, args.pages, "forum_pages")
    collect.print_thread(
        pages_df, args.address, args.page_count, options.build_harvest_rules(args)
    )


@commands.taking(
    PAGES_OPTION,
    TOPIC_OPTIONS,
    option("--sent", "durable folder that records what has been published"),
    HARVEST_RULE_OPTIONS,
)
def harvest_new(spark: SparkSession, args: Namespace) -> None:
    """Incrementally publish comments from stored pages, skipping those published by previous runs."""
    pages_df = tables.read_table(spark, args.pages, "forum_pages")
    collect.publish_new_comments(
        pages_df, options.topic(args), args.sent, options.build_harvest_rules(args)
    )


@commands.taking(TEXT_TABLE_OPTIONS, TOPIC_OPTIONS)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a table's text column as comment messages."""
    options.topic(args).publish(
        topics.to_messages(spark.read.parquet(args.input), args.column)
    )


@commands.taking(
    option("--corpus", "root of a folder tree"),
    option("--folders", "those to land", nargs="+"),
    OUTPUT_OPTION,
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact folders of small review files into a single table."""
    collect.compact_files(
        args.corpus, options.create_folders_df(spark, args), args.output
    )


@commands.taking(
    option("--corpus", "root of the folder tree to watch"),
    TOPIC_OPTIONS,
    STREAM_OPTIONS,
    LETTERS_OPTION,
)
def watch_corpus(spark: SparkSession, args: Namespace) -> None:
    """Clean and publish review files as they arrive."""
    watching.watch_corpus(
        spark, args.corpus, options.topic(args), options.run(args), args.letters
    )


@commands.taking(PAGES_OPTION, OUTPUT_OPTION, STREAM_OPTIONS, HARVEST_RULE_OPTIONS)
def watch_pages(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of each forum page's current comments as new fetches arrive."""
    fetches_df = tables.stream_parquet(spark, args.pages, tables.SCHEMAS["forum_pages"])
    watching.track_pages(
        fetches_df, args.output, options.run(args), options.build_harvest_rules(args)
    )
