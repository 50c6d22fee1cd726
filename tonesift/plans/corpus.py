"""Queries that read, clean and publish comments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length, lit

from tonesift.functions import text
from tonesift.functions.payloads import decode_sent_comment
from tonesift.jobs import collect
from tonesift.operators import corpus, harvest
from tonesift.operators.messages import MESSAGE_KEY
from tonesift.plans.inputs import Inputs
from tonesift.sources import exports, scratch, tables
from tonesift.sources.topics import FolderTopic, to_messages

# Non-ASCII lowercase letters used in French, German and Spanish.
LANGUAGE_LETTERS = {"fr": "àâæçéèêëîïôœùûüÿ", "de": "äöüß", "es": "áéíñóúü"}


def scan_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review as one stripped comment, with its path, split and label."""
    return corpus.reviews(Inputs(spark, data_dir).table("review_files")).drop("cleaned")


def corpus_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what ingestion would load and skip in each directory, to validate a dataset before publishing."""
    return corpus.inventory(Inputs(spark, data_dir).table("review_files"))


def clean_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove characters outside the Vietnamese comment alphabet from each review and count the deletions."""
    return (
        Inputs(spark, data_dir)
        .reviews()
        .select("file_path", "cleaned", _n_deleted("comment"))
    )


def clean_with_alphabet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each document using the alphabet for its language."""
    cleaned = text.clean_by_language(col("text"), col("lang"), LANGUAGE_LETTERS)
    documents_df = (
        Inputs(spark, data_dir).spread("documents").withColumn("cleaned", cleaned)
    )
    return documents_df.select("doc_id", "lang", "cleaned", _n_deleted("text"))


def cleaning_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the characters that cleaning deletes from the corpus, to assess alphabet coverage."""
    return corpus.deleted_char_stats(Inputs(spark, data_dir).reviews())


def ingest_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the corpus and return the resulting contents of the CSV snapshot and the topic."""
    work_dir = scratch.work_folder(spark, "ingest")
    snapshot_path = f"{work_dir}/snapshot"
    topic = FolderTopic(f"{work_dir}/topic")
    if not collect.ingest_reviews(
        Inputs(spark, data_dir).spread("review_files"), snapshot_path, topic
    ):
        return tables.create_small_df(spark, f"sink string, {collect.SNAPSHOT_SCHEMA}")
    snapshot_df = exports.read_csv(spark, snapshot_path, collect.SNAPSHOT_SCHEMA)
    published_df = topic.read(spark).select(
        lit("topic").alias("sink"), decode_sent_comment(col("msg_value"))
    )
    return snapshot_df.select(lit("csv").alias("sink"), "comment").unionByName(
        published_df
    )


def publish_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish conversation turns as comments and return the messages on the topic."""
    topic = FolderTopic(scratch.work_folder(spark, "topic"))
    topic.publish(to_messages(Inputs(spark, data_dir).table("conversations"), "text"))
    return topic.read(spark).select(
        text.decode_utf8(col("msg_key")).alias("msg_key"),
        text.decode_utf8(col("msg_value")).alias("value"),
        decode_sent_comment(col("msg_value")),
    )


def union_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned corpus, forum and topic comments to one table, tagged by source, and return it."""
    inputs = Inputs(spark, data_dir)
    messages_df = inputs.decoded_messages().filter(isnotnull("comment"))
    sources = {
        "corpus": inputs.reviews().select("file_path", col("cleaned").alias("comment")),
        "forum": harvest.thread_comments(
            inputs.table("forum_threads"), inputs.table("forum_pages")
        ),
        "topic": messages_df.select(
            *MESSAGE_KEY, text.clean_text(col("comment")).alias("comment")
        ),
    }
    return collect.write_by_source(sources, scratch.work_folder(spark, "comments"))


def _n_deleted(original_col: str) -> Column:
    return (length(original_col) - length("cleaned")).alias("n_deleted")
