"""Streaming ingestion of comments from review files and page fetches."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline
from pyspark.sql.streaming import StreamingQuery

from tonesift.functions.text import VIETNAMESE_LETTERS
from tonesift.operators import corpus, harvest
from tonesift.operators.groups import latest_per_key
from tonesift.operators.harvest import FETCH_ORDER, HarvestRules
from tonesift.sources import folders, outbox, scratch
from tonesift.sources.keyed_table import KeyedTable
from tonesift.sources.topics import Topic, to_messages
from tonesift.streaming import runs
from tonesift.streaming.runs import Run

_PAGE_SCHEMA = "url string, fetched_at timestamp, page_id bigint, comments array<struct<pos:int,comment:string>>"


def publish_reviews(
    files_df: DataFrame, topic: Topic, config: Run, letters: str = VIETNAMESE_LETTERS
) -> StreamingQuery:
    """Publish each incoming review's cleaned comment, with its ``file_path`` as a header."""
    return runs.to_batches(_review_messages(files_df, letters), topic.publish, config)


def watch_corpus(
    spark: SparkSession,
    root: str,
    topic: Topic,
    config: Run,
    letters: str = VIETNAMESE_LETTERS,
) -> StreamingQuery:
    """Like ``publish_reviews``, but poll ``root`` recursively for new files, including empty and hidden ones.

    Each batch lists the tree and reads the unpublished reviews, so move files in only once they are fully written.
    """

    def publish_files(files_df: DataFrame, delivery_id: str) -> None:
        topic.publish(
            _review_messages(folders.with_content(root, files_df), letters), delivery_id
        )

    def process_batches() -> Iterator[int]:
        while True:
            with scratch.workspace(spark, "listing") as materialize:
                files_df = folders.list_tree(
                    spark, root, corpus.REVIEW_SUFFIX, materialize
                )
                reviews_df = files_df.filter(corpus.is_review(col("file_path"))).select(
                    "file_path"
                )
                n_sent = outbox.send_new(
                    reviews_df,
                    ["file_path"],
                    f"{config.checkpoint}/sent",
                    publish_files,
                )
            yield n_sent

    return config.repeat(spark, process_batches())


def track_pages(
    fetches_df: DataFrame, path: str, config: Run, rules: HarvestRules = HarvestRules()
) -> StreamingQuery:
    """Upsert the comments from each URL's latest successful fetch into the table at ``path``.

    A URL's comments are stored in one row, so a newer fetch replaces all of them, even if it has none.
    Versions are ordered by fetch time rather than write time, so arrival order does not matter.
    """
    table = _page_table(fetches_df.sparkSession, path)

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        latest_df = latest_per_key(batch_df, ["url"], FETCH_ORDER)
        table.upsert(harvest.with_page_comments(latest_df, rules), batch_name)

    successful_df = fetches_df.filter(harvest.is_successful_fetch()).select(
        "url", *FETCH_ORDER, "html"
    )
    return runs.to_batches(successful_df, upsert_batch, config)


def current_comments(spark: SparkSession, path: str) -> DataFrame:
    """Return ``url``, ``pos``, ``page_id`` and ``comment`` for each comment stored by ``track_pages``."""
    pages_df = _page_table(spark, path).read()
    return pages_df.select("url", "page_id", inline("comments")).select(
        "url", "pos", "page_id", "comment"
    )


def _review_messages(files_df: DataFrame, letters: str) -> DataFrame:
    return to_messages(
        corpus.reviews(files_df, letters), "cleaned", headers=["file_path"]
    )


def _page_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, _PAGE_SCHEMA, ["url"], newest_by=FETCH_ORDER)
