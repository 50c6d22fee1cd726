"""Jobs that collect and publish comments: corpus ingestion, forum scraping and file compaction."""

import json
import logging
import sys
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length

from tonesift.functions.text import VIETNAMESE_LETTERS, decode_file_text
from tonesift.operators import corpus, harvest
from tonesift.operators.harvest import HarvestRules
from tonesift.sources import exports, folders, outbox, scratch, tables
from tonesift.sources.topics import Topic, header, to_messages

log = logging.getLogger(__name__)

SNAPSHOT_SCHEMA = "comment string"

# Names and types of the headers that identify where a scraped comment was posted.
FORUM_HEADERS = {"thread_id": "bigint", "page_no": "int", "pos": "int"}

# Escape sequences for the Unicode line terminators that JSON leaves unescaped.
_ESCAPED_LINE_ENDS = {code: f"\\u{code:04x}" for code in (0x85, 0x2028, 0x2029)}


def ingest_reviews(
    files_df: DataFrame,
    snapshot_path: str,
    topic: Topic,
    letters: str = VIETNAMESE_LETTERS,
) -> int:
    """Clean each review, overwrite the CSV at ``snapshot_path`` and publish one message per review.

    Returns the number of reviews. If there are none, nothing is written and any existing snapshot is preserved.
    """
    cleaned_df = corpus.reviews(files_df, letters).select(
        col("cleaned").alias("comment")
    )
    with scratch.cached(cleaned_df) as comments_df:
        n_comments = comments_df.count()
        if n_comments == 0:
            log.warning(
                "The corpus holds no reviews; %s is left as it is", snapshot_path
            )
            return 0
        log.info("The corpus holds %d reviews", n_comments)
        exports.write_csv(comments_df, snapshot_path)
        topic.publish(to_messages(comments_df))
    return n_comments


def publish_forum_comments(
    threads_df: DataFrame,
    pages_df: DataFrame,
    topic: Topic,
    rules: HarvestRules = HarvestRules(),
) -> None:
    """Publish one message with ``FORUM_HEADERS`` for each comment in the listed threads that passes ``rules``."""
    topic.publish(
        to_messages(
            harvest.thread_comments(threads_df, pages_df, rules),
            headers=list(FORUM_HEADERS),
        )
    )


def print_thread(
    pages_df: DataFrame,
    base_url: str,
    num_pages: int = harvest.DEFAULT_PAGES,
    rules: HarvestRules = HarvestRules(),
) -> DataFrame:
    """Print one thread's comments as JSON Lines in reading order, and return the rows.

    Rows are fetched one partition at a time, so the whole thread need not fit in driver memory.
    """
    lines_df = harvest.harvest_thread(pages_df, base_url, num_pages, rules)
    ascii_only = (sys.stdout.encoding or "utf-8").lower() != "utf-8"
    for row in lines_df.orderBy("line_no").select("comment").toLocalIterator():
        print(
            json.dumps(row.asDict(), ensure_ascii=ascii_only).translate(
                _ESCAPED_LINE_ENDS
            )
        )
    return lines_df


def publish_new_comments(
    pages_df: DataFrame,
    topic: Topic,
    outbox_path: str,
    rules: HarvestRules = HarvestRules(),
) -> int:
    """Publish the comments not yet recorded in ``outbox_path`` and return their count.

    Each comment is published as many times as its highest occurrence count in any single fetch of the page.
    A comment that disappears and reappears is therefore not republished, and fetches may be stored in any
    order. The ``page_id`` is sent as a header.
    """

    def publish_batch(comments_df: DataFrame, delivery_id: str) -> None:
        topic.publish(to_messages(comments_df, headers=["page_id"]), delivery_id)

    return outbox.send_new(
        harvest.first_seen_comments(pages_df, rules),
        ["url", "comment", "occurrence"],
        outbox_path,
        publish_batch,
    )


def forum_header_columns() -> list[Column]:
    """Return the ``FORUM_HEADERS`` of a scraped record as typed columns."""
    return [header(name, data_type) for name, data_type in FORUM_HEADERS.items()]


def compact_files(root: str, folders_df: DataFrame, output_path: str) -> DataFrame:
    """Compact the review files in the listed folders into a new Parquet table and return it.

    The table keeps each file's raw bytes alongside the ``comment``, so it can be used as ``review_files``.
    """
    files_df = folders.read_files(root, folders_df, corpus.REVIEW_SUFFIX).hint(
        "rebalance"
    )
    content = col("file_bytes")
    compacted_df = files_df.withColumns(
        {
            "n_bytes": length(content).cast("bigint"),
            "comment": decode_file_text(content),
        }
    )
    compacted_df.write.parquet(output_path)
    return compacted_df.sparkSession.read.schema(compacted_df.schema).parquet(
        output_path
    )


def write_by_source(sources: Mapping[str, DataFrame], output_path: str) -> DataFrame:
    """Write the comments from all ``sources`` to one table partitioned by source, and return it."""
    return tables.replace_partitions(
        corpus.union_by_source(sources), output_path, "source"
    )
