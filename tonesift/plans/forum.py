"""Queries that extract comments and posts from crawled pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tonesift.functions.payloads import decode_sent_comment
from tonesift.functions.text import clean_text
from tonesift.jobs import collect
from tonesift.operators import harvest, inference, markup, posts, traffic
from tonesift.operators.harvest import HarvestRules
from tonesift.operators.markup import Selector
from tonesift.plans.inputs import Inputs
from tonesift.sources import scratch
from tonesift.sources.topics import FolderTopic, header

# Example rules for a site with different markup: extract short advertisements from general web pages.
ADVERT_RULES = HarvestRules(
    Selector("div", "class", "ad"), marker_word="the", max_chars=53
)


def page_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL of every page in the crawl list."""
    return harvest.page_manifest(Inputs(spark, data_dir).table("forum_threads"))


def extract_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the comment elements from each fetch, with their ancestors and text segments."""
    fetches = harvest.deduplicate_fetches(Inputs(spark, data_dir).table("forum_pages"))
    return markup.elements(fetches.select("page_id", "html"), HarvestRules().selector)


def filter_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment element's text and filter result: kept, or the rule that rejected it."""
    fetches = harvest.deduplicate_fetches(Inputs(spark, data_dir).table("forum_pages"))
    return harvest.evaluate_comment_elements(fetches).select(
        "page_id", "pos", "element_text", "verdict"
    )


def harvest_forum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned comments of the listed threads and return the messages as rows."""
    inputs = Inputs(spark, data_dir)
    topic = FolderTopic(scratch.work_folder(spark, "topic"))
    collect.publish_forum_comments(
        inputs.table("forum_threads"), inputs.table("forum_pages"), topic
    )
    return topic.read(spark).select(
        *collect.forum_header_columns(), decode_sent_comment(col("msg_value"))
    )


def harvest_thread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the longest listed thread's messages using only its URL and page count, and return the lines."""
    inputs = Inputs(spark, data_dir)
    threads = (
        inputs.table("forum_threads")
        .filter(col("num_pages") > 0)
        .orderBy(desc("num_pages"), "thread_id")
    )
    base_url, num_pages = threads.select("base_url", "num_pages").first() or ("", 0)
    return collect.print_thread(inputs.table("forum_pages"), base_url, num_pages)


def harvest_other_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run comment extraction on general web pages with a different selector, marker word and length limit."""
    valid_comments = harvest.extract_valid_comments(
        Inputs(spark, data_dir).spread("pages"), ADVERT_RULES
    )
    return valid_comments.select("page_id", "pos", "url", "element_text", "comment")


def harvest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report extraction drop-off per thread: unfetched pages and elements rejected by each rule."""
    inputs = Inputs(spark, data_dir)
    return harvest.funnel(inputs.table("forum_threads"), inputs.table("forum_pages"))


def crawl_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that the crawler still needs to fetch or refetch."""
    inputs = Inputs(spark, data_dir)
    return harvest.find_pending_urls(
        inputs.table("forum_threads"), inputs.table("forum_pages")
    )


def harvest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the author, timestamp and unquoted text of every post, including replies that quote others."""
    return posts.latest_posts(Inputs(spark, data_dir).spread("forum_pages"))


def comment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comments added or removed between fetches of a page, for incremental publishing."""
    return harvest.comment_changes(Inputs(spark, data_dir).spread("forum_pages"))


def publish_new_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each comment only when it first appears in a fetch, and return the messages."""
    topic = FolderTopic(scratch.work_folder(spark, "topic"))
    pages = Inputs(spark, data_dir).spread("forum_pages")
    collect.publish_new_comments(pages, topic, scratch.work_folder(spark, "sent"))
    return topic.read(spark).select(
        header("page_id", "bigint"), decode_sent_comment(col("msg_value"))
    )


def quote_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each post's quote chain back to its root post."""
    return posts.quote_chains(harvest_posts(spark, data_dir))


def reply_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sentiment of replies and the posts they quote, a link that comment extraction filters out."""
    inputs = Inputs(spark, data_dir)
    cleaned_text = clean_text(col("own_text"))
    return posts.reply_sentiment(
        inference.classify(harvest_posts(spark, data_dir), cleaned_text, inputs.model)
    )


def thread_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 threads with the most negative extracted comments per board."""
    inputs = Inputs(spark, data_dir)
    threads = inputs.table("forum_threads")
    comments = harvest.thread_comments(threads, inputs.table("forum_pages"))
    return traffic.top_negative_threads(
        inference.classify(comments, "comment", inputs.model), threads
    )
