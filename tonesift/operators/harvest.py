"""Extract cleaned comments from stored forum pages using a crawl list. This module does not fetch pages."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_remove,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    max_by,
    min_by,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from tonesift.functions import text
from tonesift.operators import markup
from tonesift.operators.groups import (
    with_range_bucket,
    latest_per_key,
    salt,
    with_preceding_aggregates,
)
from tonesift.operators.markup import Selector
from tonesift.sources.scratch import materialize
from tonesift.sources.tables import create_small_df

# Sort key for fetches; the greatest value identifies the latest fetch.
FETCH_ORDER = ("fetched_at", "page_id")
VERDICTS = ("quoted", "marker", "too_long", "kept")
DEFAULT_PAGES = 16

_PAGES_PER_CHUNK = 10_000


@dataclass(frozen=True)
class HarvestRules:
    """Site-specific rules for selecting and filtering comment elements."""

    selector: Selector = Selector("div", "itemprop", "text")
    quote_tag: str = "blockquote"
    marker_word: str = "said"
    max_chars: int = 250
    letters: str = text.VIETNAMESE_LETTERS

    def verdict(self, ancestors: Column, element_text: Column) -> Column:
        """Return the first rule that rejects an element, or ``kept``. Rules apply to the uncleaned text."""
        return (
            when(array_contains(ancestors, self.quote_tag), "quoted")
            .when(text.contains_word(element_text, self.marker_word), "marker")
            .when(length(element_text) > self.max_chars, "too_long")
            .otherwise("kept")
        )


def page_manifest(threads: DataFrame) -> DataFrame:
    """Return ``thread_id``, ``page_no`` and ``url`` for pages 1 to ``num_pages`` of each listed thread.

    Threads are first split into chunks of pages, so very long threads are expanded in parallel.
    """
    first_page = col("first_page")
    num_pages = col("num_pages")
    last_page = first_page + least(num_pages - first_page, lit(_PAGES_PER_CHUNK - 1))
    return (
        threads.filter(num_pages > 0)
        .withColumn(
            "first_page", explode(sequence(lit(1), num_pages, lit(_PAGES_PER_CHUNK)))
        )
        .repartition(
            threads.sparkSession.sparkContext.defaultParallelism,
            "thread_id",
            "first_page",
        )
        .withColumn("page_no", explode(sequence(first_page, last_page)))
        .select(
            "thread_id",
            "page_no",
            concat_ws("/page-", "base_url", "page_no").alias("url"),
        )
    )


def is_successful_fetch() -> Column:
    """Return whether a fetch succeeded and has a body. The result is never null."""
    return col("http_status").eqNullSafe(200) & text.has_text(col("html"))


def deduplicate_fetches(pages: DataFrame) -> DataFrame:
    return pages.dropDuplicates(["page_id"])


def evaluate_comment_elements(
    pages: DataFrame, rules: HarvestRules = HarvestRules()
) -> DataFrame:
    """Return one row per comment element, with ``element_text``, its ``verdict`` and the cleaned ``comment``."""
    element_text = col("element_text")
    return (
        markup.elements(pages, rules.selector)
        .withColumn("element_text", array_join("text_nodes", " "))
        .withColumn("verdict", rules.verdict(col("ancestors"), element_text))
        .withColumn("comment", text.clean_text(element_text, rules.letters))
    )


def extract_valid_comments(
    pages: DataFrame, rules: HarvestRules = HarvestRules()
) -> DataFrame:
    """Return the rows of ``evaluate_comment_elements`` that pass all filter rules."""
    return evaluate_comment_elements(pages, rules).filter(col("verdict") == "kept")


def with_page_comments(
    pages: DataFrame, rules: HarvestRules = HarvestRules()
) -> DataFrame:
    """Replace ``html`` with two array columns, keeping one row per page.

    ``judged`` contains the ``pos``, ``text`` and ``verdict`` of every comment element. ``comments``
    contains the ``pos`` and cleaned ``comment`` of the elements that pass all filter rules.
    """

    def evaluate_element(element: Column) -> Column:
        element_text = array_join(element["text_nodes"], " ")
        verdict = rules.verdict(element["ancestors"], element_text)
        return struct(
            element["pos"].alias("pos"),
            element_text.alias("text"),
            verdict.alias("verdict"),
        )

    def clean_element(element: Column) -> Column:
        return struct(
            element["pos"].alias("pos"),
            text.clean_text(element["text"], rules.letters).alias("comment"),
        )

    return (
        markup.with_elements(pages, rules.selector)
        .withColumn("judged", transform("elements", evaluate_element))
        .withColumn(
            "comments",
            transform(
                F.filter("judged", lambda x: x["verdict"] == "kept"), clean_element
            ),
        )
        .drop("elements")
    )


def thread_comments(
    threads: DataFrame, pages: DataFrame, rules: HarvestRules = HarvestRules()
) -> DataFrame:
    """Return ``thread_id``, ``page_no``, ``pos`` and ``comment`` from each listed page's latest fetch."""
    comments = _read_listed_pages(
        threads,
        pages,
        lambda latest_fetches: extract_valid_comments(latest_fetches, rules),
    )
    return comments.select("thread_id", "page_no", "pos", "comment")


def harvest_thread(
    pages: DataFrame,
    base_url: str,
    num_pages: int = DEFAULT_PAGES,
    rules: HarvestRules = HarvestRules(),
) -> DataFrame:
    """Extract the comments of the thread at ``base_url``.

    Returns ``line_no`` (numbered from 1 in reading order), ``page_no``, ``pos`` and ``comment``.
    """
    schema = "thread_id bigint, base_url string, num_pages int"
    threads = create_small_df(pages.sparkSession, schema, [(0, base_url, num_pages)])
    comments = materialize(
        thread_comments(threads, pages.filter(col("url").startswith(base_url)), rules),
        "thread",
    )
    numbered = with_preceding_aggregates(
        comments,
        [],
        ["page_no", "pos"],
        shiftright("page_no", 8),
        sums={"above": lit(1)},
    )
    return numbered.select(
        (col("above") + 1).alias("line_no"), "page_no", "pos", "comment"
    )


def funnel(
    threads: DataFrame, pages: DataFrame, rules: HarvestRules = HarvestRules()
) -> DataFrame:
    """Count listed pages, fetched pages and elements by verdict for each listed thread."""
    page_metrics = {
        "n_fetched": lit(1),
        **{
            f"n_{verdict}": _count_occurrences("judged.verdict", verdict)
            for verdict in VERDICTS
        },
        "n_empty": _count_occurrences("comments.comment", ""),
    }

    def add_page_metrics(latest_fetches: DataFrame) -> DataFrame:
        return with_page_comments(latest_fetches, rules).withColumns(page_metrics)

    return (
        threads.select("thread_id", greatest("num_pages", lit(0)).alias("n_listed"))
        .unionByName(
            _read_listed_pages(threads, pages, add_page_metrics),
            allowMissingColumns=True,
        )
        .groupBy("thread_id")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ["n_listed", *page_metrics]
            )
        )
    )


def find_pending_urls(threads: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the listed URLs that were never fetched (``missing``) or whose latest fetch ``failed``."""
    listed_urls = (
        page_manifest(threads).groupBy("url").agg(F.min("thread_id").alias("thread_id"))
    )
    fetch_stats = (
        pages.select("url", *FETCH_ORDER, is_successful_fetch().alias("is_good"))
        .distinct()
        .groupBy("url")
        .agg(
            count("*").alias("n_fetches"),
            F.max("fetched_at").alias("last_fetched_at"),
            max_by("is_good", struct(*FETCH_ORDER)).alias("is_good"),
        )
    )
    reason = when(isnull("is_good"), "missing").when(~col("is_good"), "failed")
    return (
        listed_urls.join(fetch_stats, "url", "left")
        .withColumns({"reason": reason, "n_fetches": zeroifnull("n_fetches")})
        .filter(isnotnull("reason"))
        .select("url", "thread_id", "reason", "n_fetches", "last_fetched_at")
    )


def comment_changes(
    pages: DataFrame, rules: HarvestRules = HarvestRules()
) -> DataFrame:
    """Compute the ``delta`` in each comment's count between consecutive successful fetches of a URL.

    Each fetch is parsed once. Each comment contributes +1 to its own fetch and -1 to the next one.
    """
    successful_fetches = pages.filter(is_successful_fetch())
    fetch_history = with_preceding_aggregates(
        with_range_bucket(
            successful_fetches.select("url", *FETCH_ORDER).distinct(),
            ["url", *FETCH_ORDER],
            "range_no",
        ),
        keys=["url"],
        order=FETCH_ORDER,
        block=col("range_no"),
        maxima={"previous": struct(*FETCH_ORDER)},
    )
    next_fetches = fetch_history.filter(isnotnull("previous")).select(
        col("previous.page_id").alias("page_id"), col("page_id").alias("next_page_id")
    )
    # Parse before deduplicating to shuffle the extracted comments instead of the raw HTML.
    comments = deduplicate_fetches(
        with_page_comments(successful_fetches, rules).select(
            "page_id", "url", "comments.comment"
        )
    )
    deltas = array(
        struct(col("page_id"), lit(1).alias("delta")),
        struct(col("next_page_id").alias("page_id"), lit(-1).alias("delta")),
    )
    return (
        comments.join(next_fetches, "page_id", "left")
        .select("comment", "url", inline(deltas))
        .filter(isnotnull("page_id"))
        .withColumn("comment", explode("comment"))
        .groupBy("page_id", "comment", "url")
        .agg(F.sum("delta").cast("int").alias("delta"))
        .filter(col("delta") != 0)
    )


def first_seen_comments(
    pages: DataFrame, rules: HarvestRules = HarvestRules()
) -> DataFrame:
    """Return the earliest successful fetch's ``page_id`` per ``url``, ``comment`` and ``occurrence`` on the page."""
    parsed = with_page_comments(pages.filter(is_successful_fetch()), rules)
    comments = deduplicate_fetches(parsed.select("url", *FETCH_ORDER, "comments"))
    return (
        comments.select(
            "url", *FETCH_ORDER, explode("comments.comment").alias("comment")
        )
        .groupBy("url", *FETCH_ORDER, "comment")
        .count()
        .withColumn("occurrence", explode(sequence(lit(1), "count")))
        .groupBy("url", "comment", "occurrence")
        .agg(min_by("page_id", struct(*FETCH_ORDER)).alias("page_id"))
    )


def _read_listed_pages(
    threads: DataFrame, pages: DataFrame, parse_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``parse_fn`` to the latest fetch of each listed URL and join the results to ``page_manifest``.

    Each page is parsed once, even if several threads list it; unlisted and older fetches are skipped.
    Manifest rows are salted to avoid skew, and each URL's results are replicated only for the salts in use.
    """
    # Force sort-merge joins: Spark estimates the manifest from the crawl list, but it may be too large to broadcast.
    manifest = page_manifest(threads).withColumn("salt", salt("thread_id"))
    url_salts = manifest.groupBy("url").agg(collect_set("salt").alias("salts"))
    latest_fetches = latest_per_key(pages, ["url"], FETCH_ORDER).select("url", "html")
    parsed = parse_fn(latest_fetches.join(url_salts.hint("merge"), "url")).withColumn(
        "salt", explode("salts")
    )
    return parsed.join(manifest.hint("merge"), ["url", "salt"]).drop("salts", "salt")


def _count_occurrences(array_col: str, value: str) -> Column:
    return size(array_col) - size(array_remove(array_col, value))
