"""Test forum scraping against examples and a brute-force reference implementation with its own parser."""

import json
import time
from collections import Counter, defaultdict
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id, when

from tests import brute_force, samples
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import timestamp_at, comment_div
from tonesift.jobs import collect
from tonesift.operators import harvest, posts
from tonesift.operators.markup import Page, Selector
from tonesift.plans import forum, streams
from tonesift.sources.topics import FolderTopic


@pytest.mark.parametrize(
    "html, expected",
    [
        (comment_div(" xin <b>chào</b><br>bạn "), [["xin", "chào", "bạn"]]),
        (comment_div("a" + comment_div("b")), [["a", "b"], ["b"]]),
        (comment_div("a &amp;amp; b<!-- c -->d"), [["a &amp; b", "d"]]),
        (comment_div("1 < 2 <3"), [["1 < 2 <3"]]),
        (comment_div("a<![if unknown]>b<![nonsense>c"), [["a", "b", "c"]]),
        (comment_div("&nbsp;"), [[]]),
        ("<b>" * 20_000 + comment_div("deep"), [["deep"]]),
        ('<div itemprop="text">a<a href="/x', [['a<a href="/x']]),
        ('<div itemprop="text">a<!-- b</div>', [["a"]]),
        ("<div itemprop=text id=/x/>a</div><div itemprop=text />b", [["a"], []]),
    ],
    ids=[
        "inline",
        "nested",
        "entities",
        "less-than",
        "marked",
        "blank",
        "deep",
        "cut-tag",
        "cut-comment",
        "slashes",
    ],
)
def test_text_nodes(html, expected):
    page = Page(html)
    assert [
        page.texts(element)
        for element in page.find(Selector("div", "itemprop", "text"))
    ] == expected


# Fragments for generating malformed HTML.
_MARKUP_FRAGMENTS = [
    *"<>/!-[]?&#;=\"' x\0",
    "div",
    "script",
    "<![",
    "<!--",
    "&#x",
    "9" * 5_000,
]


@settings(max_examples=2_000, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(_MARKUP_FRAGMENTS)).map("".join))
def test_malformed_html_does_not_raise(html):
    page = Page(html)
    assert all(
        page.texts(element) is not None for element in page.find(Selector("div"))
    )


@pytest.mark.parametrize(
    "piece",
    ["<a ", '<a x=">" ', "<!--", "<script>", "<script ", "<b></i>", "<a x='", "</"],
)
def test_pathological_html_is_parsed_in_linear_time(piece):
    start_time = time.process_time()
    Page(piece * 100_000)
    assert time.process_time() - start_time < 5


class ReferenceHTMLParser(HTMLParser):
    """Collect a page's start tags and text nodes using the standard library parser."""

    def __init__(self, html: str):
        super().__init__()
        self.attributes = defaultdict(list)
        self.texts = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.attributes[tag].append(dict(attrs))

    def handle_data(self, data):
        if data.strip() and self.cdata_elem not in ("script", "style"):
            self.texts.append(data.strip())


@pytest.mark.parametrize("table", ["forum_pages", "pages"])
def test_page_parsing_matches_stdlib_parser(larger_dir, table):
    for row in brute_force.read(larger_dir, table):
        page, reference = Page(f"<all>{row['html']}"), ReferenceHTMLParser(
            f"<all>{row['html']}"
        )
        assert page.texts(0) == reference.texts
        for tag in reference.attributes.keys() - {"script", "style"}:
            assert [
                page.attributes(element) for element in page.find(Selector(tag))
            ] == reference.attributes[tag]


def test_extract_elements(spark, data_dir):
    expected = [
        (
            page["page_id"],
            element["pos"],
            element["node"].ancestors,
            list(element["node"].texts()),
        )
        for page in brute_force.distinct_fetches(data_dir)
        for element in brute_force.elements(page["html"])
    ]
    assert_same_rows(forum.extract_elements(spark, data_dir), expected)


def test_filter_elements(spark, data_dir):
    expected = [
        (page["page_id"], element["pos"], element["text"], element["verdict"])
        for page in brute_force.distinct_fetches(data_dir)
        for element in brute_force.elements(page["html"])
    ]
    assert_same_rows(forum.filter_elements(spark, data_dir), expected)


def test_harvest_forum(spark, data_dir):
    assert_same_rows(
        forum.harvest_forum(spark, data_dir), brute_force.harvest(data_dir)
    )


def test_harvest_and_score(spark, data_dir):
    model = brute_force.PlainModel(data_dir)
    expected = [(*row, *model.score(row[-1])) for row in brute_force.harvest(data_dir)]
    assert_same_rows(streams.harvest_and_score(spark, data_dir), expected)


def test_harvest_other_site(spark, data_dir):
    expected = [
        (
            page["page_id"],
            element["pos"],
            page["url"],
            element["text"],
            element["comment"],
        )
        for page in brute_force.read(data_dir, "pages")
        for element in brute_force.kept(
            page["html"], attribute="class", value="ad", marker="the", limit=53
        )
    ]
    assert_same_rows(forum.harvest_other_site(spark, data_dir), expected)


def test_harvest_funnel(spark, data_dir):
    expected = []
    for thread, pages in brute_force.latest_pages_by_thread(data_dir):
        fetched_pages = [page for page in pages.values() if page]
        elements = [
            element
            for page in fetched_pages
            for element in brute_force.elements(page["html"])
        ]
        verdicts = Counter(element["verdict"] for element in elements)
        n_empty = sum(
            element["verdict"] == "kept" and not element["comment"]
            for element in elements
        )
        verdict_counts = (
            verdicts[name] for name in ("quoted", "marker", "too_long", "kept")
        )
        expected.append(
            (
                thread["thread_id"],
                len(pages),
                len(fetched_pages),
                *verdict_counts,
                n_empty,
            )
        )
    assert_same_rows(forum.harvest_funnel(spark, data_dir), expected)


def test_comment_changes(spark, data_dir):
    expected, prev_counts = [], defaultdict(Counter)
    for page in brute_force.successful_fetches(data_dir):
        old, new = prev_counts[page["url"]], Counter(
            element["comment"] for element in brute_force.kept(page["html"])
        )
        changed = (comment for comment in old | new if old[comment] != new[comment])
        expected += [
            (page["page_id"], comment, page["url"], new[comment] - old[comment])
            for comment in changed
        ]
        prev_counts[page["url"]] = new
    assert_same_rows(forum.comment_changes(spark, data_dir), expected)


def test_comments_are_published_when_first_seen(spark, data_dir):
    expected, seen_counts = [], defaultdict(Counter)
    for page in brute_force.successful_fetches(data_dir):
        counts = Counter(
            element["comment"] for element in brute_force.kept(page["html"])
        )
        expected += [
            (page["page_id"], comment)
            for comment in (counts - seen_counts[page["url"]]).elements()
        ]
        seen_counts[page["url"]] |= counts
    assert_same_rows(forum.publish_new_comments(spark, data_dir), expected)


def test_publishing_is_idempotent_and_includes_late_arriving_fetches(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    fetches = []

    def add_and_publish(*new_fetches: tuple[int, str]) -> int:
        fetches.extend(
            (day, "u", timestamp_at(days=day), 200, "".join(map(comment_div, comments)))
            for day, comments in new_fetches
        )
        pages_df = spark.createDataFrame(samples.table("forum_pages", fetches))
        return collect.publish_new_comments(pages_df, topic, str(tmp_path / "sent"))

    assert [
        add_and_publish((1, "ab"), (2, "a"), (3, "ab")),
        add_and_publish(),
        add_and_publish((0, "bbc")),
    ] == [2, 0, 2]
    assert sorted(
        json.loads(row.msg_value)["comment"] for row in topic.read(spark).collect()
    ) == list("abbc")


def test_harvest_thread_prints_all_comments_in_order(spark, data_dir, capsys):
    threads = [
        thread
        for thread in brute_force.read(data_dir, "forum_threads")
        if (thread["num_pages"] or 0) > 0
    ]
    longest_thread = min(
        threads,
        key=lambda thread: (-thread["num_pages"], thread["thread_id"]),
        default={},
    )
    comments = sorted(
        row[1:]
        for row in brute_force.harvest(data_dir)
        if row[0] == longest_thread.get("thread_id")
    )
    assert_same_rows(
        forum.harvest_thread(spark, data_dir),
        [(i, *row) for i, row in enumerate(comments, 1)],
    )
    assert list(map(json.loads, capsys.readouterr().out.splitlines())) == [
        {"comment": row[-1]} for row in comments
    ]


@pytest.mark.parametrize(
    "hidden",
    ["<script>a</script x>", "<script>a</scripts></SCRIPT/>", "<style>a</style\nx>"],
)
def test_script_and_style_end_tags_allow_trailing_characters(hidden):
    page = Page(hidden + comment_div("x"))
    assert [page.texts(element) for element in page.find(Selector("div"))] == [["x"]]


def test_reply_sentiment(spark, data_dir):
    model = brute_force.PlainModel(data_dir)
    posts_by_id = brute_force.posts(data_dir)
    labels = {
        post_id: model.score(brute_force.clean(post[-1] or ""))[0]
        for post_id, post in posts_by_id.items()
    }
    label_pairs = [
        (labels.get(post[-2]), labels[post_id]) for post_id, post in posts_by_id.items()
    ]
    label_pairs = [pair for pair in label_pairs if None not in pair]
    quoted_counts = Counter(quoted_label for quoted_label, _ in label_pairs)
    expected = [
        (*pair, count, count / quoted_counts[pair[0]])
        for pair, count in Counter(label_pairs).items()
    ]
    assert_same_rows(forum.reply_tone(spark, data_dir), expected)


def test_harvest_posts(spark, data_dir):
    expected = [
        (post_id, *post) for post_id, post in brute_force.posts(data_dir).items()
    ]
    assert_same_rows(forum.harvest_posts(spark, data_dir), expected)


def test_quote_chains(spark, data_dir):
    chain_positions = {}
    for post_id, (_, _, _, quoted_id, _) in sorted(brute_force.posts(data_dir).items()):
        root, depth = chain_positions.get(quoted_id, (post_id, -1))
        chain_positions[post_id] = root, depth + 1
    chain_sizes = Counter(root for root, _ in chain_positions.values())
    expected = [
        (post_id, root, depth, chain_sizes[root])
        for post_id, (root, depth) in chain_positions.items()
    ]
    assert_same_rows(forum.quote_chains(spark, data_dir), expected)


def test_quote_chains_handles_deep_chain_and_high_fan_in(spark):
    quoted_id = when(col("id") < 3_000, col("id") - 1).otherwise(3_000)
    chains_df = posts.quote_chains(
        spark.range(6_000).select(
            col("id").alias("post_id"), quoted_id.alias("quoted_post")
        )
    )
    expected_chain = [(post_id, 0, post_id, 3_000) for post_id in range(3_000)]
    expected_star = [
        (post_id, 3_000, int(post_id > 3_000), 3_000) for post_id in range(3_000, 6_000)
    ]
    assert_same_rows(chains_df, expected_chain + expected_star)


def test_thread_ranking(spark, data_dir):
    model = brute_force.PlainModel(data_dir)
    labels_by_thread = defaultdict(list)
    entries_by_board = defaultdict(list)
    for thread_id, _, _, comment in brute_force.harvest(data_dir):
        labels_by_thread[thread_id] += [model.score(comment)[0]] if comment else []
    for thread in brute_force.read(data_dir, "forum_threads"):
        if labels := labels_by_thread[thread["thread_id"]]:
            entry = (
                thread["thread_id"],
                len(labels),
                labels.count(0),
                (labels.count(0) + 2) / (len(labels) + 4),
            )
            entries_by_board[
                "(none)" if thread["board"] is None else thread["board"]
            ].append(entry)
    expected = [
        (board, rank, *entry)
        for board, entries in entries_by_board.items()
        for rank, entry in enumerate(
            sorted(entries, key=lambda e: (-e[3], -e[1], e[0]))[:10], start=1
        )
    ]
    assert_same_rows(forum.thread_ranking(spark, data_dir), expected)


def test_page_manifest_fully_expands_long_thread_across_partitions(spark):
    threads_df = spark.createDataFrame(
        [(1, "t", 100_001)], "thread_id bigint, base_url string, num_pages int"
    )
    pages_df = harvest.page_manifest(threads_df).select("page_no", spark_partition_id())
    page_numbers, partition_ids = zip(*collect_rows(pages_df))
    assert sorted(page_numbers) == list(range(1, 100_002))
    assert len(set(partition_ids)) > 1 or spark.sparkContext.defaultParallelism == 1


def test_thread_comments_distributes_skewed_url_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    threads_df = session.range(8_000).selectExpr(
        "id AS thread_id", "'t' AS base_url", "1 AS num_pages"
    )
    pages_df = session.createDataFrame(
        samples.table(
            "forum_pages", [(1, "t/page-1", timestamp_at(), 200, comment_div("a"))]
        )
    )
    thread_ids, partition_ids = zip(
        *collect_rows(
            harvest.thread_comments(threads_df, pages_df).select(
                "thread_id", spark_partition_id()
            )
        )
    )
    assert sorted(thread_ids) == list(range(8_000))
    assert max(Counter(partition_ids).values()) < 2_000


def test_comment_changes_handles_tied_fetch_timestamps_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    fetches = [
        (page_id, "u", timestamp_at(), 200, comment_div("ab"[page_id // 1_500]))
        for page_id in range(3_000)
    ]
    changes_df = harvest.comment_changes(
        session.createDataFrame(samples.table("forum_pages", fetches))
    )
    assert_same_rows(
        changes_df, [(0, "a", "u", 1), (1_500, "a", "u", -1), (1_500, "b", "u", 1)]
    )
