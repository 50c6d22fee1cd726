"""Extract forum posts and resolve their quote chains."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tonesift.functions.times import parse_instant
from tonesift.operators import markup
from tonesift.operators.groups import latest_per_key, salted_join, with_group_size
from tonesift.operators.harvest import FETCH_ORDER, HarvestRules
from tonesift.operators.markup import Page, Selector
from tonesift.sources.scratch import materialize, workspace

_ARTICLE = Selector("article", "data-post")
_TIME = Selector("time")
_POST_TYPE = pa.struct(
    [("pos", pa.int32())]
    + [
        (name, pa.string())
        for name in ("post_id", "author", "posted_at", "quoted_post", "own_text")
    ]
)


def latest_posts(
    pages_df: DataFrame, rules: HarvestRules = HarvestRules()
) -> DataFrame:
    """Return the most recently fetched version of each post.

    The columns are ``post_id``, that fetch's ``page_id``, ``author``, ``posted_at``, ``quoted_post``
    and ``own_text``: the post's text excluding quotes, unfiltered and uncleaned.
    """

    def extract_posts(page: Page) -> list[tuple]:
        return [
            (pos, *_parse_post(page, article, rules))
            for pos, article in enumerate(page.find(_ARTICLE))
        ]

    typed_cols = {
        "post_id": _try_parse_long(col("post_id")),
        "posted_at": parse_instant(col("posted_at")),
        "quoted_post": _try_parse_long(col("quoted_post")),
        "earliness": -col("pos"),
    }
    versions_df = (
        markup.parse_pages(pages_df, "posts", extract_posts, _POST_TYPE)
        .select(*FETCH_ORDER, inline("posts"))
        .withColumns(typed_cols)
        .filter(isnotnull("post_id"))
    )
    latest_df = latest_per_key(versions_df, ["post_id"], [*FETCH_ORDER, "earliness"])
    return latest_df.select(
        "post_id", "page_id", "author", "posted_at", "quoted_post", "own_text"
    )


def quote_chains(posts_df: DataFrame) -> DataFrame:
    """Compute each post's ``root_post``, its ``depth`` in the quote tree and the ``tree_size``.

    A post's parent is the post it quotes, if that post exists and has a smaller id. Roots are found
    by pointer jumping: each reply starts at its parent and repeatedly replaces its pointer with its
    target's, so a chain of length n needs about log2(n) joins.
    """
    with workspace(posts_df.sparkSession, "quotes") as checkpoint:
        edges_df = checkpoint(posts_df.select("post_id", "quoted_post"))
        quoting_df = edges_df.filter(
            col("quoted_post") < col("post_id")
        ).withColumnRenamed("quoted_post", "root_post")
        replies_df = salted_join(
            quoting_df,
            edges_df.select(col("post_id").alias("root_post")),
            ["root_post"],
            "post_id",
        )
        replies_df = checkpoint(
            replies_df.withColumns({"depth": lit(1), "is_settled": lit(False)})
        )
        while replies_df.filter(~col("is_settled")).count():
            replies_df = checkpoint(_jump_pointers(replies_df))

        chains_df = edges_df.join(replies_df, "post_id", "left").select(
            "post_id",
            coalesce("root_post", "post_id").alias("root_post"),
            zeroifnull("depth").alias("depth"),
        )
        return with_group_size(
            materialize(chains_df, "chains"), "root_post", "post_id", "tree_size"
        )


def reply_sentiment(classified_df: DataFrame) -> DataFrame:
    """Count replies by quoted-post label and reply label, with each count's share of its quoted-post label.

    Replies are aggregated before the join, so even a heavily quoted post contributes at most two rows.
    """
    scored_df = classified_df.filter(isnotnull("prediction"))
    labelled_df = materialize(
        scored_df.select("post_id", "quoted_post", "prediction"), "posts"
    )
    reply_counts_df = (
        labelled_df.filter(isnotnull("quoted_post"))
        .groupBy(
            col("quoted_post").alias("post_id"),
            col("prediction").alias("reply_prediction"),
        )
        .count()
    )
    n_replies = col("n_replies")
    return (
        reply_counts_df.join(labelled_df, "post_id")
        .groupBy(col("prediction").alias("quoted_prediction"), "reply_prediction")
        .agg(F.sum("count").alias("n_replies"))
        .withColumn(
            "share",
            n_replies / F.sum(n_replies).over(Window.partitionBy("quoted_prediction")),
        )
    )


def _jump_pointers(replies_df: DataFrame) -> DataFrame:
    """Run one pointer-jumping iteration. A reply has reached its root when its target is not a reply.

    Resolved replies skip the join, which is salted to handle skew from heavily quoted posts.
    """
    targets_df = replies_df.select(
        col("post_id").alias("root_post"), struct(*replies_df.columns).alias("target")
    )
    joined_df = salted_join(
        replies_df.filter(~col("is_settled")),
        targets_df,
        ["root_post"],
        "post_id",
        how="left",
    )
    return joined_df.select(
        "post_id",
        coalesce("target.root_post", "root_post").alias("root_post"),
        (col("depth") + zeroifnull("target.depth")).alias("depth"),
        coalesce("target.is_settled", lit(True)).alias("is_settled"),
    ).unionByName(replies_df.filter("is_settled"))


def _parse_post(page: Page, article: int, rules: HarvestRules) -> tuple:
    timestamps = (
        page.attributes(element).get("datetime")
        for element in page.find(_TIME, article)
    )
    quotes = page.find(Selector(rules.quote_tag, "data-quote"), article)
    bodies = (
        body
        for body in page.find(rules.selector, article)
        if rules.quote_tag not in page.ancestors(body)
    )
    return (
        page.attributes(article)["data-post"],
        page.attributes(article).get("data-author"),
        next(timestamps, None),
        next((page.attributes(quote)["data-quote"] for quote in quotes), None),
        next(
            (" ".join(page.texts(body, without=rules.quote_tag)) for body in bodies),
            None,
        ),
    )


def _try_parse_long(column: Column) -> Column:
    """Parse a decimal string as a 64-bit integer, returning null on invalid input or overflow."""
    return when(column.rlike(r"\A[+-]?[0-9]+\z"), column.try_cast("bigint"))
