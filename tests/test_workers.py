"""Tests that Python worker memory usage stays bounded regardless of task size."""

import tracemalloc
from functools import wraps

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import timestamp_at, comment_div
from tonesift.operators import inference
from tonesift.operators.markup import Page, Selector
from tonesift.plans import forum

N_PAGES = 800
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class SizeTokenizer:
    """Stub tokenizer that encodes each text as its byte length and the total byte length of its batch."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        sizes = pc.binary_length(texts).to_pylist()
        return pa.array([[size, sum(sizes)] for size in sizes])


@pytest.fixture(scope="module")
def long_pages_dir(tmp_path_factory) -> str:
    # Synthetic 100 kB pages, each with one post that quotes the previous post.
    def make_page(page_id: int) -> str:
        quote = f'<blockquote data-quote="{page_id - 1}"></blockquote>'
        return f'<article data-post="{page_id}">{quote}{comment_div("good")}</article><!--{"x" * 100_000}-->'

    pages = [
        (page_id, f"u{page_id // 2}", timestamp_at(), 200, make_page(page_id))
        for page_id in range(N_PAGES)
    ]
    return samples.write_tables(
        tmp_path_factory.mktemp("long-pages"), {"forum_pages": pages} | samples.RELEASE
    )


@pytest.fixture
def frugal_session(spark, monkeypatch):
    """Return a new session, with Arrow UDFs patched to fail on input batches over 5 MB."""
    arrow_udf = F.arrow_udf

    def size_limited_udf(func, return_type=None):
        if return_type is None:
            return lambda decorated: size_limited_udf(decorated, func)

        @wraps(func)
        def wrapper(batch: pa.Array) -> pa.Array:
            if batch.nbytes > 5_000_000:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            return func(batch)

        return arrow_udf(wrapper, return_type)

    monkeypatch.setattr(F, "arrow_udf", size_limited_udf)
    return spark.newSession()


def test_tokenization_preserves_configured_batch_size_and_encodes_in_chunks(spark):
    session = spark.newSession()
    sizes = [None, 0, *range(100_000, 100_100), 2_500_000, 100_000]
    session.conf.set(BATCH_BYTES_SETTING, "64m")
    configured_limit = session.conf.get(BATCH_BYTES_SETTING)
    df = (
        session.createDataFrame(pa.table({"size": sizes}))
        .coalesce(1)
        .selectExpr("*", "repeat('a', size) AS text")
    )
    actual = collect_rows(
        inference.with_token_ids(df, "text", SizeTokenizer()).select("token_ids")
    )
    assert [ids and ids[0] for (ids,) in actual] == sizes
    assert max(ids[1] for (ids,) in actual if ids) < 5_000_000
    assert session.conf.get(BATCH_BYTES_SETTING) == configured_limit


def test_replies_on_long_pages_are_read_in_small_batches(
    frugal_session, long_pages_dir
):
    assert_same_rows(
        forum.reply_tone(frugal_session, long_pages_dir), [(1, 1, N_PAGES - 1, 1.0)]
    )


def test_changes_on_long_pages_are_read_in_small_batches(
    frugal_session, long_pages_dir
):
    expected = [
        (page_id, "good", f"u{page_id // 2}", 1) for page_id in range(0, N_PAGES, 2)
    ]
    assert_same_rows(forum.comment_changes(frugal_session, long_pages_dir), expected)


def test_elements_of_long_pages_are_read_in_small_batches(
    frugal_session, long_pages_dir
):
    expected = [(page_id, 0, ["article"], ["good"]) for page_id in range(N_PAGES)]
    assert_same_rows(forum.extract_elements(frugal_session, long_pages_dir), expected)


def test_long_attributes_are_parsed_in_full_without_leaking_memory():
    tracemalloc.start()
    try:
        for page_id in range(200):
            # A synthetic 100 kB inline image, unique to each page.
            style = f"background: url(data:image/png;base64,{page_id}{'A' * 100_000})"
            page = Page(f'<div style="{style}" itemprop="text">good</div>')
            (element,) = page.find(Selector("div", "itemprop", "text"))
            assert page.attributes(element) == {"style": style, "itemprop": "text"}
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < 2_000_000


def test_parser_udf_does_not_duplicate_nested_element_text(
    spark, monkeypatch, tmp_path
):
    arrow_udf = F.arrow_udf

    def limit_output_size(func):
        @wraps(func)
        def wrapper(batch: pa.Array) -> pa.Array:
            result = func(batch)
            if result.nbytes > 2 * batch.nbytes:
                raise MemoryError(
                    f"{result.nbytes} bytes from a batch of {batch.nbytes}"
                )
            return result

        return wrapper

    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: arrow_udf(
            limit_output_size(func), return_type
        ),
    )
    # A synthetic page with two posts, each containing 40 comments without closing tags.
    posts = [
        [f"{post} {depth} {'x' * 500}" for depth in range(40)] for post in range(2)
    ]
    bodies = (
        "".join(f'<div itemprop="text"> <br>{text}' for text in texts)
        for texts in posts
    )
    page = (
        7,
        "u",
        timestamp_at(),
        200,
        "".join(f"<article>{body}</article>between" for body in bodies),
    )
    expected_elements = [
        (["article", *["div"] * depth], texts[depth:])
        for texts in posts
        for depth in range(40)
    ]
    elements_df = forum.extract_elements(
        spark, samples.write_tables(tmp_path, {"forum_pages": [page]})
    )
    assert_same_rows(
        elements_df,
        [(7, pos, *element) for pos, element in enumerate(expected_elements)],
    )
