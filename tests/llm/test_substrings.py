import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    create_docs_df,
    generate_prose,
    table,
    with_conflicting_columns,
    words,
)
from tonesift.llm import queries, statements, substrings
from tonesift.llm.fm_index import END, FMIndex
from tonesift.llm.words import WordBatch


def reference_substring_dedup(texts: list[str | None], window: int) -> list[list[str]]:
    tokenized = [words(text) for text in texts]
    ngrams = [
        [tuple(doc[start : start + window]) for start in range(len(doc) - window + 1)]
        for doc in tokenized
    ]
    counts = Counter(ngram for doc in ngrams for ngram in doc)
    removed_by_doc = [
        {
            i + j
            for i, ngram in enumerate(doc)
            if counts[ngram] > 1
            for j in range(window)
        }
        for doc in ngrams
    ]
    return [
        [word for i, word in enumerate(doc) if i not in removed]
        for doc, removed in zip(tokenized, removed_by_doc)
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.text("abcde", min_size=1, max_size=25), st.integers(1, 3)),
        min_size=1,
        max_size=6,
    )
)
def test_matching_statistics_match_brute_force_search(sequences):
    joined = "".join(text + "\0" for text, _ in sequences)

    def longest_match_length(suffix: str, min_count: int) -> int:
        counts = (
            sum(joined.startswith(suffix[: n + 1], i) for i in range(len(joined)))
            for n in range(len(suffix))
        )
        return sum(count >= min_count for count in counts)

    symbols = np.array([max(ord(letter) - 96, END) for letter in joined])
    actual = FMIndex(symbols).matching_statistics(
        symbols, np.array([min_count for _, min_count in sequences])
    )
    assert actual.tolist() == [
        longest_match_length(text[i:], min_count)
        for text, min_count in sequences
        for i in range(len(text) + 1)
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab\0é \n\x0b\x1c", max_size=40), max_size=5))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    batch = WordBatch([text.encode() for text in texts])
    expected_words = [word for text in texts for word in words(text)]
    assert np.diff(batch.bounds).tolist() == [len(words(text)) for text in texts]
    assert (
        len(set(expected_words))
        == len(set(batch.hashes()))
        == len(set(zip(expected_words, batch.hashes())))
    )


def test_substring_dedup_stats_match_reference_sql(spark, corpus_dir):
    assert_matches_reference_sql(
        queries.substring_dedup_stats(spark, corpus_dir),
        statements.SUBSTRING_DEDUP_STATS_SQL,
        corpus_dir,
    )


@pytest.mark.parametrize(
    "window, shard_bytes", [(35, 2**21), (35, 2000), (9, 500), (1, 2000)]
)
def test_dedup_matches_reference_for_any_window_and_skewed_anchors(
    spark, monkeypatch, window, shard_bytes
):
    monkeypatch.setattr(substrings, "SHARD_BYTES", shard_bytes)
    rng = random.Random(0)
    shared = generate_prose(0, 70).replace("word", "wörd").split()
    overlapping = [
        " ".join(
            [
                generate_prose(seed, rng.randrange(40)),
                *shared[rng.randrange(30) :][: rng.randint(25, 37)],
                generate_prose(-seed, 9),
            ]
        )
        for seed in range(1, 120)
    ]
    periodic = [
        "a " * 35,
        "b " * 36,
        "c d " * 18,
        "e f " * 300,
        f"{generate_prose(500, 20)} " * 3,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *overlapping,
        *periodic,
        *(generate_prose(seed, 150, n_known=2) for seed in range(10)),
    ]
    actual = (
        substrings.remove_duplicate_substrings(create_docs_df(spark, texts), window)
        .orderBy("doc_id")
        .collect()
    )
    assert [words(row.text) for row in actual] == reference_substring_dedup(
        texts, window
    )
    assert all(
        row.n_removed == len(words(text)) - len(words(row.text))
        for text, row in zip(texts, actual)
    )


def test_preserves_whitespace_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, " keep\ta b\nc  this\n"),
        (1, "a b c"),
        (None, "x y z"),
        (None, "x y z"),
        (None, "u  v w"),
        (2, None),
    ]
    deduplicated = substrings.remove_duplicate_substrings(
        with_conflicting_columns(table(spark, rows)), window=3
    )
    expected = [
        (1, " keep\tthis\n", 3),
        (1, "", 3),
        (None, "", 3),
        (None, "", 3),
        (None, "u  v w", 0),
        (2, None, 0),
    ]
    assert_same_rows(
        deduplicated.select("doc_id", "text", "n_removed", "owner"),
        [(*row, "mine") for row in expected],
    )
