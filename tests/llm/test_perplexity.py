import math
import random
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    read_parquet_rows,
    table,
    with_conflicting_columns,
    words,
)
from tonesift.llm import frames, kneser_ney, perplexity, queries, trigrams
from tonesift.llm.count_shards import pack_records, assign_shards, unpack_records


class ReferenceKneserNey:
    """Reference implementation of the standard Kneser-Ney recursion, using strings and dictionaries."""

    def __init__(self, texts):
        counts = Counter(ngram for text in texts for ngram in self.events(text))
        for order in (3, 2):
            counts.update([ngram[1:] for ngram in counts if len(ngram) == order])
        self.followers = defaultdict(dict)
        self.discounts = {}
        for ngram, count in counts.items():
            self.followers[ngram[:-1]][ngram[-1]] = count
        for order in (1, 2, 3):
            n = Counter(count for ngram, count in counts.items() if len(ngram) == order)
            self.discounts[order] = [0, 0.5, 1, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                self.discounts[order][1:] = [
                    k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)
                ]

    @staticmethod
    def events(text):
        sequence = ("<start >", *words(text), "<end >")
        return [
            sequence[max(stop - 3, 0) : stop] for stop in range(2, len(sequence) + 1)
        ]

    def probability(self, ngram) -> float:
        vocab_size = len(self.followers.get((), ())) + kneser_ney.UNKNOWN_WORDS
        backoff_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / vocab_size
        next_word_counts = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not next_word_counts:
            return backoff_prob
        count, discount_mass = next_word_counts.get(ngram[-1], 0), sum(
            discounts[min(count, 3)] for count in next_word_counts.values()
        )
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            next_word_counts.values()
        )

    def perplexity(self, text) -> float:
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in self.events(text))
            / len(self.events(text))
        )


def skewed_texts(seed: int, n_texts: int) -> list[str]:
    rng = random.Random(seed)
    weights = [1 / rank**1.4 for rank in range(1, 301)]
    return [
        " ".join(map(str, rng.choices(range(300), weights, k=rng.randrange(60))))
        for _ in range(n_texts)
    ]


@pytest.mark.parametrize(
    "n_trusted, shard_bytes, lookups",
    [(120, 2**22, 2**20), (120, 1200, 150), (1, 2**22, 2**20)],
)
def test_sharded_perplexity_matches_reference_model(
    spark, monkeypatch, n_trusted, shard_bytes, lookups
):
    monkeypatch.setattr(perplexity, "SHARD_TEXT_BYTES", shard_bytes)
    monkeypatch.setattr(perplexity, "LOOKUPS_PER_TASK", lookups)
    train_texts = ["0 1 0", *skewed_texts(0, n_trusted - 1), None, "0 1 0"]
    texts = [*skewed_texts(1, 40), *train_texts[:5], *EDGE_CASE_TEXTS, "0 " * 2000]
    model = perplexity.train(create_docs_df(spark, train_texts))
    reference = ReferenceKneserNey(train_texts)
    scored_df = perplexity.with_perplexity(
        create_docs_df(spark, texts), model, passes=2
    )
    assert_same_rows(
        scored_df.drop("text"),
        enumerate(map(reference.perplexity, texts)),
        tolerance=1e-5,
    )


@pytest.mark.parametrize("common_words, common_pairs", [(1, 1), (60, 1), (60, 2000)])
def test_perplexity_is_independent_of_common_word_and_pair_limits(
    spark, monkeypatch, common_words, common_pairs
):
    monkeypatch.setattr(perplexity, "SHARD_TEXT_BYTES", 1200)
    monkeypatch.setattr(trigrams, "MAX_COMMON_WORDS", common_words)
    monkeypatch.setattr(trigrams, "MAX_COMMON_PAIRS", common_pairs)
    train_texts = [*skewed_texts(0, 120), None, "x x y x"]
    texts = [
        *skewed_texts(1, 40),
        *train_texts[-5:],
        *EDGE_CASE_TEXTS,
        "y y x unknown x",
    ]
    model = perplexity.train(create_docs_df(spark, train_texts))
    reference = ReferenceKneserNey(train_texts)
    assert (
        len(model.summary.common.words) < common_words + 2
        and len(model.summary.common.pairs) < common_pairs
    )
    scored_df = perplexity.with_perplexity(
        create_docs_df(spark, texts), model, passes=1
    )
    assert_same_rows(
        scored_df.drop("text"),
        enumerate(map(reference.perplexity, texts)),
        tolerance=1e-5,
    )


def test_large_vocabulary_has_no_collisions_and_frequent_bigram_does_not_skew_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(perplexity, "SHARD_TEXT_BYTES", 2**17)
    monkeypatch.setattr(trigrams, "MAX_COMMON_WORDS", 1000)
    train_texts = [
        " ".join(f"of the {doc_id}-{i}" for i in range(1000)) for doc_id in range(100)
    ]
    model = perplexity.train(create_docs_df(spark, train_texts))
    _, *trigram_columns = unpack_records(model.trigrams.toArrow(), 4)
    assert len(np.unique(trigram_columns[2])) == 100_003
    for shard_key_fn in (
        model.summary.common.by_context,
        model.summary.common.by_ending,
    ):
        shard_sizes = np.bincount(
            assign_shards(shard_key_fn(*trigram_columns), model.n_shards)
        )
        assert len(shard_sizes) > 10 and shard_sizes.max() < 1.1 * shard_sizes.mean()
    oov_docs = create_docs_df(spark, [f"stranger{i}" for i in range(500)])
    scores = [
        row.perplexity
        for row in perplexity.with_perplexity(oov_docs, model, passes=1).collect()
    ]
    assert min(scores) == pytest.approx(max(scores), rel=1e-5)


@settings(deadline=None, max_examples=100)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 3),
            *[st.integers(-(2**63), 2**63 - 1) | st.just(0xFF000000)] * 2,
        )
    )
)
def test_pack_records_round_trip_preserves_order_within_shards(records):
    shards, *columns = np.array(records, np.int64).reshape(-1, 3).T
    expected = [
        list(record[1:]) for record in sorted(records, key=lambda record: record[0])
    ]
    assert unpack_records(pack_records(shards, columns), 2).T.tolist() == expected


def test_empty_training_set_gives_uniform_perplexity_for_all_rows(spark):
    docs = with_conflicting_columns(
        table(spark, [(1, "a b"), (1, "a b"), (None, "c"), (None, None)])
    )
    scored_df = perplexity.with_perplexity(
        docs, perplexity.train(docs.limit(0))
    ).select("doc_id", "perplexity", "key")
    assert_same_rows(
        scored_df,
        [
            (doc_id, float(kneser_ney.UNKNOWN_WORDS), "mine")
            for doc_id in (1, 1, None, None)
        ],
        1e-5,
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_quantile_threshold_is_per_language_and_keeps_ties(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    scores_by_lang = {
        "en": [1.0, 2.0, 3.0, 4.0, None],
        "de": [50.0, 60.0, 60.0, 70.0],
        None: [9.0, 99.0],
        "fr": [None],
    }
    rows = [
        (1, lang, score) for lang, scores in scores_by_lang.items() for score in scores
    ]
    scored_df = table(spark, rows, "doc_id long, lang string, perplexity double")
    results = perplexity.with_language_threshold(scored_df, 0.5).collect()
    assert len(results) == len(rows)
    assert sorted(row.perplexity for row in results if row.kept) == [
        1,
        2,
        9,
        50,
        60,
        60,
    ]


def test_held_out_high_quality_docs_have_lower_perplexity_than_low_quality_docs(
    spark, larger_dir
):
    docs = spark.read.parquet(f"{larger_dir}/documents.parquet")
    labels = read_parquet_rows(larger_dir, "labels")
    low_quality_ids, high_quality_ids = (
        [row["doc_id"] for row in labels if row["quality"] == quality]
        for quality in (0, 1)
    )
    model = perplexity.train(docs.filter(docs.doc_id.isin(high_quality_ids[::2])))
    scores = dict(
        perplexity.with_perplexity(docs, model).select("doc_id", "perplexity").collect()
    )
    assert median(scores[doc_id] for doc_id in low_quality_ids) > 3 * median(
        scores[doc_id] for doc_id in high_quality_ids[1::2]
    )


def test_perplexity_filter_scores_all_docs_and_keeps_90_percent(spark, corpus_dir):
    rows = queries.perplexity_filter(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        doc["doc_id"] for doc in read_parquet_rows(corpus_dir, "documents")
    )
    assert all(row.kept == (1 <= row.perplexity <= row.threshold) for row in rows)
    assert 0.9 <= sum(row.kept for row in rows) / len(rows) < 0.93
