import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import read_parquet_rows, table, with_conflicting_columns, words
from tonesift.llm import frames, mixing, queries

SCHEMA = "doc_id long, source string, n long"
WEIGHTS = "source string, weight double"


def reference_targets(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        budget = sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            source: (
                3 * sizes[source]
                if source in capped
                else budget * weights[source] / uncapped_weight
            )
            for source in sizes
        }
        over_cap = {source for source in sizes if targets[source] > 3 * sizes[source]}
        if not over_cap:
            return targets
        capped |= over_cap


def test_source_mix_meets_redistributed_targets(spark, corpus_dir):
    docs = read_parquet_rows(corpus_dir, "documents")
    rows = queries.source_mix(spark, corpus_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc["doc_id"]: len(words(doc["text"])) for doc in docs
    }
    sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
    sorted_sources = [*sorted(sizes.keys() - {None}), None]
    targets = reference_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    )
    assert any(targets[source] == 3 * sizes[source] for source in sorted_sources)
    for source in sorted_sources:
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2 + 0.5
        )
    assert all(0 <= row.taken <= 3 * row.size for row in rows)


def test_sampling_is_accurate_monotonic_and_plan_independent(spark, monkeypatch):
    rng = random.Random(0)
    docs = table(
        spark,
        [
            (doc_id, "ab"[doc_id % 10 == 0], rng.randint(1, 9))
            for doc_id in range(30_000)
        ],
        SCHEMA,
    )
    weights = table(spark, [("a", 3.0), ("b", 1.0)], WEIGHTS)

    def get_validated_copy_counts(docs, fraction):
        rows = (
            mixing.with_copy_counts(docs, col("n"), weights, fraction)
            .toPandas()
            .set_index("doc_id")
            .sort_index()
        )
        for _, source_rows in rows.groupby("source"):
            assert (
                abs(
                    (source_rows.n * source_rows.copies).sum()
                    - source_rows.target.iloc[0]
                )
                <= 5
            )
        return rows.copies

    smaller_counts = get_validated_copy_counts(docs, 0.5)
    larger_counts = get_validated_copy_counts(docs, 0.6)
    assert (smaller_counts <= larger_counts).all()
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    assert (get_validated_copy_counts(docs.repartition(5), 0.5) == smaller_counts).all()


def test_handles_nulls_duplicate_rows_missing_weights_and_conflicting_columns(spark):
    rows = [
        (1, None, 5),
        (1, None, 5),
        (None, "a", 10),
        (2, "empty", None),
        (3, "unlisted", 20),
    ]
    weights = table(
        spark, [(None, 1.0), ("a", 99.0), ("empty", 1.0), ("absent", 5.0)], WEIGHTS
    )
    mix_df = mixing.with_copy_counts(
        with_conflicting_columns(table(spark, rows, SCHEMA)), col("n"), weights
    )
    assert Counter(
        map(tuple, mix_df.select("doc_id", "target", "copies", "key").collect())
    ) == {
        (1, 10.0, 1, "mine"): 2,
        (None, 30.0, 3, "mine"): 1,
        (2, 0.0, 0, "mine"): 1,
        (3, 0.0, 0, "mine"): 1,
    }


def test_round_robin_weights_use_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "\uffff", "😀", None]
    weights = mixing.round_robin_weights(
        table(spark, [(source,) for source in sources * 2], "source string"), (5, 2, 1)
    )
    assert dict(weights.collect()) == dict(zip(sources, [5, 2, 1, 5, 2, 1]))
