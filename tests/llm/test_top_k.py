import math
import random

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_matches_reference_sql,
    table,
    with_conflicting_columns,
)
from tonesift.llm import queries, statements, top_k

SCHEMA = "vec_id long, embedding array<double>"


def reference_top_k(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> list[tuple]:
    def score(left, right) -> int:
        dot_product = sum(
            math.floor(1024 * x) * math.floor(1024 * y) for x, y in zip(left, right)
        )
        return max(min(dot_product, 2**63 - 1), 1 - 2**63)

    return [
        (query_id, rank, neighbour_id, -neg_score)
        for query_id, vector in query_rows
        for rank, (neg_score, neighbour_id) in enumerate(
            sorted(
                (-score(vector, v), vec_id)
                for vec_id, v in candidate_rows
                if vec_id != query_id
            )[:k],
            1,
        )
    ]


def test_nearest_vectors_match_reference_sql(spark, corpus_dir):
    assert_matches_reference_sql(
        queries.nearest_vectors(spark, corpus_dir),
        statements.NEAREST_VECTORS_SQL,
        corpus_dir,
    )


def test_tie_breaking_is_consistent_across_tiles_and_merge_levels(spark, monkeypatch):
    monkeypatch.setattr(top_k, "TILE_COMPONENTS", 60)
    monkeypatch.setattr(top_k, "FAN_IN", 3)
    rng = random.Random(0)
    rows = [
        (i - 100, [float(rng.randint(-1, 1)) for _ in range(3)]) for i in range(400)
    ]
    actual = top_k.top_k(
        table(spark, rows[::8], SCHEMA), table(spark, rows, SCHEMA), k=7
    )
    assert_same_rows(actual, reference_top_k(rows[::8], rows, 7))


def test_handles_overflowing_ragged_duplicate_and_invalid_vectors(spark):
    valid = [
        (1, [2e6 + 1 / 1024, -0.3]),
        (2, [1e6 + 1 / 1024]),
        (3, []),
        (4, [-1e300, 1.0, 2.0]),
        (5, [0.5, 0.5]),
    ]
    invalid = [
        (None, [1.0]),
        (6, None),
        (7, [None]),
        (8, [math.nan]),
        (9, [1.0, -math.inf]),
    ]
    vectors = with_conflicting_columns(
        table(spark, [*valid, valid[-1], *invalid], SCHEMA)
    )
    assert_same_rows(
        top_k.top_k(vectors, vectors), reference_top_k(valid, [*valid, valid[-1]], 10)
    )


def test_query_without_other_candidates_returns_no_rows(spark):
    single_vector = table(spark, [(0, [1.0])], SCHEMA)
    assert top_k.top_k(single_vector, single_vector).collect() == []
