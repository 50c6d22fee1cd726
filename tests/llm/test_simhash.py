import random

import numpy as np
import pytest
import xxhash

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    generate_prose,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tonesift.llm import components, queries, simhash
from tonesift.sources.scratch import workspace


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_component_ids(
    fingerprints: np.ndarray, labels: np.ndarray, distance: int
) -> list[int]:
    adjacency = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= distance
    )
    while (
        (min_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def test_components_match_pairwise_reference(spark, corpus_dir):
    ids, texts = zip(
        *(
            (doc["doc_id"], doc["text"])
            for doc in read_parquet_rows(corpus_dir, "documents")
        )
    )
    fingerprints = [reference_fingerprint(text) for text in texts]
    component_ids = reference_component_ids(
        np.array(fingerprints, np.uint64), np.array(ids), 4
    )
    expected = zip(
        ids, (f"{fingerprint:016x}" for fingerprint in fingerprints), component_ids
    )
    assert_same_rows(queries.simhash_components(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "distance, bucket_variants", [(4, 2**20), (3, 2**20), (1, 2**20), (4, 1500), (2, 1)]
)
def test_links_fingerprints_within_hamming_distance_for_any_bucket_size(
    spark, monkeypatch, distance, bucket_variants
):
    monkeypatch.setattr(simhash, "MAX_BUCKET_VARIANTS", bucket_variants)
    rng, walk = random.Random(distance), [0]
    for _ in range(300):
        walk.append(
            walk[-1]
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
        )
    nodes = np.unique(np.array(walk, np.uint64)).view(np.int64)
    with workspace(spark, "test") as store:
        fingerprints = table(
            spark, [(node,) for node in nodes.tolist()], "fingerprint long"
        )
        roots = dict(simhash.fingerprint_roots(fingerprints, distance, store).collect())
    assert [
        roots.get(node, node) for node in nodes.tolist()
    ] == reference_component_ids(nodes, nodes, distance)


def test_long_chain_and_large_star_each_form_one_component(spark):
    chain = random.Random(0).sample(range(64), 64)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (5000, leaf) for leaf in range(1000, 3000)
    ]
    with workspace(spark, "test") as store:
        roots = components.find_component_roots(
            table(spark, edges, "node long, root long"), store
        ).collect()
    assert sorted(roots) == [(node, 0) for node in range(1, 64)] + [
        (node, 1000) for node in [*range(1001, 3000), 5000]
    ]


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    first, second, third = (generate_prose(seed, 3000) for seed in range(3))
    rows = [
        (7, first),
        (3, first.upper() + " more"),
        (None, first),
        (5, second),
        (5, second),
        (None, third),
    ]
    docs = with_conflicting_columns(
        table(spark, [*rows, (9, None), (8, ""), (3, "unlike any other text")])
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [rows[1], rows[3], rows[5], (8, ""), (3, "unlike any other text")]
    assert_same_rows(
        deduplicated.select("doc_id", "text", "member"),
        [(*row, "mine") for row in expected],
    )


def test_near_duplicates_preserves_duplicate_rows_and_null_ids(spark):
    docs = with_conflicting_columns(
        table(spark, [(2, "a"), (2, "a"), (None, "A"), (None, "b")])
    )
    assert_same_rows(
        simhash.near_duplicates(docs).drop("fingerprint"),
        [(2, 2), (2, 2), (None, 2), (None, None)],
    )


def test_drop_near_duplicates_shuffles_text_once(spark, generated_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    simhash.drop_near_duplicates(
        session.read.parquet(f"{generated_dir}/documents.parquet")
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 2
