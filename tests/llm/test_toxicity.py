import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_prose,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tonesift.llm import queries, toxicity

EXAMPLE_SCHEMA = "text string, label int"


@pytest.fixture(scope="module")
def trained(spark) -> toxicity.ToxicityModel:
    # "zörgl" is an insult made up for the test.
    examples = [
        (generate_prose(seed, 40) + " zörgl" * (seed % 4 == 0), int(seed % 4 == 0))
        for seed in range(200)
    ]
    return toxicity.train(
        table(
            spark, [*examples, (None, 0), ("zörgl", None), ("zörgl", 7)], EXAMPLE_SCHEMA
        )
    )


def test_classifies_held_out_documents(spark, larger_dir):
    rows = {
        row.doc_id: row for row in queries.toxicity_scores(spark, larger_dir).collect()
    }
    assert rows.keys() == {
        doc["doc_id"] for doc in read_parquet_rows(larger_dir, "documents")
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in rows.values()
    )
    labelled = [
        (label["toxic"], rows[label["doc_id"]])
        for label in read_parquet_rows(larger_dir, "labels")
    ]
    clean, toxic = (
        [row.predicted for target, row in labelled if row.held_out and target == label]
        for label in (0, 1)
    )
    assert np.mean(clean) < 0.03 and np.mean(toxic) > 0.6


def test_held_out_labels_do_not_affect_scores(spark, corpus_dir, tmp_path):
    labels = read_parquet_rows(corpus_dir, "labels")
    relabelled = [
        row | {"toxic": 1} if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0 else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(relabelled), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{corpus_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    before = queries.toxicity_scores(spark, corpus_dir).select("doc_id", "score")
    after = queries.toxicity_scores(spark, str(tmp_path)).select("doc_id", "score")
    assert dict(after.collect()) == pytest.approx(dict(before.collect()), abs=1e-6)


def test_detects_insult_regardless_of_case_or_position_in_long_text(spark, trained):
    padding = "x" * (2**17 - 4)
    texts = [
        generate_prose(900, 40),
        f"{generate_prose(900, 40)} ZÖRGL",
        f"{padding} zörgl",
        f"{padding * 3} zörgl",
        "xxxxxxxx zörgl",
    ]
    texts += EDGE_CASE_TEXTS
    rows = (
        toxicity.with_toxicity(create_docs_df(spark, texts), trained)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in rows] == [0, 1, 1, 1, 1] + [0] * len(
        EDGE_CASE_TEXTS
    )
    assert rows[2].score == rows[3].score == rows[4].score


def test_preserves_duplicate_rows_null_ids_and_conflicting_columns(spark, trained):
    docs = with_conflicting_columns(
        table(spark, [(1, "zörgl"), (1, "zörgl"), (None, None)])
    )
    rows = (
        toxicity.with_toxicity(docs, trained)
        .select("doc_id", "predicted", "label")
        .collect()
    )
    assert rows == [(1, 1, "mine"), (1, 1, "mine"), (None, 0, "mine")]


@pytest.mark.parametrize(
    "labels, share", [([], 1 / 3), ([0, 0], 1 / 5), ([1, 1], 3 / 5)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, share):
    model = toxicity.train(
        table(spark, [("text", label) for label in labels], EXAMPLE_SCHEMA)
    )
    assert toxicity.with_toxicity(
        create_docs_df(spark, ["text"]), model
    ).first().score == pytest.approx(share)
