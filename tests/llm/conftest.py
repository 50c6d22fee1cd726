import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose


@pytest.fixture(scope="session")
def corpus_dir(generated_dir, tmp_path_factory) -> str:
    """Copy the generated tables and append edge cases: nulls, unusual or very long texts, and invalid vectors."""
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 20_000), "la " * 3000, "x" * 70_000]
    vectors = [
        None,
        [None] * 64,
        [math.nan] * 64,
        [math.inf] * 64,
        [0.0] * 64,
        [0.25] * 64,
        [0.25] * 64,
    ]
    extra_rows = {
        "documents": [
            {"doc_id": 10_000 + i, "text": text, "source": "tiny" if i < 5 else None}
            for i, text in enumerate(texts)
        ],
        "labels": [
            {"doc_id": 10_000, "quality": 1, "toxic": 0},
            {"doc_id": 10_001},
            {"doc_id": -1, "toxic": 1},
        ],
        "embeddings": [
            {"vec_id": 10_000 + 100 * i, "embedding": vector}
            for i, vector in enumerate(vectors)
        ],
    }
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in extra_rows.items():
        base_table = pq.read_table(f"{generated_dir}/{name}.parquet")
        pq.write_table(
            pa.concat_tables(
                [base_table, pa.Table.from_pylist(rows, base_table.schema)]
            ),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def no_corpus_dir(generated_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("no-corpus")
    for name in ("documents", "labels", "embeddings"):
        pq.write_table(
            pq.read_table(f"{generated_dir}/{name}.parquet")[:0],
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
