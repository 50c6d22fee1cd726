"""Small test corpora and helpers. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows, collect_rows
from tonesift.sources.tables import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "\nTwo  WORDS\n",
    "no\u00a0break and\u2003wide spaces \u00a0\u3000 x\x1cy \x85z",
    "ÀÉ İstanbul ΟΔΟΣ e\u0301 \u0301x 漢字 😀😀 nul\x00byte",
    "it's we'll  <|endoftext|> 12345   <|endoftext|><|startoftext|>'re",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """row key salt salts draw size weight target copies epochs threshold source_size range member first place
    owner removed n_removed spans scan fingerprint score predicted kept n_words n_tokens failed_rules perplexity
    level language cut licenses coverage length start offset rank lot pieces ids col sequence_id label""".split()


def generate_prose(seed: int, n_words: int, n_known: int = 5000) -> str:
    """Generate random text with enough stop words to resemble prose."""
    rng = random.Random(seed)
    return " ".join(
        "the" if i % 7 == 3 else f"word{rng.randrange(n_known)}" for i in range(n_words)
    )


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_small_df(spark, schema, rows).coalesce(3)


def create_docs_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(spark, list(enumerate(texts)))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(lit("mine").alias(name) for name in [*CONFLICTING_COLUMNS, "a.b c"])
    )


def words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def read_parquet_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def assert_matches_reference_sql(
    result_df: DataFrame, statement: str, data_dir: str
) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(statement))
    actual = result_df.toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected))
