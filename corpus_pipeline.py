"""From raw documents to packed training sequences: filter, deduplicate twice, mix and pack.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

Each stage consumes the output of the previous stage, and all but the last preserve the input
columns, whatever they are. Every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, crc32, explode, length, lit, when

from tonesift.llm import mixing, packing, quality_rules, simhash, substrings
from tonesift.llm.encoding import read_tokenizer_definition
from tonesift.llm.frames import unwrap_rows, wrap_rows
from tonesift.llm.queries import END_ID, PACKING_TOKENIZER, SOURCE_WEIGHTS
from tonesift.llm.words import WORD_PATTERN, count_words
from tonesift.session import build_session
from tonesift.sources.scratch import materialize, workspace
from tonesift.sources.tables import spread, table_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule, including those with null or empty text."""
    return unwrap_rows(
        quality_rules.with_quality_metrics(
            _select_operator_inputs(docs, "text")
        ).filter("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact and near duplicates."""
    return simhash.drop_near_duplicates(spread(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages and drop documents that lose all their words. Rows with null text are kept."""
    deduped_df = substrings.remove_duplicate_substrings(
        _select_operator_inputs(spread(docs), "doc_id", "text")
    )
    is_shortened = col("n_removed") > 0
    updated_columns = {"text": col("text")}
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        updated_columns["n_chars"] = when(is_shortened, length("text")).otherwise(
            col("row.n_chars")
        )
    return unwrap_rows(
        deduped_df.filter(~is_shortened | col("text").rlike(WORD_PATTERN)),
        **updated_columns
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting zero to three copies of each document. Null counts as its own source."""
    weights = mixing.round_robin_weights(docs, SOURCE_WEIGHTS)
    mix_df = mixing.with_copy_counts(
        _select_operator_inputs(docs, "doc_id", "source", "text"),
        count_words("text"),
        weights,
    )
    return unwrap_rows(
        mix_df.select("row", explode(array_repeat(lit(0), col("copies").cast("int"))))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per segment with its token ids and placement. Copies of a document are packed independently."""
    segments = packing.tokenize_and_split(
        spread(docs), read_tokenizer_definition(PACKING_TOKENIZER), END_ID
    )
    return packing.with_placements(segments.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output for the next."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    with workspace(spark, "corpus") as store:
        for _, stage in STAGES[:-1]:
            docs = store(stage(spark, docs, sf_dir))
        name, stage = STAGES[-1]
        return materialize(stage(spark, docs, sf_dir), name)


def _select_operator_inputs(docs: DataFrame, *column_names: str) -> DataFrame:
    """Select an operator's input columns, and nest the original row so that output columns cannot overwrite it."""
    return wrap_rows(docs, **{name: col(name) for name in column_names})


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
