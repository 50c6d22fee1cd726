"""Queries that run each operator with its production settings on the full tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from tonesift.llm import (
    licenses,
    mixing,
    packing,
    perplexity,
    quality_rules,
    simhash,
    substrings,
    tokens,
    top_k,
    toxicity,
)
from tonesift.llm.encoding import read_tokenizer_definition
from tonesift.llm.frames import broadcast_if_small
from tonesift.llm.license_templates import BASE_PHRASES
from tonesift.llm.words import count_words, split_words
from tonesift.sources.scratch import materialize
from tonesift.sources.tables import spread, table_path

NUM_FOLDS = 5
SOURCE_WEIGHTS = (5, 2, 1)
PACKING_TOKENIZER, END_ID = "word_bpe_49k.json", 2
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
QUERY_ID_MODULUS = 100


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, excluding the ``held_out`` fold (one of five) from training."""
    held_out = crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0
    docs = _read_documents(spark, sf_dir)
    labels = (
        _table(spark, sf_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col("toxic").alias("label"))
    )
    model = toxicity.train(docs.join(broadcast_if_small(labels), "doc_id"))
    return toxicity.with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mix, with round-robin source weights 5, 2, 1."""
    sizes = _table(spark, sf_dir, "documents").select(
        "doc_id", "source", count_words("text").alias("size")
    )
    sizes = materialize(sizes, "sizes")
    mix = mixing.with_copy_counts(
        sizes, col("size"), mixing.round_robin_weights(sizes, SOURCE_WEIGHTS)
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def perplexity_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score perplexity with a model trained on all documents labelled good; mark the best 90% per language as kept."""
    docs = _read_documents(spark, sf_dir, "lang")
    high_quality_ids = (
        _table(spark, sf_dir, "labels").filter(col("quality") == 1).select("doc_id")
    )
    model = perplexity.train(
        docs.join(broadcast_if_small(high_quality_ids), "doc_id", "left_semi")
    )
    scored = perplexity.with_language_threshold(
        perplexity.with_perplexity(docs, model).drop("text")
    )
    return scored.select("doc_id", "lang", "perplexity", "threshold", "kept")


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate component."""
    components = simhash.near_duplicates(_read_documents(spark, sf_dir))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's detected licences and the match positions of the three base phrases."""
    base_spans = F.filter("spans", lambda span: span["template"] < len(BASE_PHRASES))
    return licenses.with_licenses(_read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["first_word"]).alias("first_word"),
        array_max(base_spans["first_word"]).alias("last_word"),
        _join_sorted_distinct(base_spans["label"]).alias("base_labels"),
        _join_sorted_distinct(col("licenses")).alias("labels"),
        col("coverage").alias("score"),
    )


def quality_rule_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and failed rules."""
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in quality_rules.BASE_RULES])
    )
    return quality_rules.with_quality_metrics(
        _table(spark, sf_dir, "documents")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        _join_sorted_distinct(col("failed_rules")).alias("failed_rules"),
    )


def packed_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document segment's placement in 4,096-token sequences, with a checksum instead of its token ids."""
    segments = packing.tokenize_and_split(
        _read_documents(spark, sf_dir),
        read_tokenizer_definition(PACKING_TOKENIZER),
        END_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.with_placements(
        segments.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each vector whose id is divisible by 100."""
    vectors = _table(spark, sf_dir, "embeddings")
    return top_k.top_k(vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0), vectors)


def substring_dedup_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document counts of words removed by substring deduplication, with a digest of the remaining words."""
    deduped = substrings.remove_duplicate_substrings(
        _read_documents(spark, sf_dir)
    ).withColumn("kept", split_words("text"))
    digest = sha2(array_join("kept", " "), 256).alias("kept_sha256")
    return deduped.select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        digest,
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    counts = tokens.with_token_counts(
        _read_documents(spark, sf_dir), read_tokenizer_definition(COUNTING_TOKENIZER)
    )
    n_bytes = zeroifnull(octet_length("text")).cast("long").alias("n_bytes")
    return counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def _read_documents(spark: SparkSession, sf_dir: str, *more: str) -> DataFrame:
    return spread(_table(spark, sf_dir, "documents").select("doc_id", "text", *more))


def _join_sorted_distinct(names: Column) -> Column:
    return array_join(sort_array(array_distinct(names)), ",")
