"""Word segmentation for live comments: join compound words with underscores to match the training reviews.

The compound table grows with the corpus, so lookups use joins instead of an in-memory dictionary.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    array_size,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    inline,
    isnull,
    lit,
    octet_length,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tonesift.functions import text
from tonesift.operators.groups import salted_join
from tonesift.sources.scratch import materialize

# Compound tables up to this size are broadcast. Larger ones use salted joins, since word pairs are skewed.
MAX_BROADCAST_BYTES = 2**25
_BYTES_PER_ROW = 48


def learn_compounds(reviews: DataFrame, output: str) -> None:
    """Write the distinct compounds in ``comment`` (two or more non-empty parts joined by ``_``) to a new folder."""
    words = reviews.select(explode(text.words(col("comment"))).alias("compound"))
    words.filter(
        col("compound").rlike(r"\A[^_]++(?:_[^_]++)++\z")
    ).distinct().write.parquet(output)


def load_compounds(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("compound string").parquet(path)


def segment(df: DataFrame, keys: list[str], compounds: DataFrame) -> DataFrame:
    """Add ``segmented`` (``comment`` with its compounds joined) and ``n_joined``. ``keys`` must form a unique key.

    Uses greedy left-to-right longest matching. Whitespace inside a compound is replaced with an
    underscore; all other text is unchanged.
    """
    df = materialize(df, "unsegmented")
    candidates = _find_candidate_spans(df, keys, compounds).groupBy(*keys)
    longest_first = sort_array(collect_list(struct("start", -col("stop"), "stop")))
    spans = candidates.agg(_select_leftmost_spans(longest_first).alias("_runs"))
    output_cols = {
        "segmented": when(isnull("_runs"), col("comment")).otherwise(
            _join_compound_words(col("comment"), col("_runs"))
        ),
        "n_joined": zeroifnull(array_size("_runs")),
    }
    return df.join(spans, keys, "left").withColumns(output_cols).drop("_runs")


def _find_candidate_spans(
    df: DataFrame, keys: list[str], compounds: DataFrame
) -> DataFrame:
    """Find every word span ``[start, stop)`` that matches a compound.

    Bigrams are first joined to the lengths of the compounds they prefix, so only those lengths are checked.
    """
    n_bytes = compounds.agg(
        zeroifnull(F.sum(octet_length("compound") + _BYTES_PER_ROW))
    ).first()[0]

    def join_lookup(
        positions_df: DataFrame, lookup_df: DataFrame, join_key: str
    ) -> DataFrame:
        if n_bytes <= MAX_BROADCAST_BYTES:
            return positions_df.join(broadcast(lookup_df), join_key)
        return salted_join(positions_df, lookup_df, [join_key], *keys, "start")

    parts = split("compound", "_")
    words = df.select(*keys, text.words(col("comment")).alias("words"))
    prefixes = compounds.select(
        xxhash64(parts[0], parts[1]).alias("head"), size(parts).alias("length")
    ).distinct()
    bigrams = words.select(*keys, "words", posexplode("words").alias("start", "word"))
    bigrams = bigrams.select(
        *keys, "start", xxhash64("word", get("words", col("start") + 1)).alias("head")
    )
    candidate = struct("start", "length")
    candidates = (
        join_lookup(bigrams, prefixes, "head")
        .groupBy(*keys)
        .agg(collect_list(candidate).alias("trials"))
    )
    ngrams = (
        words.join(candidates, keys)
        .select(*keys, "words", inline("trials"))
        .withColumn("run", F.slice("words", col("start") + 1, "length"))
        .withColumns(
            {"stop": col("start") + size("run"), "spaced": array_join("run", " ")}
        )
        .select(*keys, "start", "stop", "spaced")
    )
    return join_lookup(
        ngrams, compounds.select(array_join(parts, " ").alias("spaced")), "spaced"
    )


def _select_leftmost_spans(candidates: Column) -> Column:
    def append_if_disjoint(acc: Column, span: Column) -> Column:
        is_disjoint = span["start"] >= zeroifnull(try_element_at(acc, lit(-1))["stop"])
        return when(
            is_disjoint, array_append(acc, struct(span["start"], span["stop"]))
        ).otherwise(acc)

    return aggregate(
        candidates,
        array().cast("array<struct<start: int, stop: int>>"),
        append_if_disjoint,
    )


def _join_compound_words(comment: Column, spans: Column) -> Column:
    def build_span_mask(span: Column, index: Column) -> Column:
        n_unchanged = span["start"] + 1 - zeroifnull(get(spans, index - 1)["stop"])
        n_continuations = span["stop"] - span["start"] - 1
        return concat(
            array_repeat(lit(False), n_unchanged),
            array_repeat(lit(True), n_continuations),
        )

    def format_token(token: Column, is_continuation: Column) -> Column:
        return when(
            is_continuation, concat(lit("_"), text.strip_text(token))
        ).otherwise(token)

    continuation_mask = flatten(transform(spans, build_span_mask))
    return array_join(
        zip_with(text.words_with_whitespace(comment), continuation_mask, format_token),
        "",
    )
