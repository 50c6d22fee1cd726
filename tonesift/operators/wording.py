"""Word and phrase analysis of classifier predictions, and input length statistics."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    pmod,
    posexplode_outer,
    rint,
    size,
    struct,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tonesift.functions import text
from tonesift.functions.scores import TIE_DECIMALS, sigmoid
from tonesift.functions.tokens import (
    NUM_SPECIAL_TOKENS,
    count_token,
    is_truncated,
    unpadded_length,
)
from tonesift.models.pooled import PooledModel
from tonesift.models.subwords import SubwordTokenizer
from tonesift.operators.groups import top_per_group
from tonesift.operators.inference import share, with_token_ids

# Leave-one-out scoring needs a vector per word, so batches are processed in slices to limit memory use.
_TEXTS_PER_BATCH = 500

# Hash buckets per potentially frequent phrase, enough that rare phrases alone do not make a bucket frequent.
_BUCKETS_PER_FREQUENT_PHRASE = 8


def most_influential_word(
    df: DataFrame, text_col: str, model: PooledModel
) -> DataFrame:
    """Find the word in each text whose removal changes ``p1`` most, breaking ties by earliest position.

    Adds ``p1``, ``word_no``, ``word`` and the signed ``effect``, and drops texts without words.
    Runs in time linear in the text length and needs no shuffle.
    """
    broadcast_model = share(df, model)

    @arrow_udf("whole double, without array<double>")
    def margins(words: pa.Array) -> pa.Array:
        offsets = range(0, len(words), _TEXTS_PER_BATCH)
        return pa.concat_arrays(
            [
                _margins(broadcast_model.value, words.slice(offset, _TEXTS_PER_BATCH))
                for offset in offsets
            ]
        )

    magnitudes = transform(
        "_effects", lambda effect: rint(F.abs(effect) * 10**TIE_DECIMALS)
    )
    return (
        df.withColumn("_words", text.words(coalesce(text_col, lit(""))))
        .withColumn("_margins", margins.asNondeterministic()("_words"))
        .filter(size("_margins.without") > 0)
        .withColumn("p1", sigmoid(col("_margins.whole")))
        .withColumn(
            "_effects",
            transform("_margins.without", lambda margin: col("p1") - sigmoid(margin)),
        )
        .withColumn("_strengths", magnitudes)
        .withColumn(
            "word_no",
            (array_position("_strengths", array_max("_strengths")) - 1).cast("int"),
        )
        .withColumns(
            {"word": get("_words", "word_no"), "effect": get("_effects", "word_no")}
        )
        .drop("_words", "_margins", "_effects", "_strengths")
    )


def _margins(model: PooledModel, words: pa.ListArray) -> pa.StructArray:
    """Compute the logit margin (class 1 minus class 0) for each ``whole`` text and ``without`` each word."""
    full_margins = np.diff(
        model.logits(model.tokenizer.encode(pc.binary_join(words, " ")))
    ).ravel()
    leave_one_out_margins = np.diff(model.logits_without_each_word(words)).ravel()
    margins_by_text = pa.ListArray.from_arrays(
        pc.subtract(words.offsets, words.offsets[0]), leave_one_out_margins
    )
    return pa.StructArray.from_arrays(
        [pa.array(full_margins), margins_by_text], ["whole", "without"]
    )


def class_words(scored_df: DataFrame, k: int = 30, smoothing: int = 10) -> DataFrame:
    """Return the ``k`` most distinctive words per predicted class, by smoothed ratio of message counts."""
    word_counts_df = (
        scored_df.select(
            "prediction",
            explode(array_distinct(text.words(col("comment")))).alias("word"),
        )
        .groupBy("word")
        .agg(
            *(
                count_if(col("prediction") == label).alias(f"n_{label}")
                for label in (0, 1)
            )
        )
    )
    class_counts = [
        struct(
            lit(label).alias("prediction"),
            col(f"n_{label}").alias("n_in"),
            col(f"n_{1 - label}").alias("n_out"),
        )
        for label in (0, 1)
    ]
    candidates_df = (
        word_counts_df.select("word", inline(array(*class_counts)))
        .filter(col("n_in") > 0)
        .withColumn("ratio", (col("n_in") + smoothing) / (col("n_out") + smoothing))
    )
    ranked_df = top_per_group(candidates_df, ["prediction"], [desc("ratio"), "word"], k)
    return ranked_df.select("prediction", "place", "word", "n_in", "n_out", "ratio")


def frequent_phrases(scored_df: DataFrame, min_share: float = 0.0005) -> DataFrame:
    """Return the bigrams that make up at least ``min_share`` of all bigrams in each predicted class.

    Uses the PCY algorithm (Park, Chen and Yu, 1995) to get exact counts without shuffling most rare
    bigrams. The first pass counts a fixed number of hash buckets. A frequent bigram must hash to a
    frequent bucket, so the second pass counts only the bigrams in those buckets.
    """
    n_buckets = math.ceil(_BUCKETS_PER_FREQUENT_PHRASE / min_share)
    bigrams_df = (
        scored_df.select("prediction", text.words(col("comment")).alias("words"))
        .select("*", posexplode_outer("words").alias("word_no", "word"))
        .withColumn("next_word", get("words", col("word_no") + 1))
        .filter(isnotnull("next_word"))
        .withColumn(
            "bucket", pmod(xxhash64("word", "next_word"), lit(n_buckets)).cast("int")
        )
    )
    frequent_buckets_df = (
        bigrams_df.groupBy("prediction", "bucket")
        .count()
        .withColumn("n_phrases", F.sum("count").over(Window.partitionBy("prediction")))
        .filter(col("count") / col("n_phrases") >= min_share)
    )
    # Each class has at most 1 / min_share frequent buckets, which bounds the broadcast size.
    return (
        bigrams_df.join(broadcast(frequent_buckets_df), ["prediction", "bucket"])
        .groupBy(
            "prediction",
            concat_ws(" ", "word", "next_word").alias("phrase"),
            "n_phrases",
        )
        .agg(count("*").alias("n_estimate"))
        .filter(col("n_estimate") / col("n_phrases") >= min_share)
    )


def vocabulary_gaps(
    comments_df: DataFrame, tokenizer: SubwordTokenizer, k: int = 100
) -> DataFrame:
    """Return the top ``k`` words with unknown tokens, by message count. Each distinct word is tokenized once."""
    words_df = comments_df.select(
        explode(array_distinct(text.words(col("comment")))).alias("word")
    )
    tokenized_df = with_token_ids(
        words_df.groupBy("word").agg(count("*").alias("n_messages")), "word", tokenizer
    )
    n_unknown = count_token(col("token_ids"), tokenizer.unknown_id)
    return (
        tokenized_df.select(
            "word",
            "n_messages",
            size("token_ids").alias("n_tokens"),
            n_unknown.alias("n_unknown"),
        )
        .filter(col("n_unknown") > 0)
        .orderBy(desc("n_messages"), "word")
        .limit(k)
    )


def token_budget(
    lengths_df: DataFrame, widths: Sequence[int] = (32, 64, 128, 256)
) -> DataFrame:
    """Compute truncation and padding statistics for each input width from the ``n_tokens`` column."""
    n_tokens = col("n_tokens")
    n_comments = count("n_tokens")

    def summarize_width(width: int) -> Column:
        tokens_used = zeroifnull(F.sum(unpadded_length(n_tokens, width)))
        tokens_kept = tokens_used - NUM_SPECIAL_TOKENS * n_comments
        return struct(
            lit(width).alias("width"),
            n_comments.alias("n_comments"),
            count_if(is_truncated(n_tokens, width)).alias("n_truncated"),
            tokens_kept.alias("tokens_kept"),
            (zeroifnull(F.sum(n_tokens)) - tokens_kept).alias("tokens_lost"),
            try_divide(width * n_comments - tokens_used, width * n_comments).alias(
                "padding_share"
            ),
        )

    return lengths_df.agg(array(*map(summarize_width, widths)).alias("budgets")).select(
        inline("budgets")
    )
