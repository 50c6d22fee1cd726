"""Reports on classified traffic. Unless noted, inputs have one row per message, with ``msg_day`` and scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    get,
    grouping,
    inline,
    isnotnull,
    least,
    lit,
    log,
    min_by,
    percentile_approx,
    sequence,
    signum,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tonesift.functions.scores import (
    DEFAULT_THRESHOLD,
    TIE_DECIMALS,
    score_bin,
    threshold_label,
)
from tonesift.operators.groups import top_distinct_per_group, top_per_group
from tonesift.operators.messages import MESSAGE_KEY
from tonesift.sources.scratch import materialize
from tonesift.sources.tables import create_small_df

NO_BOARD = "(none)"


def model_disagreement(
    messages_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Summarize daily score and label differences between ``old_p1`` and ``new_p1``."""
    old_p1, new_p1 = col("old_p1"), col("new_p1")
    label_diff = threshold_label(new_p1, threshold) - threshold_label(old_p1, threshold)
    return (
        messages_df.filter(old_p1.isNotNull() & new_p1.isNotNull())
        .groupBy("msg_day")
        .agg(
            F.count("*").alias("n_scored"),
            count_if(label_diff > 0).alias("n_up"),
            count_if(label_diff < 0).alias("n_down"),
            avg(F.abs(new_p1 - old_p1)).alias("mean_shift"),
            F.max(F.abs(new_p1 - old_p1)).alias("max_shift"),
            (count_if(label_diff == 0) / F.count("*")).alias("agreement"),
        )
    )


def borderline_messages(
    scored_df: DataFrame, k: int = 20, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the ``k`` messages per day with scores closest to the threshold. Duplicate rows count once."""
    detail_cols = [*MESSAGE_KEY, "comment", "p1", "prediction"]
    distance = F.round(F.abs(col("p1") - threshold), TIE_DECIMALS)
    ranked_df = top_distinct_per_group(
        scored_df.select("msg_day", *detail_cols),
        ["msg_day"],
        [distance, *MESSAGE_KEY],
        k,
    )
    return ranked_df.select("msg_day", "place", *detail_cols)


def stratified_sample(scored_df: DataFrame, k: int = 20, seed: int = 0) -> DataFrame:
    """Sample up to ``k`` messages per day and class, adding ``draw_no`` and the sampling ``weight``.

    Messages are ordered by a seeded hash of the message key, so the sample is independent of row
    order and partitioning. Duplicate rows count once.
    """
    strata = ["msg_day", "prediction"]
    n_messages = count_distinct(*MESSAGE_KEY)
    messages_df = materialize(
        scored_df.select(*strata, *MESSAGE_KEY, "comment"), "sample-frame"
    )
    weights_df = messages_df.groupBy(*strata).agg(
        (n_messages / least(n_messages, lit(k))).alias("weight")
    )
    hash_order = [xxhash64(lit(seed), *MESSAGE_KEY), *MESSAGE_KEY]
    sample_df = top_distinct_per_group(messages_df, strata, hash_order, k, "draw_no")
    return sample_df.join(weights_df, strata).select(
        *strata, "draw_no", "weight", *MESSAGE_KEY, "comment"
    )


def score_quantiles(
    scored_df: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate daily score percentiles, with a relative rank error of at most 1/``accuracy``."""
    estimates = percentile_approx("p1", [pct / 100 for pct in percentiles], accuracy)
    return (
        scored_df.groupBy("msg_day")
        .agg(
            F.count("*").alias("n_scored"),
            lit(list(percentiles)).alias("pct"),
            estimates.alias("p1"),
        )
        .select("msg_day", "n_scored", inline(arrays_zip("pct", "p1")))
        .select("msg_day", "pct", "n_scored", "p1")
    )


def score_drift(
    scored_df: DataFrame, baseline_df: DataFrame, n_bins: int = 10
) -> DataFrame:
    """Compute the population stability index (PSI) of each day's scores against ``baseline_df``."""
    n_scored = F.count("p1")
    shares = _smoothed_shares(col("p1"), n_bins).alias("shares")
    psi_terms = zip_with(
        "shares",
        "baseline_shares",
        lambda actual, expected: (actual - expected) * log(actual / expected),
    )
    return (
        scored_df.groupBy("msg_day")
        .agg(
            n_scored.alias("n_scored"), avg("prediction").alias("class1_share"), shares
        )
        .withColumn("baseline_shares", lit(baseline_df.agg(shares).first()["shares"]))
        .withColumn(
            "drift", aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term)
        )
        .drop("shares", "baseline_shares")
    )


def estimate_prevalence(
    scored_df: DataFrame, labelled_df: DataFrame, n_bins: int = 10
) -> DataFrame:
    """Estimate the daily share of class 1 by maximum likelihood, independently of the threshold.

    Each day's scores are modelled as a mixture of the per-``label`` score distributions in ``labelled_df``.
    The log-likelihood is concave in the share, so its maximum is found by bisection. If both labels are
    equally likely in all of the day's non-empty bins, the likelihood is flat and the estimate is null.
    """
    shares_by_label = (
        _smoothed_shares(when(col("label") == label, col("p1")), n_bins)
        for label in (1, 0)
    )
    bins = [
        (col("counts")[i], p_pos, p_neg)
        for i, (p_pos, p_neg) in enumerate(
            zip(*labelled_df.agg(*shares_by_label).first())
        )
    ]

    def bisection_step(share: Column, step: Column) -> Column:
        gradient = sum(
            count * (p_pos - p_neg) / (share * (p_pos - p_neg) + p_neg)
            for count, p_pos, p_neg in bins
        )
        return share + signum(gradient) * F.pow(0.5, step)

    estimate = F.round(
        aggregate(sequence(lit(2), lit(52)), lit(0.5), bisection_step), 12
    )
    n_informative = sum(count * int(p_pos != p_neg) for count, p_pos, p_neg in bins)
    counts = array(*_bin_counts(col("p1"), n_bins)).alias("counts")
    summary_aggs = F.count("p1").alias("n_scored"), avg("prediction").alias(
        "class1_share"
    )
    daily_df = scored_df.groupBy("msg_day").agg(*summary_aggs, counts)
    return daily_df.withColumn(
        "corrected_share", when(n_informative > 0, estimate)
    ).drop("counts")


def with_board(thread_stats_df: DataFrame, threads_df: DataFrame) -> DataFrame:
    """Add the ``board`` under which each row's ``thread`` was first listed, or ``(none)``.

    Aggregate by thread before calling this to avoid join skew from high-volume threads.
    """
    first_board = min_by("board", "thread_id").alias("board")
    boards_df = threads_df.groupBy(col("base_url").alias("thread")).agg(first_board)
    return thread_stats_df.join(boards_df, "thread", "left").fillna({"board": NO_BOARD})


def board_rollup(messages_df: DataFrame, threads_df: DataFrame) -> DataFrame:
    """Roll up message volume and class-1 share by board and day, by board, and overall."""
    thread_stats_df = messages_df.groupBy("thread", "msg_day").agg(
        F.count("*").alias("n_messages"),
        F.count("prediction").alias("n_scored"),
        count_class(1),
        F.sum("p1").alias("sum_p1"),
    )
    sum_aggs = [
        zeroifnull(F.sum(name)).alias(name)
        for name in thread_stats_df.drop("thread", "msg_day").columns
    ]
    grain = get(lit(["day", "board", "total"]), grouping("board") + grouping("msg_day"))
    rollup_df = (
        with_board(thread_stats_df, threads_df)
        .rollup("board", "msg_day")
        .agg(grain.alias("grain"), *sum_aggs)
    )
    # A rollup of empty input has no grand total row, so always union in an empty one.
    empty_total_df = create_small_df(
        messages_df.sparkSession, "grain string", [("total",)]
    )
    return (
        rollup_df.unionByName(empty_total_df, allowMissingColumns=True)
        .groupBy("grain", "board", "msg_day")
        .agg(*sum_aggs)
        .select(
            "grain",
            "board",
            "msg_day",
            "n_messages",
            (col("n_messages") - col("n_scored")).alias("n_failed"),
            "n_class1",
            try_divide("n_class1", "n_scored").alias("class1_share"),
            try_divide("sum_p1", "n_scored").alias("mean_p1"),
        )
    )


def top_negative_threads(
    comments_df: DataFrame, threads_df: DataFrame, k: int = 10, smoothing: int = 2
) -> DataFrame:
    """Return the ``k`` threads per board with the highest share of class-0 comments.

    A pseudocount of ``smoothing`` is added to each class so very small threads do not dominate.
    """
    thread_stats_df = (
        comments_df.filter(isnotnull("prediction"))
        .groupBy("thread_id")
        .agg(F.count("*").alias("n_scored"), count_class(0))
        .withColumn(
            "class0_share",
            (col("n_class0") + smoothing) / (col("n_scored") + 2 * smoothing),
        )
        .join(
            threads_df.select("thread_id", "board").fillna({"board": NO_BOARD}),
            "thread_id",
        )
    )
    order_by = [desc("class0_share"), desc("n_scored"), "thread_id"]
    ranked_df = top_per_group(thread_stats_df, ["board"], order_by, k)
    return ranked_df.select(
        "board", "place", "thread_id", "n_scored", "n_class0", "class0_share"
    )


def count_class(label: int) -> Column:
    """Count the rows predicted as ``label``, aliased as ``n_class0`` or ``n_class1``."""
    return count_if(col("prediction") == label).alias(f"n_class{label}")


def _bin_counts(p1: Column, n_bins: int) -> list[Column]:
    return [
        count_if(p1.isNotNull() & (score_bin(p1, n_bins) == bin_index))
        for bin_index in range(n_bins)
    ]


def _smoothed_shares(p1: Column, n_bins: int) -> Column:
    return array(
        *((count + 1) / (F.count(p1) + n_bins) for count in _bin_counts(p1, n_bins))
    )
