"""Model evaluation metrics for labelled reviews.

These operators take one row per model and file, with ``model_name``, ``split``, ``label``, ``p1``
and ``prediction``. Failed files have null scores and contribute only to the failure count.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    floor,
    isnotnull,
    isnull,
    max_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tonesift.functions.scores import (
    DEFAULT_THRESHOLD,
    TIE_DECIMALS,
    score_bin,
    threshold_label,
)
from tonesift.operators.corpus import TEST_SPLIT, TRAIN_SPLIT
from tonesift.operators.groups import top_per_group, with_preceding_aggregates
from tonesift.sources.scratch import materialize
from tonesift.sources.tables import create_small_df

THRESHOLD_DECIMALS = 6


def classification_metrics(scored: DataFrame) -> DataFrame:
    """Compute the confusion matrix, accuracy, and class 1 precision, recall and F1 per model and split."""
    confusion_cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    tp, fp, fn, tn = map(col, confusion_cells)
    counts = scored.groupBy("model_name", "split").agg(
        count_if(isnull("prediction")).alias("n_failed"),
        *(
            count_if((col("label") == label) & (col("prediction") == prediction)).alias(
                name
            )
            for name, (label, prediction) in confusion_cells.items()
        ),
    )
    return counts.withColumns(
        {
            "accuracy": try_divide(tp + tn, tp + fp + fn + tn),
            "precision1": try_divide(tp, tp + fp),
            "recall1": try_divide(tp, tp + fn),
            "f1": _f1(tp, fp, tp + fn),
        }
    )


def threshold_sweep(scored: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Compute confusion counts and rates per model for thresholds from 0 to 100 percent.

    Each file is counted once, at the highest threshold that classifies it as positive. The counts
    for each threshold are then a cumulative sum over at most 102 rows.
    """
    p1, pct = col("p1"), col("threshold_pct")
    nearest_pct = floor(p1 * 100 + 0.5).cast("int")
    max_positive_pct = when(p1 > nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    binned = _drop_null_scores(scored).select(
        "model_name", max_positive_pct.alias("threshold_pct"), "label"
    )
    padded = _with_grid(binned, model_names, "threshold_pct int", range(101))
    bin_counts = padded.groupBy("model_name", pct).agg(*_label_counts())
    model_window = Window.partitionBy("model_name")
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    return (
        bin_counts.withColumn(
            "tp", F.sum("n_pos").over(model_window.orderBy(pct.desc()))
        )
        .withColumn("fp", F.sum("n_neg").over(model_window.orderBy(pct.desc())))
        .withColumns(
            {
                "fn": F.sum("n_pos").over(model_window) - tp,
                "tn": F.sum("n_neg").over(model_window) - fp,
            }
        )
        .filter(pct >= 0)
        .drop("n_pos", "n_neg")
        .withColumn("precision1", try_divide(tp, tp + fp))
        .withColumn("recall1", try_divide(tp, tp + fn))
        .withColumn("false_alarm_rate", try_divide(fp, fp + tn))
    )


def tune_threshold(
    scored: DataFrame,
    model_names: Sequence[str],
    default_threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Select the threshold that maximizes training F1 for each model, and report its test F1.

    The candidates are 0 and every training score rounded to six decimals; ties go to the smallest.
    ``default_test_f1`` is the test F1 at ``default_threshold``, for comparison.
    """
    threshold = col("threshold")
    rounded_scores = _drop_null_scores(scored).withColumn(
        "threshold", F.round("p1", THRESHOLD_DECIMALS)
    )
    count_conditions = {
        f"{split}_{label}": (col("split") == split) & (col("label") == label)
        for split in (TRAIN_SPLIT, TEST_SPLIT)
        for label in (0, 1)
    }
    score_counts = materialize(
        _with_grid(
            rounded_scores, model_names, "threshold double", [0.0, default_threshold]
        )
        .groupBy("model_name", threshold)
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        ),
        "score-levels",
    )
    totals = score_counts.groupBy("model_name").agg(
        *(F.sum(name).alias(f"all_{name}") for name in count_conditions)
    )
    counts_above = _with_counts_above(
        score_counts, ["model_name"], "threshold", list(count_conditions)
    )
    # The totals are safe to broadcast: one row per model.
    curve = counts_above.join(broadcast(totals), "model_name")

    train_f1, test_f1 = (
        zeroifnull(
            _f1(col(f"{split}_1_above"), col(f"{split}_0_above"), col(f"all_{split}_1"))
        )
        for split in (TRAIN_SPLIT, TEST_SPLIT)
    )
    is_candidate = (threshold == 0) | (
        col(f"{TRAIN_SPLIT}_0") + col(f"{TRAIN_SPLIT}_1") > 0
    )
    threshold_metrics = struct(
        threshold, train_f1.alias("train_f1"), test_f1.alias("test_f1")
    )
    return (
        curve.groupBy("model_name")
        .agg(
            max_by(
                threshold_metrics, when(is_candidate, struct(train_f1, -threshold))
            ).alias("best"),
            F.max(when(threshold == default_threshold, test_f1)).alias(
                "default_test_f1"
            ),
        )
        .select("model_name", "best.*", "default_test_f1")
    )


def ranking_metrics(scored: DataFrame) -> DataFrame:
    """Compute exact ROC AUC and average precision per model and split.

    Both are derived from per-label counts of files above each distinct score, which avoids
    pairwise comparisons.
    """
    keys = ["model_name", "split"]
    counts = (
        _drop_null_scores(scored)
        .groupBy(*keys, F.round("p1", TIE_DECIMALS).alias("p1"))
        .agg(*_label_counts())
    )
    curve = _with_counts_above(
        materialize(counts, "score-levels"), keys, "p1", ["n_pos", "n_neg"]
    )
    pos, neg, pos_above, neg_above = map(
        col, ("n_pos", "n_neg", "n_pos_above", "n_neg_above")
    )
    precision = (pos_above + pos) / (pos_above + pos + neg_above + neg)
    concordant_pairs = F.sum(neg * (pos_above + pos / 2))
    return curve.groupBy(*keys).agg(
        F.sum(pos).alias("n_pos"),
        F.sum(neg).alias("n_neg"),
        try_divide(concordant_pairs, F.sum(pos).cast("double") * F.sum(neg)).alias(
            "roc_auc"
        ),
        try_divide(F.sum(pos * precision), F.sum(pos)).alias("average_precision"),
    )


def calibration_bins(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute the mean score, observed positive rate and Brier score per model and non-empty score bin."""
    error = col("p1") - col("label")
    return (
        _drop_null_scores(scored)
        .groupBy("model_name", score_bin(col("p1"), n_bins).alias("bin_no"))
        .agg(
            count("*").alias("n_files"),
            avg("p1").alias("mean_p1"),
            avg("label").alias("pos_share"),
            avg(error * error).alias("brier"),
        )
    )


def worst_errors(scored: DataFrame, k: int = 50) -> DataFrame:
    """Return the ``k`` most confident misclassifications per model and label."""
    p1 = F.round("p1", TIE_DECIMALS)
    confidence_order = [when(col("label") == 0, -p1).otherwise(p1), "file_path"]
    misclassified = scored.filter(col("prediction") != col("label"))
    return top_per_group(misclassified, ["model_name", "label"], confidence_order, k)


def accuracy_interval(
    predictions: DataFrame,
    baseline_col: str,
    candidate_col: str,
    confidence: float = 0.95,
    n_resamples: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Compute paired bootstrap confidence intervals for two models' accuracies and their difference.

    ``baseline_col`` and ``candidate_col`` name the prediction columns to compare with ``label``.
    The metrics depend only on which models classified each file correctly, so Spark counts those
    four outcomes and each resample is a single multinomial draw from the counts.
    """
    outcomes = [(False, False), (False, True), (True, False), (True, True)]
    old_correct, new_correct = (
        col(name) == col("label") for name in (baseline_col, candidate_col)
    )
    counts = predictions.agg(
        *(
            count_if((old_correct == old) & (new_correct == new))
            for old, new in outcomes
        )
    ).first()
    n_files, rows = sum(counts), []
    if n_files:
        resamples = np.random.default_rng(seed).multinomial(
            n_files, np.divide(counts, n_files), n_resamples
        )
        old, new = np.array(outcomes, dtype=int).T
        metrics = {
            baseline_col: old,
            candidate_col: new,
            f"{candidate_col}_minus_{baseline_col}": new - old,
        }
        for metric, values in metrics.items():
            ci_bounds = np.quantile(
                resamples @ values / n_files,
                [(1 - confidence) / 2, (1 + confidence) / 2],
            )
            rows.append(
                (metric, n_files, int(values @ counts) / n_files, *ci_bounds.tolist())
            )
    schema = (
        "measure string, n_files bigint, estimate double, ci_low double, ci_high double"
    )
    return create_small_df(predictions.sparkSession, schema, rows)


def label_flips(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Count files by ``label`` and by the predictions derived from ``raw_p1`` and ``cleaned_p1``."""
    raw_p1 = col("raw_p1")
    cleaned_p1 = col("cleaned_p1")
    return scored.groupBy(
        "label",
        threshold_label(raw_p1, threshold).alias("raw_prediction"),
        threshold_label(cleaned_p1, threshold).alias("cleaned_prediction"),
    ).agg(
        count("*").alias("n_files"), avg(F.abs(raw_p1 - cleaned_p1)).alias("mean_shift")
    )


def _drop_null_scores(scored: DataFrame) -> DataFrame:
    return scored.filter(isnotnull("p1"))


def _label_counts() -> list[Column]:
    return [
        count_if(col("label") == 1).alias("n_pos"),
        count_if(col("label") == 0).alias("n_neg"),
    ]


def _f1(tp: Column, fp: Column, n_pos: Column) -> Column:
    return try_divide(2 * tp, tp + fp + n_pos)


def _with_grid(
    df: DataFrame, model_names: Sequence[str], field_ddl: str, values: Sequence
) -> DataFrame:
    """Add an unlabelled row per model and value, so that values without files are reported too."""
    grid_rows = [(name, value) for name in model_names for value in values]
    grid = create_small_df(
        df.sparkSession, f"model_name string, {field_ddl}", grid_rows
    )
    return df.unionByName(grid, allowMissingColumns=True)


def _with_counts_above(
    score_counts: DataFrame, keys: list[str], score_col: str, count_cols: list[str]
) -> DataFrame:
    """Add ``<count>_above``: the sum of each count column over the group's higher scores."""
    return with_preceding_aggregates(
        score_counts,
        keys,
        order=[desc(score_col)],
        block=-floor(col(score_col) * 1_000),
        sums={f"{name}_above": col(name) for name in count_cols},
    )
