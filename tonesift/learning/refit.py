"""Low-cost updates to a saved model: refitting its output layer or calibrating its logits."""

import logging
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, get, isnotnull, lit

from tonesift.functions.scores import log_loss, sigmoid
from tonesift.learning.logistic import LogisticFit, fit_logistic
from tonesift.models.pooled import Layer, PooledModel
from tonesift.operators.corpus import TEST_SPLIT, TRAIN_SPLIT
from tonesift.operators.inference import with_vector
from tonesift.sources.scratch import materialize
from tonesift.sources.tables import create_small_df

log = logging.getLogger(__name__)

CALIBRATION_SCHEMA = "model_name string, n_train bigint, slope double, intercept double, loss_before double, loss_after double"


def refit_output_layer(
    reviews: DataFrame, model: PooledModel, name: str, penalty: float = 0.005
) -> tuple[PooledModel, DataFrame]:
    """Freeze the lower layers of ``model`` and refit its output layer on the training reviews.

    Returns the new model, named ``name``, and ``old_p1`` and ``new_p1`` for every scorable review.
    The lower layers run once; the fit then reads their materialized output.
    """
    hidden_df = with_vector(reviews, "cleaned", model, PooledModel.hidden).filter(
        isnotnull("vector")
    )
    hidden_df = materialize(
        hidden_df.select(
            "file_path", "split", "label", col("vector").alias("features")
        ),
        "hidden",
    )
    fit = fit_logistic(
        hidden_df.filter(col("split") == TRAIN_SPLIT), len(model.dense.bias), penalty
    )
    _log_convergence(f"output layer of {name}", fit)
    output_layer = Layer(
        np.stack([np.zeros_like(fit.weights), fit.weights]), np.array([0.0, fit.bias])
    )
    score_cols = {
        "old_p1": _p1_from_features(model.output),
        "new_p1": _p1_from_features(output_layer),
    }
    return replace(model, name=name, output=output_layer), hidden_df.withColumns(
        score_cols
    ).drop("features")


def calibrate(
    scored_df: DataFrame, model_names: Sequence[str], penalty: float = 1e-6
) -> DataFrame:
    """Fit Platt scaling to each model's logits on the training split.

    The calibrated probability is ``sigmoid(slope * margin + intercept)``, where ``margin`` is the difference
    of the logits. The mean log loss before and after calibration is measured on the test split.
    """
    logit_diff = get("logits", 1) - get("logits", 0)
    margins = materialize(
        scored_df.filter(isnotnull("p1")).select(
            "model_name", "split", "label", logit_diff.alias("margin")
        ),
        "margins",
    )
    rows = [
        (
            name,
            *_fit_platt_scaling(
                margins.filter(col("model_name") == name), name, penalty
            ),
        )
        for name in model_names
    ]
    return create_small_df(scored_df.sparkSession, CALIBRATION_SCHEMA, rows)


def with_calibration(model: PooledModel, slope: float, intercept: float) -> PooledModel:
    """Return a copy of ``model`` with the calibration applied to its output layer, so any scorer can use it."""
    return replace(
        model,
        output=Layer(
            slope * model.output.weights, slope * model.output.bias + [0.0, intercept]
        ),
    )


def _fit_platt_scaling(margins: DataFrame, name: str, penalty: float) -> tuple:
    """Calibrate one model and return its ``CALIBRATION_SCHEMA`` values, excluding ``model_name``."""
    margin = col("margin")
    label = col("label")
    split = col("split")
    fit = fit_logistic(
        margins.filter(split == TRAIN_SPLIT).withColumn("features", array(margin)),
        1,
        penalty,
    )
    _log_convergence(f"calibration of {name}", fit)
    slope = float(fit.weights[0])
    losses = avg(log_loss(margin, label)), avg(
        log_loss(slope * margin + fit.bias, label)
    )
    return (
        fit.n_examples,
        slope,
        fit.bias,
        *margins.filter(split == TEST_SPLIT).agg(*losses).first(),
    )


def _p1_from_features(output_layer: Layer) -> Column:
    weights = output_layer.weights[1] - output_layer.weights[0]
    bias = output_layer.bias[1] - output_layer.bias[0]
    return sigmoid(
        sum(
            (get("features", i) * weight for i, weight in enumerate(weights.tolist())),
            lit(bias),
        )
    )


def _log_convergence(description: str, fit: LogisticFit) -> None:
    if fit.converged:
        log.info(
            "The %s converged in %d passes over %d files",
            description,
            fit.n_passes,
            fit.n_examples,
        )
    else:
        log.warning("The %s did not converge in %d passes", description, fit.n_passes)
