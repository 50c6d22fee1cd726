"""Ridge logistic regression on a few dense features, using Newton's method.

Spark ML's solver neither penalises an intercept nor fits a constant feature, and needs tens of
passes for the precision that Newton's method reaches in a handful.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tonesift.learning.batch_sums import as_matrix, sum_over_batches


@dataclass(frozen=True)
class LogisticFit:
    """Fitted ``weights`` (one per feature), the intercept ``bias``, and convergence details."""

    weights: np.ndarray
    bias: float
    n_examples: int
    n_passes: int
    converged: bool


def fit_logistic(
    examples: DataFrame,
    n_features: int,
    penalty: float,
    tolerance: float = 1e-6,
    max_passes: int = 100,
) -> LogisticFit:
    """Minimise the mean log loss plus ``penalty`` times the sum of squared weights, including the bias.

    ``examples`` has ``features`` (an array) and ``label``. It is scanned once per pass, so it should
    be materialized. The fit converges when the step is smaller than ``tolerance``, leaving an error
    of roughly the step size squared. If there are no examples, all weights are 0.
    """
    n_params = n_features + 1
    weights = np.zeros(n_params)
    step = np.zeros(n_params)
    best_loss = np.inf
    converged = False
    for n_passes in range(1, max_passes + 1):
        candidate = weights + step
        n_examples, loss, gradient, hessian = _mean_derivatives(examples, candidate)
        loss += penalty * candidate @ candidate
        if loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        weights, best_loss = candidate, loss
        step = -np.linalg.solve(
            hessian + 2 * penalty * np.eye(n_params), gradient + 2 * penalty * weights
        )
        if converged := bool(np.abs(step).max() < tolerance):
            weights = weights + step
            break
    return LogisticFit(
        weights[:-1], float(weights[-1]), n_examples, n_passes, converged
    )


def _mean_derivatives(
    examples: DataFrame, weights: np.ndarray
) -> tuple[int, float, np.ndarray, np.ndarray]:
    """Return the example count and the mean loss, gradient and Hessian."""
    n_params = len(weights)

    def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
        x = np.column_stack([as_matrix(batch["features"]), np.ones(len(batch))])
        labels = batch["label"].to_numpy()
        margins = x @ weights
        p1 = np.exp(-np.logaddexp(0, -margins))
        loss = np.logaddexp(0, np.where(labels == 1, -margins, margins)).sum()
        hessian = (x.T * (p1 * (1 - p1))) @ x
        return np.concatenate([[len(batch), loss], (p1 - labels) @ x, hessian.ravel()])

    totals = sum_over_batches(
        examples.select("features", "label"),
        compute_batch_sums,
        (2 + n_params + n_params * n_params,),
    )
    means = totals / max(totals[0], 1)
    return (
        int(totals[0]),
        means[1],
        means[2 : 2 + n_params],
        means[2 + n_params :].reshape(n_params, n_params),
    )
