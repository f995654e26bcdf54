"""Shared classifier utilities: bounded label sampling and logistic regression."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from haulwatch.session import collect_to_local_frame

_NEWTON_STEPS = 100
_TOLERANCE = 1e-9


def sample_labels(
    labels: DataFrame, id_column: str, label_column: str, max_rows: int
) -> DataFrame:
    """Return a sample of at most ``max_rows`` rows of ``id`` and boolean ``label``, marked for broadcast.

    Rows are selected by a hash of the id, so the sample is deterministic. Null ids and labels are
    dropped, and an id with multiple labels is positive if any of them is.
    """
    sample = (
        labels.select(
            col(id_column).alias("id"),
            (col(label_column).cast("double") > 0).alias("label"),
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_rows)
    )
    return broadcast(collect_to_local_frame(sample))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit logistic regression using damped Newton steps, with L2 regularisation toward ``prior``.

    Returns the prior if there are no rows.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (np.logaddexp(0, logits) - labels * logits).sum() + l2_penalty / 2 * (
            (weights - prior) ** 2
        ).sum()

    weights = np.array(prior, float)
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (probabilities - labels) + l2_penalty * (
            weights - prior
        )
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        if gradient @ step < _TOLERANCE:
            break
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights
