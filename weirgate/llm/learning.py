"""Shared classifier utilities: label cleaning, bounded sampling and logistic regression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from weirgate.functions.numbers import deterministic_uniform

_TOLERANCE = 1e-9


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one ``(doc_id, label)`` per id, dropping ids with conflicts. Nulls and non-binary labels are ignored."""
    valid_df = labels.select("doc_id", col("label").cast("int")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    label_ranges = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")


def bounded_sample(df: DataFrame, keys: list[str], max_rows: int) -> DataFrame:
    """Sample the ``max_rows`` rows with the lowest key hashes, or all rows if there are fewer. Keys must be unique."""
    sample_key = deterministic_uniform(*keys)
    return (
        df.filter(sample_key * df.count() <= 2 * max_rows + 100)
        .orderBy(sample_key)
        .limit(max_rows)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class SparseMatrix:
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transpose(self) -> "SparseMatrix":
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    targets: np.ndarray,
    penalty: np.ndarray | float,
) -> np.ndarray:
    """Fit logistic regression weights to targets in [0, 1], minimising cross-entropy plus a positive L2 penalty.

    Uses Newton's method with backtracking line search, solving each step by conjugate gradients.
    The loss is strictly convex, so this runs to convergence without an iteration limit.
    """
    transposed = features.transpose()
    weights = np.zeros(features.shape[1])

    def compute_loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + np.sum(penalty * candidate**2) / 2
        )

    def solve_newton_step(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        step = np.zeros_like(gradient)
        residual = gradient
        direction = gradient
        while (squared_norm := residual @ residual) > 1e-4 * (gradient @ gradient):
            hessian_product = (
                transposed @ (curvature * (features @ direction)) + penalty * direction
            )
            step_size = squared_norm / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + (residual @ residual) / squared_norm * direction
        return step

    while True:
        probabilities = sigmoid(features @ weights)
        current_loss = compute_loss(weights)
        gradient = transposed @ (probabilities - targets) + penalty * weights
        step = solve_newton_step(gradient, probabilities * (1 - probabilities))
        if not gradient @ step > _TOLERANCE * (1 + current_loss):
            return weights
        while compute_loss(weights - step) > current_loss - gradient @ step / 4:
            step = step / 2
        weights = weights - step
