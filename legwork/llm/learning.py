"""Bounded sampling of training data and numerical helpers shared by the classifiers."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from legwork.llm.columns import hash_to_uniform


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows from a narrow DataFrame by hashing ``doc_id``.

    The sample is independent of partitioning. Rows with a null id are excluded. The input is
    downsampled to about twice the limit before the shuffle.
    """
    df = df.filter(col("doc_id").isNotNull())
    sample_key = hash_to_uniform(lit("sample"), col("doc_id").cast("long"))
    downsampled = df.filter(sample_key < 2 * limit / max(df.count(), 1)).distinct()
    return downsampled.orderBy(sample_key, *df.columns).limit(limit)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    learning_rate: float,
    bounds: tuple[np.ndarray | float, np.ndarray | float] = (-np.inf, np.inf),
) -> np.ndarray:
    """Minimise with Adam, decaying the learning rate to zero and clipping to ``bounds``."""
    params = initial_params
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        gradient = gradient_fn(params)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        params = np.clip(
            params - learning_rate * min(1, 4 * (1 - step / steps)) * direction, *bounds
        )
    return params
