"""Shared training utilities for the ML operators: holdout split, sampling and an optimizer."""

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from meterhouse.scratch import materialize

Weights = dict[str, np.ndarray]

FOLDS, HELD_OUT_FOLD = 4, 2


def held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout fold used for evaluation. False for null ids."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    return fold.eqNullSafe(HELD_OUT_FOLD)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, sample_size: int
) -> DataFrame:
    """Materialize up to ``sample_size`` examples with ``doc_id``, ``text`` and a 0/1 ``label``.

    Sampling is by id hash, so it is independent of partitioning and row order. Non-binary labels,
    ids with conflicting labels and null ids are excluded. Duplicate ids are deduplicated by keeping
    the maximum text.
    """
    int_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    consistent_labels = (
        int_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    sampled_labels = (
        consistent_labels.orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
        .select("doc_id", "label")
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return materialize(
        examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )


def find_keys_over_budget(key_sizes: Iterable[tuple[object, int]], budget: int) -> list:
    """Greedily allocate ``budget`` to the keys in order and return those that do not fit."""
    over_budget_keys = []
    for key, size in key_sizes:
        if size > budget:
            over_budget_keys.append(key)
        else:
            budget -= size
    return over_budget_keys


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize(
    gradient_fn: Callable[[Weights], Weights],
    initial_weights: Weights,
    steps: int,
    rate: float,
    ridge: float,
) -> Weights:
    """Minimize a loss using Adam with linear learning rate decay and L2 regularization."""
    weights = {name: value.copy() for name, value in initial_weights.items()}
    first_moment, second_moment = (dict.fromkeys(weights, 0.0) for _ in range(2))
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, grad in gradient_fn(weights).items():
            grad = grad + ridge * weights[name]
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * grad**2
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return weights
