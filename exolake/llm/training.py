"""Shared training utilities: bounded stratified sampling of labelled rows, and an optimiser."""

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exolake.operators.columns import union_all
from exolake.operators.joins import skew_join
from exolake.storage.scratch import materialize

Parameters = dict[str, np.ndarray]


def sample_per_label(
    df: DataFrame, labels_df: DataFrame, value_col: str, max_per_label: int
) -> DataFrame:
    """Sample up to `max_per_label` distinct values per label, with a random sort key in `draw`.

    `labels_df` has `doc_id` and a `label` of 0 or 1. Null ids, other label values and ids with
    conflicting labels are excluded. Sampling is hash-based, so it does not depend on partitioning
    or row order.
    """
    label = F.col("label").cast("int")
    valid_labels_df = (
        labels_df.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .where(F.col("label") == F.col("highest"))
    )
    matched_df = skew_join(
        valid_labels_df, df.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_ids_df = _bottom_k_per_label(
        matched_df.select("doc_id", "label"), "doc_id", max_per_label
    )
    # Broadcasts at most 2 * max_per_label ids. An id may match many rows, so reapply the limit.
    values_df = (
        df.join(F.broadcast(sampled_ids_df.drop("draw")), "doc_id")
        .select(value_col, "label")
        .distinct()
    )
    return _bottom_k_per_label(values_df, value_col, max_per_label)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert scores to probabilities along the first axis, in place."""
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores *= 1 / scores.sum(axis=0)
    return scores


def sum_by_row(
    row_indices: np.ndarray, gradients: np.ndarray, num_rows: int
) -> np.ndarray:
    """Scatter-add `gradients`, one column per lookup, into a table of `num_rows` vectors."""
    sums = [np.bincount(row_indices, component, num_rows) for component in gradients]
    return np.stack(sums, axis=1).astype(np.float32)


@dataclass
class Adam:
    """The Adam optimiser (Kingma and Ba, 2015), which updates `parameters` in place."""

    parameters: Parameters
    rate: float
    steps: int = 0
    means: Parameters = field(default_factory=dict)
    squares: Parameters = field(default_factory=dict)

    def step(self, gradients: Parameters) -> None:
        """Apply one optimisation step."""
        self.steps += 1
        step_size = self.rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            self.means[name] = 0.9 * self.means.get(name, 0) + 0.1 * gradient
            self.squares[name] = 0.999 * self.squares.get(name, 0) + 0.001 * gradient**2
            self.parameters[name] -= (
                step_size * self.means[name] / (np.sqrt(self.squares[name]) + 1e-6)
            )


def _bottom_k_per_label(df: DataFrame, key_col: str, k: int) -> DataFrame:
    """Keep the `k` rows with the lowest hashes per label, using only hashes to find the cutoff."""
    hashed_df = materialize(df.withColumn("draw", F.xxhash64(key_col)), "sample")
    bottom_k_df = union_all(
        hashed_df.where(F.col("label") == label)
        .select("label", "draw")
        .orderBy("draw")
        .limit(k)
        for label in (0, 1)
    )
    in_sample = F.lit(False)
    for label, cutoff in bottom_k_df.groupBy("label").agg(F.max("draw")).collect():
        in_sample |= (F.col("label") == label) & (F.col("draw") <= cutoff)
    return hashed_df.where(in_sample)
