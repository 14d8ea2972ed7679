"""Fit any number of linear regressions in a single pass over a DataFrame.

A regression needs only the Gram matrix of its features and target. Gram matrices are additive over
rows, so tasks sum them per group, and any union of groups, such as all folds but one, can be fitted
from those sums without rescanning the data.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Every task emits its own partial sums, so very large inputs are coalesced to this many tasks.
MAX_TRAINING_TASKS = 4096

type Design = Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]]


def compute_gram_matrices(df: DataFrame, design_fn: Design) -> dict[int, np.ndarray]:
    """Compute the Gram matrix of each group's training examples.

    `design_fn` maps a record batch to (group id, design matrix) pairs, with the target as the last
    column of each matrix. The number of groups must be small and fixed.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = defaultdict(float)
        for batch in batches:
            for group, design_matrix in design_fn(batch):
                partial_sums[group] += design_matrix.T @ design_matrix
        for group, gram_matrix in partial_sums.items():
            yield pa.record_batch(
                {"group": [int(group)], "sums": [gram_matrix.ravel()]}
            )

    totals = (
        df.coalesce(MAX_TRAINING_TASKS)
        .mapInArrow(aggregate_partition, "group long, sums array<double>")
        .groupBy("group")
        .agg(Summarizer.sum(array_to_vector(F.col("sums"))))
        .collect()
    )
    return {
        group: sums.toArray().reshape(math.isqrt(len(sums)), -1)
        for group, sums in totals
    }


def solve_ridge(
    gram_matrices: Iterable[np.ndarray], penalties: np.ndarray
) -> np.ndarray:
    """Solve ridge regression from the summed `gram_matrices`. With none, all weights are 0."""
    gram = sum(gram_matrices, np.zeros((len(penalties) + 1,) * 2))
    normal_matrix = gram[:-1, :-1] + np.diag(penalties)
    # With very large feature values the penalty is lost to floating-point rounding, so rescale the
    # system and use a solver that tolerates a singular matrix.
    scale = np.sqrt(np.diag(normal_matrix))
    return (
        np.linalg.lstsq(normal_matrix / scale / scale[:, None], gram[:-1, -1] / scale)[
            0
        ]
        / scale
    )


def lists_to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix, with NaN for null elements."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
