"""Improved consistent weighted sampling (Ioffe, ICDM 2010) and LSH banding of its signatures.

Two weighted sets produce the same sample with a probability equal to their weighted Jaccard
similarity.
"""

from typing import NamedTuple

import numpy as np

from exolake.llm.text_arrays import GOLDEN, mix64

# Three disjoint bit fields of this width in an element's hash index its three random variables.
_POOL_BITS = 11
_BATCH_ELEMENTS = 512


class Sampler(NamedTuple):
    """Precomputed pools of the random variables r, ln c and beta, with one column per sample."""

    r: np.ndarray
    log_c: np.ndarray
    beta: np.ndarray

    @classmethod
    def of(cls, num_samples: int) -> "Sampler":
        """Generate the pools from a fixed seed, so they are identical in every task."""
        rng = np.random.default_rng(0)
        shape = (2**_POOL_BITS, num_samples)
        r, c = rng.standard_gamma(2, (2, *shape), np.float32)
        return cls(r, np.log(c), rng.random(shape, np.float32))

    def sample(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: for each sample, a hash of the selected element and its level t."""
        columns = np.arange(self.r.shape[1])
        min_log_a = np.full(len(columns), np.inf, np.float32)
        signature = np.zeros(len(columns), np.uint64)
        for start in range(0, len(elements), _BATCH_ELEMENTS):
            batch = slice(start, start + _BATCH_ELEMENTS)
            r, log_c, beta = (
                pool.take(
                    elements[batch].view(np.int64) >> i * _POOL_BITS & len(pool) - 1,
                    axis=0,
                )
                for i, pool in enumerate(self)
            )
            t = np.floor(np.log(weights[batch, None]) / r + beta)
            log_a = log_c - r * (t - beta + 1)
            min_indices = log_a.argmin(axis=0)
            is_new_min = log_a[min_indices, columns] < min_log_a
            min_log_a[is_new_min] = log_a[min_indices, columns][is_new_min]
            levels = t[min_indices, columns].astype(np.int64).view(np.uint64)
            signature[is_new_min] = (elements[batch][min_indices] + levels * GOLDEN)[
                is_new_min
            ]
        return signature


def hash_bands(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Split a signature into LSH bands of consecutive samples and hash each band."""
    positional_hashes = mix64(
        mix64(signature) + np.arange(len(signature), dtype=np.uint64)
    )
    return positional_hashes.reshape(num_bands, -1).sum(axis=1).view(np.int64)
