"""Vectorised NumPy access to the bytes and words in Arrow batches of text."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Batches are processed in slices of about this size to bound a worker's temporary memory.
_PIECE_BYTES = 2**20
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# Constants from the SplitMix64 generator.
GOLDEN, _MIX_1, _MIX_2 = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


class Ragged(NamedTuple):
    """A ragged array of variable-length rows: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> "Ragged":
        """Reinterpret the bytes of a non-null string or binary column as values of `dtype`."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(
            values.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize
        )

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow binary array holding each row's raw bytes."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows(self) -> list[np.ndarray]:
        """Return a view of each row."""
        return [
            self.values[a:b]
            for a, b in zip(self.offsets[:-1], self.offsets[1:], strict=True)
        ]

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights`, which has one entry per value, within each row."""
        return np.bincount(self.owners(), weights, len(self.offsets) - 1).astype(
            np.float64
        )


class Words(NamedTuple):
    """The byte spans of the words in a batch of texts, with their 64-bit hashes grouped by text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Lowercase the texts and tokenize into runs of letters, digits and non-ASCII characters."""
        data, offsets = Ragged.from_arrow(pc.utf8_lower(texts))
        in_word = _IS_WORD_BYTE[data]
        continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1], [False]])[
            : len(data) + 1
        ]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        hashes = Ragged(
            hash_spans(data, starts, lengths), np.searchsorted(starts, offsets)
        )
        return cls(data, starts, lengths, hashes)


def pieces(texts: pa.Array, target_bytes: int = _PIECE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `target_bytes` bytes. A single text is never split."""
    offsets = Ragged.from_arrow(texts).offsets
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(offsets[:-1] // target_bytes)) + 1),
        len(texts),
    ]
    for start, end in zip(boundaries[:-1], boundaries[1:], strict=True):
        yield texts[start:end]


def apply_in_batches(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply `func` to `texts` in batches to bound memory use, and concatenate the results."""
    return pa.concat_arrays([func(batch) for batch in pieces(texts)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_rows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, given the row lengths."""
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        row_indices,
        np.arange(len(row_indices)) - lengths_to_offsets(lengths)[row_indices],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def pack_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Pack each span of at most eight bytes into a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    return sliding_windows[starts] & _LOW_BYTE_MASKS[lengths]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    limb_counts = (lengths + 7) >> 3
    span_indices, limb_indices = enumerate_rows(limb_counts)
    limbs = pack_bytes(
        data,
        starts[span_indices] + 8 * limb_indices,
        np.minimum(lengths[span_indices] - 8 * limb_indices, 8),
    )
    limb_hashes = mix64(mix64(limbs) + limb_indices.astype(np.uint64) * GOLDEN)
    return np.add.reduceat(
        limb_hashes, lengths_to_offsets(limb_counts)[:-1]
    ) + lengths.astype(np.uint64)
