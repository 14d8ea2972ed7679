"""Deduplicate repeated passages using content-defined chunking, keeping the first occurrence.

Each text is split at the local minima of a rolling gear hash. Chunk boundaries depend only on the
surrounding bytes, so a passage produces the same chunks at any offset, and an insertion affects
only the adjacent chunks. Chunks are matched by digest.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exolake.llm import spans
from exolake.llm.documents import (
    DOC_KEY,
    filter_later_occurrences,
    join_doc_results,
    with_doc_key,
    filter_repeated,
    unpack_with_results,
)
from exolake.llm.text_arrays import (
    GOLDEN,
    Ragged,
    enumerate_rows,
    hash_spans,
    mix64,
    apply_in_batches,
)
from exolake.storage.scratch import materialize_large

MIN_SPAN_BYTES = 100
# A boundary has the minimum hash within this many bytes on each side. The average chunk size is
# about twice this radius.
BOUNDARY_RADIUS = 16
MAX_CHUNK_BYTES = 256
# One random value per byte value. With a 16-bit hash, a byte is shifted out after 16 steps.
GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN).astype(np.uint16)
_NO_BOUNDARY = np.uint16(2**16 - 1)


def remove_repeated_passages(
    docs_df: DataFrame, min_span_bytes: int = MIN_SPAN_BYTES
) -> DataFrame:
    """Remove repeated passages from `text`, and add `removed_bytes` and `removed_spans`.

    A chunk is a duplicate if its digest occurs earlier, ordered by document id and byte offset. A
    run of adjacent duplicates is removed only if it totals at least `min_span_bytes`, which
    preserves common phrases. The first occurrence of a passage is kept, as are the partial chunks
    at both ends of later occurrences. Spans are UTF-8 byte offsets and never split a character.
    Null and empty texts are unchanged.
    """
    chunked_df = with_doc_key(docs_df).select(
        *DOC_KEY, chunk_text(F.col("text")).alias("chunks")
    )
    chunks_df = materialize_large(chunked_df, "chunks").select(
        *DOC_KEY, F.inline("chunks")
    )
    repeated_df = materialize_large(
        filter_repeated(chunks_df, "digest"), "repeated-chunks"
    )
    duplicates = filter_later_occurrences(
        repeated_df, "digest", [*DOC_KEY, "start"]
    ).groupBy(*DOC_KEY)
    duplicates = duplicates.agg(
        F.sort_array(F.collect_set("start")).alias("starts"),
        F.sort_array(F.collect_set(F.col("start") + F.col("length"))).alias("ends"),
    )
    merged_spans = spans.merge_spans(F.col("starts"), F.col("ends"))
    long_spans = F.filter(
        merged_spans, lambda span: span["end"] - span["start"] >= min_span_bytes
    )
    spans_df = materialize_large(
        duplicates.select(*DOC_KEY, long_spans.alias("spans")), "passages"
    )

    removed_spans = spans.spans_or_empty(F.col("spans"))
    deduped_text = spans.evaluate_once(F.col("text").cast("binary"), _remove_spans)
    return unpack_with_results(
        join_doc_results(docs_df, spans_df.where(F.size("spans") > 0)),
        {
            "text": F.when(F.isnotnull("spans"), deduped_text).otherwise(
                F.col("row.text")
            ),
            "removed_bytes": spans.covered_length(removed_spans),
            "removed_spans": removed_spans,
        },
    )


def chunk_text(text: Column) -> Column:
    """Split a non-null text into an array of (start, length, digest) chunks."""

    @F.arrow_udf("array<struct<start:int,length:int,digest:long>>")
    def gear_chunks(texts: pa.Array) -> pa.Array:
        return apply_in_batches(chunk_texts, texts)

    return gear_chunks(text)


def chunk_texts(texts: pa.Array) -> pa.Array:
    """Compute the result of `chunk_text` for one Arrow batch."""
    data, offsets = Ragged.from_arrow(texts)
    boundaries = np.union1d(offsets, _find_local_minima(data, offsets))
    oversized_chunks, split_indices = enumerate_rows(
        (np.diff(boundaries) - 1) // MAX_CHUNK_BYTES
    )
    forced_boundaries = (
        boundaries[oversized_chunks] + (split_indices + 1) * MAX_CHUNK_BYTES
    )
    for _ in range(3):
        forced_boundaries -= _is_utf8_continuation(data[forced_boundaries])
    boundaries = np.union1d(boundaries, forced_boundaries)

    starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    starts_by_text = Ragged(starts, np.searchsorted(starts, offsets))
    fields = {
        "start": (starts - offsets[starts_by_text.owners()]).astype(np.int32),
        "length": lengths.astype(np.int32),
        "digest": hash_spans(data, starts, lengths).view(np.int64),
    }
    chunks = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(starts_by_text.offsets.astype(np.int32), chunks)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = (hash << 1) + GEAR_TABLE[byte]` at every byte by doubling the window."""
    hashes = GEAR_TABLE[data]
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << width
    return hashes


def _find_local_minima(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find character starts whose preceding gear hash is a strict minimum in BOUNDARY_RADIUS."""
    # Padding keeps each text's boundaries independent of adjacent texts in the batch. It uses UTF-8
    # continuation bytes, which can never start a chunk.
    padded = np.insert(data, np.repeat(offsets, BOUNDARY_RADIUS), 0x80)
    prev_hashes = np.where(
        _is_utf8_continuation(padded), _NO_BOUNDARY, np.roll(gear_hashes(padded), 1)
    )
    window_min, width = prev_hashes, 1
    while width < BOUNDARY_RADIUS:
        window_min = np.minimum(window_min[:-width], window_min[width:])
        width = 2 * width
    neighbour_min = np.minimum(
        window_min[: -BOUNDARY_RADIUS - 1], window_min[BOUNDARY_RADIUS + 1 :]
    )
    positions = np.flatnonzero(
        prev_hashes[BOUNDARY_RADIUS:-BOUNDARY_RADIUS] < neighbour_min
    )
    text_starts = offsets + BOUNDARY_RADIUS * np.arange(len(offsets))
    return positions - BOUNDARY_RADIUS * (
        np.searchsorted(text_starts, positions, "right") - 1
    )


def _is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _remove_spans(data: Column) -> Column:
    retained_segments = F.transform(
        spans.complement_spans(F.col("spans"), F.length(data)),
        lambda gap: F.substring(data, gap["start"] + 1, gap["end"] - gap["start"]).cast(
            "string"
        ),
    )
    return F.array_join(retained_segments, "")
