"""Compute TF-IDF weights for each text's word shingles, using corpus-wide document frequencies.

A corpus has about as many distinct shingles as words, so one row per shingle would be far larger
than the corpus itself. Instead, texts are hash-partitioned into blocks and shingles into buckets,
both of bounded size. Each block shuffles one packed row of partial counts to each bucket and
receives totals only for the shingles that occur in more than one text.

Within a bucket, shingles are keyed by 32 bits. About one in 8,000 therefore collides with another,
which lowers its weight by a few percent. Texts are compared on the full 64-bit hash.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exolake.llm.text_arrays import (
    GOLDEN,
    Ragged,
    Words,
    mix64,
    lengths_to_offsets,
    apply_in_batches,
)
from exolake.storage.scratch import materialize_large

_COUNTS_SCHEMA = "block long, bucket long, keys binary, counts binary"


class ShingleVectors(NamedTuple):
    """Sparse TF-IDF vectors over the distinct `shingles` of each text.

    Each shingle has a weight, a term frequency (`counts`) and a flag for whether it also occurs in
    another text (`shared`).
    """

    shingles: Ragged
    weights: np.ndarray
    counts: np.ndarray
    shared: np.ndarray


def word_hashes(text: Column) -> Column:
    """Hash each lowercased word of a non-null text to 32 bits and pack the hashes as binary."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        hashes, offsets = Words.of(texts).hashes
        return Ragged(hashes.astype(np.uint32), offsets).to_arrow()

    @F.arrow_udf("binary")
    def hash_words(texts: pa.Array) -> pa.Array:
        return apply_in_batches(hash_batch, texts)

    return hash_words(F.make_valid_utf8(text))


def map_weighted_blocks(
    texts_df: DataFrame,
    func: Callable[[pa.Table, ShingleVectors], pa.Table],
    schema: str,
    shingle_size: int,
    words_per_block: int,
) -> DataFrame:
    """Apply `func` to each block of `texts_df` and its TF-IDF vectors.

    `texts_df` is scanned several times and must have a `words` column from `word_hashes`. A text
    with fewer than `shingle_size` words becomes a single shingle. Weights use smoothed IDF:
    term frequency * (1 + ln((1 + number of texts) / (1 + document frequency))).
    """
    num_texts, total_bytes = texts_df.agg(
        F.count("*"), F.sum(F.length("words"))
    ).first()
    num_partitions = (total_bytes or 0) // (4 * words_per_block) + 1

    def count_block_shingles(block: pa.Table) -> pa.Table:
        shingles, _ = _count_shingles(block, shingle_size)
        bucket_keys, counts = np.unique(
            _encode_bucket_keys(shingles.values, num_partitions), return_counts=True
        )
        bucket_ids, bucket_sizes = np.unique(bucket_keys >> 32, return_counts=True)
        keys = Ragged(bucket_keys.astype(np.uint32), lengths_to_offsets(bucket_sizes))
        return _pack_counts(
            np.full(len(bucket_ids), block["block"][0].as_py()),
            bucket_ids,
            keys,
            counts,
        )

    def apply_with_tfidf(block: pa.Table, totals: pa.Table) -> pa.Table:
        shingles, term_freqs = _count_shingles(block, shingle_size)
        keys, counts = _unpack_counts(totals)
        shared_index = pd.Index(
            totals["bucket"].to_numpy()[keys.owners()] << 32 | keys.values
        )
        doc_freqs = np.append(counts, 1)[
            shared_index.get_indexer(
                _encode_bucket_keys(shingles.values, num_partitions)
            )
        ]
        weights = term_freqs * (1 + np.log((1 + num_texts) / (1 + doc_freqs)))
        vectors = ShingleVectors(
            shingles, np.float32(weights), np.float32(term_freqs), doc_freqs > 1
        )
        return func(block, vectors)

    blocks = texts_df.withColumn(
        "block", F.pmod(F.xxhash64(*texts_df.columns), F.lit(num_partitions))
    ).groupBy("block")
    totals_df = (
        blocks.applyInArrow(count_block_shingles, _COUNTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_sum_bucket_counts, _COUNTS_SCHEMA)
    )
    totals_df = materialize_large(totals_df, "shingle-counts")
    return blocks.cogroup(totals_df.groupBy("block")).applyInArrow(
        apply_with_tfidf, schema
    )


def cap_idf_at_median(weights: np.ndarray, term_freqs: np.ndarray) -> np.ndarray:
    """Cap one text's IDF values at their median, so that edited passages are not overweighted."""
    return np.minimum(weights, term_freqs * np.median(weights / term_freqs))


def _count_shingles(block: pa.Table, shingle_size: int) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct shingle hashes and their term frequencies."""
    per_text_counts = []
    for words in Ragged.from_arrow(block["words"], np.uint32).rows():
        num_shingles = max(len(words) - shingle_size + 1, 1)
        hashes = words[:num_shingles] + GOLDEN
        for shift in range(1, min(shingle_size, len(words))):
            hashes = hashes * GOLDEN + words[shift : shift + num_shingles]
        per_text_counts.append(np.unique(hashes, return_counts=True))
    hashes, term_freqs = zip(*per_text_counts, strict=True)
    offsets = lengths_to_offsets([len(text_hashes) for text_hashes in hashes])
    return Ragged(mix64(np.concatenate(hashes)), offsets), np.concatenate(term_freqs)


def _encode_bucket_keys(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Encode each shingle as an int64: bucket id in the high 32 bits, key in the low 32 bits."""
    return ((shingles >> 32) % num_buckets << 32 | shingles & 0xFFFFFFFF).view(np.int64)


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    keys, counts = _unpack_counts(bucket)
    key_codes, _ = pd.factorize(keys.values)
    totals = np.bincount(key_codes, counts)[key_codes]
    block_ids = bucket["block"].to_numpy()
    bucket_ids = bucket["bucket"].to_numpy()
    return _pack_counts(
        block_ids, bucket_ids, keys.where(totals > 1), totals[totals > 1]
    )


def _pack_counts(
    block_ids: np.ndarray, bucket_ids: np.ndarray, keys: Ragged, counts: np.ndarray
) -> pa.Table:
    packed_counts = Ragged(counts.astype(np.float32), keys.offsets).to_arrow()
    columns = {
        "block": block_ids,
        "bucket": bucket_ids,
        "keys": keys.to_arrow(),
        "counts": packed_counts,
    }
    return pa.table(columns).filter(keys.lengths > 0)


def _unpack_counts(table: pa.Table) -> tuple[Ragged, np.ndarray]:
    counts = Ragged.from_arrow(table["counts"], np.float32).values
    return Ragged.from_arrow(table["keys"], np.uint32), counts
