"""Tokenize documents and pack them into as few fixed-length training sequences as possible.

Only documents longer than a sequence are split. The pieces are hash-partitioned into shards of
bounded size, and each task bin-packs one shard using only the lengths (see `bin_completion`).
"""

import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exolake.llm.bin_completion import complete_bins
from exolake.llm.documents import text_or_empty, unpack_with_results
from exolake.llm.text_arrays import Ragged, enumerate_rows, lengths_to_offsets, pieces
from exolake.llm.tokenizer import TOKEN_DTYPE, load_encoder
from exolake.storage.scratch import materialize_large

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
SHARD_PIECES = 50_000
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_MAX_BATCH_BYTES = 2**24


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eod_token_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize documents and return one row per piece of at most `capacity` tokens.

    The columns are `doc_id`, `piece` (0-based), `start`, `length` and `ids` (little-endian uint32).
    `eod_token_id` is appended to every document, so a null or empty text has one token. A document
    longer than `capacity` is split into full pieces, except that the first may be shorter. Duplicate
    rows are retained; other columns are dropped. The tokenizer file, by default DEFAULT_TOKENIZER
    in the TOKENIZER_DIR directory, is broadcast to the executors.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        path.read_text("utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer_broadcast.value)
        for batch in batches:
            row_offset = 0
            for texts in pieces(batch["text"], _MAX_BATCH_BYTES):
                yield _split_into_pieces(
                    batch["doc_id"][row_offset:], encode(texts), capacity, eod_token_id
                )
                row_offset += len(texts)

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    df: DataFrame, capacity: int = SEQUENCE_TOKENS, pieces_per_shard: int = SHARD_PIECES
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows that have a `length` from 1 to `capacity`.

    The pieces of a sequence are contiguous from offset 0. Pieces of equal length are
    interchangeable, so which one gets which position is unspecified.
    """
    indexed = df.select(
        F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")
    )
    indexed = materialize_large(indexed, "pieces")
    lengths = indexed.select("number", "row.length")
    num_shards = (
        -(-lengths.where(F.col("length") != capacity).count() // pieces_per_shard) or 1
    )
    placements = (
        lengths.where(~F.col("length").eqNullSafe(capacity))
        .groupBy(F.pmod(F.xxhash64("number"), F.lit(num_shards)).alias("shard"))
        .applyInArrow(
            lambda shard: _place(shard, capacity),
            "number long, leader long, offset long",
        )
    )
    # A sequence's id is the row id of its first piece. A full-length piece is its own sequence.
    return unpack_with_results(
        indexed.join(placements, "number", "left"),
        {
            "sequence_id": F.coalesce("leader", "number"),
            "offset": F.coalesce("offset", F.lit(0)),
        },
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate `ids` per `sequence_id`, and collect the pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array, tokens: Ragged, capacity: int, eod_token_id: int
) -> pa.RecordBatch:
    token_ids = np.insert(tokens.values, tokens.offsets[1:], eod_token_id).astype(
        TOKEN_DTYPE, copy=False
    )
    num_extra_pieces, remainder = np.divmod(tokens.lengths.astype(np.int64), capacity)
    doc_index, piece_index = enumerate_rows(num_extra_pieces + 1)
    end = remainder[doc_index] + 1 + piece_index * capacity
    length = np.minimum(end, capacity)
    columns = {
        "doc_id": doc_ids.take(doc_index),
        "piece": piece_index.astype(np.int32),
        "start": end - length,
        "length": length,
        "ids": Ragged(token_ids, lengths_to_offsets(length)).to_arrow(),
    }
    return pa.record_batch(columns)


def _place(shard: pa.Table, capacity: int) -> pa.Table:
    """Bin-pack one shard. Rows are sorted first so that task retries are deterministic."""
    row_ids, lengths = (
        shard.sort_by("number")[name].to_pylist() for name in ("number", "length")
    )
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    row_ids_by_length = defaultdict(list)
    for row_id, length in zip(row_ids, lengths, strict=True):
        row_ids_by_length[length].append(row_id)
    placements = {"number": [], "leader": [], "offset": []}
    for sizes in complete_bins(lengths, capacity):
        bin_row_ids = [row_ids_by_length[size].pop() for size in sizes]
        placements["number"] += bin_row_ids
        placements["leader"] += bin_row_ids[:1] * len(bin_row_ids)
        placements["offset"] += accumulate(sizes[:-1], initial=0)
    return pa.table(placements)
