"""Test bin completion against exhaustive search, and sequence packing with an exact round trip."""

import os
import zlib
from collections import defaultdict
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from exolake.llm import queries
from exolake.llm.bin_completion import best_fit_decreasing, complete_bins, lower_bound
from exolake.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from exolake.llm.tokenizer import TOKEN_DTYPE, load_encoder
from tests.llm.corpus import documents, prose
from tests.support import collect_sorted_rows, get_sample_data_dir, table


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


@pytest.fixture(scope="module")
def encode(tokenizer):
    return load_encoder(tokenizer.to_str())


def encode_token_bytes(tokenizer: Tokenizer, text: str | None) -> bytes:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 0], TOKEN_DTYPE).tobytes()


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the minimum bin count by minimizing (bin count, last bin load) for each subset."""
    best = [(0, capacity)]
    for subset in range(1, 2 ** len(sizes)):
        candidates = []
        for index, size in enumerate(sizes):
            if subset >> index & 1:
                num_bins, load = best[subset ^ 1 << index]
                candidates.append(
                    (num_bins, load + size)
                    if load + size <= capacity
                    else (num_bins + 1, size)
                )
        best.append(min(candidates))
    return best[-1][0]


def test_bin_completion_finds_optimum_missed_by_best_fit():
    rng, num_improved = np.random.default_rng(0), 0
    for trial in range(400):
        sizes = rng.integers(*((8, 30) if trial % 2 else (1, 61)), trial % 12).tolist()
        bins = complete_bins(sizes, 60)
        assert sorted(chain(*bins)) == sorted(sizes) and all(
            sum(items) <= 60 for items in bins
        )
        assert lower_bound(sizes, 60) <= len(bins) == optimal_bin_count(sizes, 60)
        num_improved += len(bins) < len(best_fit_decreasing(sizes, 60))
    assert num_improved >= 5


def test_bin_completion_uses_fewer_bins_than_best_fit_on_large_shard():
    sizes = [510, 270, 260] * 600 + [230] * 1200
    assert (len(best_fit_decreasing(sizes, 1000)), len(complete_bins(sizes, 1000))) == (
        1100,
        900,
    )


FAST_PATH_TEXTS = st.lists(
    st.text(st.characters(max_codepoint=0x52F))
    | st.text(st.characters(min_codepoint=0x1E00, max_codepoint=0x206F), max_size=3)
    | st.text(" \n\t\x1c\x85\xa0'sdl1")
    | st.just("<|endoftext|>")
).map("".join)


@settings(deadline=None, max_examples=500)
@given(st.lists(FAST_PATH_TEXTS | st.text(), min_size=1, max_size=3))
def test_fast_encoder_matches_reference_tokenizer(tokenizer, encode, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encode(pa.array(texts)).rows()] == expected


def test_encoder_falls_back_for_other_tokenizer_types():
    word_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    texts = ["Two  Words", "", prose(1)]
    actual = load_encoder(word_tokenizer.to_str())(pa.array(texts)).rows()
    assert list(map(list, actual)) == [
        word_tokenizer.encode(t, add_special_tokens=False).ids for t in texts
    ]


def test_edge_case_rows_round_trip(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id <|endoftext|> 漢字"),
        (3, "twice"),
        (3, "twice"),
        (4, " a" * 63),
        (5, " a" * 64),
        (6, prose(1, 60_000)),
        *((n, prose(n, n)) for n in range(7, 60)),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), capacity=64), 64, 20
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 4 * 64
    unpacked = defaultdict(bytes)
    lengths = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        unpacked[row.doc_id] += sequences[row.sequence_id][4 * row.offset :][
            : 4 * row.length
        ]
        lengths[row.doc_id].append(row.length)
    assert unpacked == {
        doc_id: encode_token_bytes(tokenizer, text) * (1 + (doc_id == 3))
        for doc_id, text in rows
    }
    assert (lengths[1], lengths[4], lengths[5]) == ([1], [64], [1, 64])
    assert sum(map(len, sequences.values())) == sum(map(len, unpacked.values()))


def test_preserves_input_columns_and_rejects_invalid_lengths(spark):
    schema = "length long, number string, offset string, leader string"
    packed_df = pack_pieces(
        table(spark, schema, (3, "a", "x", "b"), (2, "c", "y", "d")), 5
    )
    assert collect_sorted_rows(packed_df, "number", "offset", "leader") == [
        ("a", 0, "b"),
        ("c", 3, "d"),
    ]
    with pytest.raises(PythonException, match="length from 1 to 5"):
        pack_pieces(table(spark, schema, (6,), (None,)), 5).collect()


def test_handles_empty_input(spark):
    assert pack_pieces(tokenize_into_pieces(documents(spark, []))).count() == 0


def test_job_packs_all_tokens_with_near_optimal_sequence_count(spark, tokenizer):
    data_dir = get_sample_data_dir("sf0.01")
    token_bytes = {
        row.doc_id: encode_token_bytes(tokenizer, row.text)
        for row in queries.read(spark, data_dir).collect()
    }
    pieces = queries.sequence_packing(spark, data_dir).orderBy("offset").collect()
    sequences = defaultdict(list)
    for row in pieces:
        assert row.ids_crc32 == zlib.crc32(
            token_bytes[row.doc_id][4 * row.start :][: 4 * row.length]
        )
        assert row.length == 2048 or row.piece == row.start == 0
        sequences[row.sequence_id].append(row)
    for sequence_pieces in sequences.values():
        *offsets, total = accumulate((row.length for row in sequence_pieces), initial=0)
        assert [row.offset for row in sequence_pieces] == offsets and total <= 2048
    lengths = [row.length for row in pieces]
    assert 4 * sum(lengths) == sum(map(len, token_bytes.values()))
    assert len(sequences) <= lower_bound(lengths, 2048) + 1
