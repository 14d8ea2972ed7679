"""Test content-defined chunking and the removal of duplicate passages."""

from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from exolake.llm import queries
from exolake.llm.substring_dedup import (
    GEAR_TABLE,
    MAX_CHUNK_BYTES,
    MIN_SPAN_BYTES,
    chunk_texts,
    gear_hashes,
    remove_repeated_passages,
)
from tests.llm.corpus import assert_preserves_input_columns, documents, prose
from tests.support import collect_sorted_rows, get_sample_data_dir

TEXTS = st.lists(
    st.builds(str.__mul__, st.text(max_size=120), st.sampled_from([1, 1, 300]))
)


def chunks(*texts: str) -> list[list[bytes]]:
    spans_per_text = chunk_texts(pa.array(texts, pa.string())).to_pylist()
    return [
        [data[span["start"] : span["start"] + span["length"]] for span in spans]
        for data, spans in zip(map(str.encode, texts), spans_per_text, strict=True)
    ]


@given(st.binary(max_size=80))
def test_gear_hashes_match_rolling_reference(data):
    rolling_hash, expected = 0, []
    for byte in data:
        rolling_hash = (rolling_hash << 1) + int(GEAR_TABLE[byte]) & 0xFFFF
        expected.append(rolling_hash)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@given(TEXTS)
def test_chunks_respect_character_boundaries_and_are_batch_independent(texts):
    for text, text_chunks in zip(texts, chunks(*texts), strict=True):
        assert "".join(chunk.decode() for chunk in text_chunks) == text
        assert all(0 < len(chunk) < MAX_CHUNK_BYTES + 4 for chunk in text_chunks)
        assert [text_chunks] == chunks(text)


def test_insertion_changes_only_nearby_chunks():
    text = prose(1, 2000)
    before, after = chunks(text, f"{text[:5000]}inserted{text[5000:]}")
    assert len(before) > 200 and len(set(after) - set(before)) <= 3


def test_detects_all_duplicate_fifty_word_passages(spark):
    rows = [
        (
            2 * n + copy,
            f"{prose((n, copy), n)} {prose(n, 50)} {prose((copy, n, 'end'), 30)}",
        )
        for n in range(200)
        for copy in (0, 1)
    ]
    removed_bytes = dict(
        collect_sorted_rows(
            remove_repeated_passages(documents(spark, rows)), "doc_id", "removed_bytes"
        )
    )
    for n in range(200):
        assert removed_bytes[2 * n] == 0
        assert MIN_SPAN_BYTES <= removed_bytes[2 * n + 1] <= len(prose(n, 50)) + 8


def test_handles_edge_case_rows(spark):
    passage = prose("passage").replace("a", "ä")
    long_text = prose("long", 300_000)
    rows = [
        (1, passage),
        (1, passage),
        (None, passage),
        (2, None),
        (3, ""),
        (4, "hi"),
        (5, "hi"),
    ]
    result_df = remove_repeated_passages(
        documents(spark, [*rows, (6, long_text), (7, long_text)])
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (None, ""),
        *rows[:2],
        *rows[3:],
        (6, long_text),
        (7, ""),
    ]
    assert_preserves_input_columns(result_df.first())
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_job_matches_sequential_reference(spark):
    data_dir = get_sample_data_dir("sf0.01")
    seen, expected = set(), []
    for doc_id, text in collect_sorted_rows(
        queries.read(spark, data_dir), "doc_id", "text"
    ):
        flagged_chunks = [
            (chunk in seen, seen.add(chunk) or chunk) for chunk in chunks(text)[0]
        ]
        runs = [
            (is_duplicate, b"".join(chunk for _, chunk in run))
            for is_duplicate, run in groupby(flagged_chunks, key=lambda pair: pair[0])
        ]
        retained_runs = [
            run
            for is_duplicate, run in runs
            if not is_duplicate or len(run) < MIN_SPAN_BYTES
        ]
        expected.append((doc_id, b"".join(retained_runs).decode()))
    assert (
        collect_sorted_rows(queries.substring_dedup(spark, data_dir), "doc_id", "text")
        == expected
    )
