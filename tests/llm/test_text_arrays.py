"""Test the vectorised word splitter against a regular expression."""

import re
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st

from exolake.llm.text_arrays import Words, pieces


@given(st.lists(st.text("abAÄß1 .\n\0漢", max_size=40) | st.text(), min_size=1))
def test_hashes_are_equal_iff_words_are_equal(texts):
    column = pa.array(["skipped", *texts])[1:]
    lowercased = pc.utf8_lower(column).to_pylist()
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text) for text in lowercased
    ]
    hashes = Words.of(column).hashes
    assert hashes.lengths.tolist() == list(map(len, expected))
    pairs = set(zip(chain(*expected), hashes.values, strict=True))
    assert len(pairs) == len(set(hashes.values)) == len(set(chain(*expected)))


def test_pieces_cover_batch_without_splitting_long_texts():
    texts = ["", "x" * 3_000_000, *["y" * 1000] * 3000, ""]
    sub_batches = [piece.to_pylist() for piece in pieces(pa.array(texts))]
    assert list(chain(*sub_batches)) == texts and max(map(len, sub_batches)) < 1100
