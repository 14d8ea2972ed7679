"""Encode text as token ids using a Hugging Face `tokenizers` vocabulary file."""

import json
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from exolake.llm.text_arrays import Ragged, apply_in_batches

TOKEN_DTYPE = np.dtype("<u4")

# The pre-tokenization regex that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Outside the Latin, Greek, Cyrillic and punctuation blocks, Unicode versions disagree on which
# characters are letters.
_OTHER_SCRIPT_PATTERN = r"[^\x00-\x{52F}\x{1E00}-\x{206F}]"
_MAX_FAST_PATH_BYTES = 1000
_SEPARATOR = chr(0xFFFF)


def load_encoder(tokenizer_json: str) -> Callable[[pa.Array], Ragged]:
    """Build a function that encodes texts as token ids, from the JSON of a `tokenizers` file.

    No special tokens are added. Plain byte-level BPE never merges across the space before a word,
    so words are deduplicated and each is encoded only once. Most words take a fast path through
    tiktoken with the same merges, which produces identical ids in a quarter of the time.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tiktoken_encoding = _build_tiktoken_encoding(config)
    added_patterns = [rf"\Q{token['content']}\E" for token in config["added_tokens"]]

    def encode_fallback(texts: pa.Array) -> pa.ListArray:
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))

    def encode_words(words: pa.Array) -> pa.ListArray:
        needs_fallback = np.array(
            pc.match_substring_regex(
                words, "|".join([_OTHER_SCRIPT_PATTERN, *added_patterns])
            )
        )
        needs_fallback |= Ragged.from_arrow(words).lengths > _MAX_FAST_PATH_BYTES
        fast_path_ids = apply_in_batches(
            partial(_encode_word_batch, tiktoken_encoding),
            words.filter(~needs_fallback),
        )
        all_ids = pa.concat_arrays(
            [
                fast_path_ids,
                apply_in_batches(encode_fallback, words.filter(needs_fallback)),
            ]
        )
        return all_ids.take(
            np.argsort(np.argsort(needs_fallback, kind="stable"), kind="stable")
        )

    def encode(texts: pa.Array) -> Ragged:
        if tiktoken_encoding is None:
            ids = apply_in_batches(encode_fallback, texts)
            return Ragged(ids.values.to_numpy(), ids.offsets.to_numpy())
        data, offsets = Ragged.from_arrow(texts)
        starts = _word_starts(data, offsets)
        words = Ragged(data, starts).to_arrow().view(pa.string()).dictionary_encode()
        ids = encode_words(words.dictionary).take(words.indices)
        return Ragged(
            ids.values.to_numpy(), ids.offsets.to_numpy()[starts.searchsorted(offsets)]
        )

    return encode


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces next to a visible ASCII character."""
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-2] = (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    is_start[offsets] = True
    return np.flatnonzero(is_start)


def _encode_word_batch(quick: tiktoken.Encoding, words: pa.Array) -> pa.ListArray:
    """Return the token ids of each word, using a single tiktoken call."""
    ids = quick.encode_to_numpy(
        _SEPARATOR.join(["", *words.to_pylist(), ""]), allowed_special="all"
    )
    separator_indices = np.flatnonzero(ids == quick.max_token_value)
    offsets = (separator_indices - np.arange(len(separator_indices))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_indices))


def _build_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE with ids in merge order to tiktoken; otherwise return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    required_options = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    if (
        config["normalizer"]
        or any(map(model.get, unsupported_options))
        or required_options.items() - pre_tokenizer.items()
    ):
        return None
    if any(
        t["lstrip"] or t["rstrip"] or " " in t["content"]
        for t in config["added_tokens"]
    ):
        return None
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")]
        for pair in model.get("merges", [])
    ]
    if not merge_ids or merge_ids != list(range(256, 256 + len(merge_ids))):
        return None
    # Byte-level BPE maps visible bytes to themselves and the rest to code points from 256 up.
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    codepoint_to_byte = dict(enumerate(remapped_bytes, 256))
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
        if token_id <= merge_ids[-1]
    }
    return tiktoken.Encoding(
        "bpe",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={_SEPARATOR: len(ranks)},
    )
