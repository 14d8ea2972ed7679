"""Encode texts as inputs for the toxicity network: word windows and character n-grams.

Only words and n-grams selected from the training sample get an embedding. Embedding every rare
word would let the network overfit to its few toxic examples.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from exolake.llm.text_arrays import (
    Ragged,
    Words,
    enumerate_rows,
    mix64,
    lengths_to_offsets,
    pack_bytes,
)

WINDOW_WORDS = 128
WINDOW_STRIDE = 96
# Sizes in bytes. N-grams are taken from the word padded with a space on either side.
_NGRAM_SIZES = (3, 4, 5, 6, 7, 8)
_NUM_COMMON_WORDS = 100
_MAX_SELECTED_FEATURES = 20_000
# Minimum log-likelihood ratio for a significant association with the label; p is about 1e-4.
_MIN_SIGNIFICANCE = 7.0
_PRIOR_COUNT = 10


class Tokens(NamedTuple):
    """Texts as word IDs, with the hash and the space-padded bytes of each distinct word."""

    by_text: Ragged
    hashes: np.ndarray
    spellings: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenise a batch of texts and assign an ID to each distinct word."""
        words = Words.of(texts)
        word_ids, hashes = pd.factorize(words.hashes.values)
        occurrence_idx = np.empty(len(hashes), np.int64)
        occurrence_idx[word_ids] = np.arange(len(word_ids))
        offsets = lengths_to_offsets(words.lengths[occurrence_idx] + 2)
        word_idx, byte_idx = enumerate_rows(words.lengths[occurrence_idx])
        padded = np.full(offsets[-1], ord(" "), np.uint8)
        padded[offsets[word_idx] + byte_idx + 1] = words.data[
            words.starts[occurrence_idx][word_idx] + byte_idx
        ]
        return cls(
            Ragged(word_ids, words.hashes.offsets), hashes, Ragged(padded, offsets)
        )

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word IDs and packed bytes of all n-grams, one n-gram size at a time."""
        word_ids = self.spellings.owners()
        remaining_bytes = self.spellings.offsets[word_ids + 1] - np.arange(
            len(word_ids)
        )
        for size in _NGRAM_SIZES:
            starts = np.flatnonzero(remaining_bytes >= size)
            yield word_ids[starts], pack_bytes(self.spellings.values, starts, size)


class EncodedInputs(NamedTuple):
    """Word ID `windows` per text, and the (word ID, row) pairs to sum per embedding table.

    Word IDs range from 1 to `known_words`. Out-of-vocabulary words are 0, and -1 is padding.
    """

    windows: Ragged
    lookups: dict[str, tuple[np.ndarray, np.ndarray]]
    known_words: int


class Vocabulary(NamedTuple):
    """The words and n-grams that have an embedding, each with its log-odds ratio for the label."""

    words: pd.Series
    grams: pd.Series

    @classmethod
    def learn(cls, tokens: Tokens, is_positive: np.ndarray) -> "Vocabulary":
        """Select the most frequent words, plus words and n-grams overrepresented in positives.

        Near-duplicate texts count once. Otherwise every rare word in a heavily duplicated toxic
        text would look predictive.
        """
        num_words = len(tokens.hashes)
        pairs = pd.unique(tokens.by_text.owners() * num_words + tokens.by_text.values)
        pairs = pairs[~_flag_near_duplicates(tokens)[pairs // max(num_words, 1)]]
        text_ids, word_ids = np.divmod(pairs, max(num_words, 1))
        counts = np.bincount(
            is_positive[text_ids] * num_words + word_ids, minlength=2 * num_words
        )
        counts = counts.reshape(2, num_words)
        class_priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)

        common_ids = np.argsort(-counts.sum(axis=0), kind="stable")[:_NUM_COMMON_WORDS]
        words = _select_significant_features(tokens.hashes, counts, class_priors)
        words = words.combine_first(pd.Series(0.0, tokens.hashes[common_ids]))
        ngrams = []
        for word_ids, packed in tokens.grams():
            ngram_ids, keys = pd.factorize(packed)
            ngram_counts = np.stack(
                [np.bincount(ngram_ids, row[word_ids], len(keys)) for row in counts]
            )
            ngrams.append(
                _select_significant_features(keys, ngram_counts, class_priors)
            )
        return cls(words, pd.concat(ngrams))

    def inputs(self, tokens: Tokens) -> EncodedInputs:
        """Encode tokenised texts as network inputs."""
        matches = {
            "words": _lookup_feature_rows(
                self.words, [(np.arange(len(tokens.hashes)), tokens.hashes)]
            ),
            "grams": _lookup_feature_rows(self.grams, tokens.grams()),
        }
        known_ids = np.union1d(matches["words"][0], matches["grams"][0])
        id_map = np.zeros(len(tokens.hashes), np.int32)
        id_map[known_ids] = np.arange(1, len(known_ids) + 1)
        windows = build_sliding_windows(
            Ragged(id_map[tokens.by_text.values], tokens.by_text.offsets)
        )
        lookups = {
            table: (id_map[word_ids], rows)
            for table, (word_ids, rows) in matches.items()
        }
        return EncodedInputs(windows, lookups, len(known_ids))


def build_sliding_windows(texts: Ragged) -> Ragged:
    """Cover each text with overlapping windows of word IDs. Short texts are padded with -1."""
    last_starts = np.maximum(texts.lengths - WINDOW_WORDS, 0)
    window_counts = 1 + (last_starts + WINDOW_STRIDE - 1) // WINDOW_STRIDE
    text_idx, window_idx = enumerate_rows(window_counts)
    starts = texts.offsets[text_idx] + np.minimum(
        window_idx * WINDOW_STRIDE, last_starts[text_idx]
    )
    positions = starts[:, None] + np.arange(WINDOW_WORDS)
    positions[positions >= texts.offsets[text_idx + 1, None]] = -1
    return Ragged(
        np.append(texts.values, np.int32(-1))[positions],
        lengths_to_offsets(window_counts),
    )


def _flag_near_duplicates(tokens: Tokens) -> np.ndarray:
    """Flag texts that share their minimum or maximum word-trigram hash with an earlier text."""
    signatures = []
    for word_ids in tokens.by_text.rows():
        hashes = tokens.hashes[word_ids]
        trigrams = mix64(
            mix64(mix64(hashes) + np.roll(hashes, 1)) + np.roll(hashes, 2)
        ).view(np.int64)
        signatures.append((trigrams.min(), trigrams.max()) if len(word_ids) else (0, 0))
    return pd.DataFrame(signatures).apply(pd.Series.duplicated).any(axis=1).to_numpy()


def _lookup_feature_rows(
    vocab: pd.Series, candidates: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Look up (word ID, key) pairs and return matching word IDs stacked on their `vocab` rows."""
    matches = []
    for word_ids, keys in candidates:
        rows = vocab.index.get_indexer(keys)
        matches.append([word_ids[rows >= 0], rows[rows >= 0]])
    return np.hstack(matches)


def _select_significant_features(
    keys: np.ndarray, counts: np.ndarray, class_priors: np.ndarray
) -> pd.Series:
    """Return log-odds ratios of the keys that pass a G-test on their per-class counts."""
    expected = np.maximum(counts.sum(axis=0), 1) * class_priors
    significance = (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    log_negative, log_positive = np.log(counts / class_priors + _PRIOR_COUNT)
    significance[log_positive - log_negative < 1] = 0
    selected = np.argsort(-significance, kind="stable")[:_MAX_SELECTED_FEATURES]
    selected = selected[significance[selected] >= _MIN_SIGNIFICANCE]
    return pd.Series((log_positive - log_negative)[selected], keys[selected])
