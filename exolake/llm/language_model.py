"""Score documents by masked pseudo-likelihood (Salazar, Liang, Nguyen and Kirchhoff, ACL 2020).

Each word is masked in turn and predicted from its left and right context by `window_network`, and
the log probabilities are summed. Word counting and training both cover the whole corpus: tasks
train on shards in parallel, and Spark averages their weights after each stage.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exolake.llm import window_network
from exolake.llm.documents import (
    DOC_KEY,
    join_doc_results,
    with_doc_key,
    text_or_empty,
    unpack_with_results,
)
from exolake.llm.text_arrays import Ragged, Words, pieces, apply_in_batches
from exolake.llm.training import Parameters
from exolake.operators.joins import skew_join
from exolake.storage.scratch import materialize_large

# Maximum number of words sent to tasks. Counts for the remaining words are joined in Spark.
MAX_VOCABULARY = 250_000
SHARD_WORDS = 1_000_000
# End of each training stage, in sixteenths of the corpus. Early stages are short because the
# per-task weights diverge fastest at the start.
_STAGE_BOUNDARIES = (1, 4, 16)
_LEARNING_RATE = 0.02
_DEDICATED_SYMBOLS = 2000
_UNKNOWN_SYMBOL = window_network.NUM_SYMBOLS - 1
_TRAINABLE_PARAMETERS = ("embeddings", "hidden", "classes", "members")


@dataclass(frozen=True)
class Lexicon:
    """Maps each word to a network symbol and to its share of that symbol's corpus count.

    The most frequent words have dedicated symbols, the next most frequent share symbols, and the
    rest map to the unknown symbol. Shares are proportional to word counts. The last array entry
    (index -1) represents an out-of-vocabulary word seen at most once. The `tail` table holds
    (word, count) for out-of-vocabulary words seen more than once.
    """

    words: pd.Index
    symbols: np.ndarray
    log_shares: np.ndarray
    symbol_counts: np.ndarray
    tail: DataFrame | None

    def head(self) -> "Lexicon":
        """Return a copy without the `tail` table, which is bounded in size and can go to tasks."""
        return replace(self, tail=None)

    def encode(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Tokenize the texts and apply `look_up` to their words."""
        return self.look_up(Words.of(texts).hashes)

    def look_up(self, hashes: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return each word's symbol and log share, assuming a count of 1 for tail words."""
        ranks = self.words.get_indexer(hashes.values)
        return Ragged(self.symbols[ranks], hashes.offsets), self.log_shares[ranks]


@dataclass(frozen=True)
class LanguageModel:
    """A lexicon and the network weights. Tasks receive 18 bytes per head word plus 300 kB.

    The lexicon's tail is a scratch table that is available until the application ends.
    """

    lexicon: Lexicon
    parameters: Parameters


def train_language_model(
    docs: DataFrame,
    max_vocabulary: int = MAX_VOCABULARY,
    shard_words: int = SHARD_WORDS,
) -> LanguageModel:
    """Count words across all rows, then train for one epoch on the deduplicated texts.

    Texts are sharded by hash, so the model does not depend on the input's storage layout.
    """
    texts = docs.select(F.make_valid_utf8(text_or_empty()).alias("text"))
    lexicon = build_lexicon(texts, max_vocabulary)
    head_lexicon = lexicon.head()

    @F.arrow_udf("binary")
    def encode_texts(batch: pa.Array) -> pa.Array:
        return apply_in_batches(
            lambda chunk: head_lexicon.encode(chunk)[0].to_arrow(), batch
        )

    encoded = texts.select(encode_texts("text").alias("symbols")).distinct()
    encoded = encoded.withColumns(
        {"hash": F.xxhash64("symbols"), "bytes": F.length("symbols")}
    )
    encoded = materialize_large(encoded, "symbols").where(F.col("bytes") > 0)

    parameters = window_network.init_parameters(lexicon.symbol_counts)
    for start, end in pairwise((0, *_STAGE_BOUNDARIES)):
        stage_df = encoded.where(
            F.shiftrightunsigned("hash", 60).between(start, end - 1)
        )
        parameters = _train_stage(stage_df, parameters, shard_words)
    return LanguageModel(lexicon, parameters)


def score_pseudo_likelihood(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `n_words`, the total `log_likelihood`, and the per-word pseudo-`perplexity`.

    Lower perplexity means the text is more similar to the training corpus. Null texts and texts
    without words get a log-likelihood of 0 and a null perplexity.
    """
    head_lexicon = model.lexicon.head()
    parameters = model.parameters

    @F.arrow_udf(
        "struct<n_words:long,head_sum:double,tail:array<struct<word:long,uses:long>>>"
    )
    def score_texts(texts: pa.Array) -> pa.Array:
        return apply_in_batches(
            lambda chunk: _score_with_head_vocabulary(head_lexicon, parameters, chunk),
            texts,
        )

    head_sums = with_doc_key(docs).select(
        *DOC_KEY, score_texts(F.make_valid_utf8("text")).alias("sums")
    )
    head_sums = materialize_large(
        head_sums.select(*DOC_KEY, "sums.*").dropDuplicates(list(DOC_KEY)), "head-sums"
    )
    # Tail words were scored with a count of 1, so add log(count) for each occurrence.
    tail_sums = (
        skew_join(
            head_sums.select(*DOC_KEY, F.inline("tail")),
            model.lexicon.tail,
            "word",
            "inner",
        )
        .groupBy(*DOC_KEY)
        .agg(F.sum(F.col("uses") * F.log("count")).alias("tail_sum"))
    )
    scored = join_doc_results(
        docs, head_sums.drop("tail").join(tail_sums, list(DOC_KEY), "left")
    )
    num_words = F.col("n_words")
    log_likelihood = F.col("head_sum") + F.coalesce("tail_sum", F.lit(0.0))
    perplexity = F.exp(F.try_divide(-log_likelihood, num_words))
    return unpack_with_results(
        scored,
        {
            "n_words": num_words,
            "log_likelihood": log_likelihood,
            "perplexity": perplexity,
        },
    )


def build_lexicon(texts: DataFrame, max_words: int) -> Lexicon:
    """Build a lexicon from word counts in the `text` column, with at most `max_words` head words."""
    counts = texts.mapInArrow(_count_words, "word long, count long")
    counts = materialize_large(
        counts.groupBy("word").agg(F.sum("count").alias("count")), "words"
    )
    # Safe to collect: a corpus of N words has at most sqrt(2N) distinct counts.
    count_histogram = (
        counts.groupBy("count").agg(F.count("*").alias("words")).toPandas()
    )
    count_histogram = count_histogram.sort_values("count", ascending=False)
    rare_counts = count_histogram[
        (count_histogram["words"].cumsum() > max_words)
        | (count_histogram["count"] == 1)
    ]
    in_head = F.col("count") > int(max(rare_counts["count"], default=0))
    head_counts = counts.where(in_head).toArrow()
    head_counts = head_counts.sort_by([("count", "descending"), ("word", "ascending")])

    ranks = np.arange(len(head_counts))
    shared_symbols = _DEDICATED_SYMBOLS + ranks % (_UNKNOWN_SYMBOL - _DEDICATED_SYMBOLS)
    symbols = np.append(
        np.where(ranks < _DEDICATED_SYMBOLS, ranks, shared_symbols), _UNKNOWN_SYMBOL
    )
    frequencies = np.append(
        head_counts["count"].to_numpy(), 1 + rare_counts["count"] @ rare_counts["words"]
    )
    symbol_counts = np.bincount(
        symbols, frequencies.astype(np.float64), window_network.NUM_SYMBOLS
    )
    log_shares = np.log(frequencies.astype(np.float64) / symbol_counts[symbols])
    log_shares[-1] = -np.log(symbol_counts[_UNKNOWN_SYMBOL])
    words = pd.Index(head_counts["word"].to_numpy().view(np.uint64))
    tail = counts.where(~in_head & (F.col("count") > 1))
    return Lexicon(words, symbols.astype(np.uint16), log_shares, symbol_counts, tail)


def _score_with_head_vocabulary(
    head_lexicon: Lexicon, parameters: Parameters, texts: pa.Array
) -> pa.Array:
    """Return each text's word count, head-only log-likelihood and out-of-vocabulary word counts."""
    hashes = Words.of(texts).hashes
    symbols, log_shares = head_lexicon.look_up(hashes)
    log_probs = (
        window_network.compute_log_probabilities(parameters, symbols) + log_shares
    )
    tail_counts = _word_counts_per_text(hashes.where(symbols.values == _UNKNOWN_SYMBOL))
    fields = [symbols.lengths, symbols.sums(log_probs), tail_counts]
    return pa.StructArray.from_arrays(fields, ["n_words", "head_sum", "tail"])


def _word_counts_per_text(hashes: Ragged) -> pa.Array:
    """Return a list of (word, uses) for each text, with one entry per distinct word."""
    text_indices = hashes.owners()
    words = hashes.values[np.lexsort((hashes.values, text_indices))].view(np.int64)
    is_first = np.ones(len(words), bool)
    is_first[1:] = (words[1:] != words[:-1]) | (text_indices[1:] != text_indices[:-1])
    distinct_words = Ragged(words, hashes.offsets).where(is_first)
    counts = np.diff(np.flatnonzero(is_first), append=len(words))
    entries = pa.StructArray.from_arrays(
        [distinct_words.values, counts], ["word", "uses"]
    )
    return pa.ListArray.from_arrays(distinct_words.offsets.astype(np.int32), entries)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = np.concatenate(
            [Words.of(chunk).hashes.values for chunk in pieces(batch["text"])]
        )
        words, counts = np.unique(hashes, return_counts=True)
        yield pa.record_batch({"word": words.view(np.int64), "count": counts})


def _train_stage(
    encoded: DataFrame, parameters: Parameters, shard_words: int
) -> Parameters:
    """Train each shard from the same parameters and average the results, weighted by shard size."""
    num_words = (encoded.agg(F.sum("bytes")).first()[0] or 0) // 2
    if not num_words:
        return parameters

    def train_shard(shard: pa.Table) -> pa.Table:
        texts = Ragged.from_arrow(shard.sort_by("hash")["symbols"], np.uint16)
        trained = window_network.train_epoch(parameters, texts, _LEARNING_RATE)
        values = np.concatenate(
            [trained[name].ravel() for name in _TRAINABLE_PARAMETERS], dtype=np.float64
        )
        return pa.table(
            {
                "index": np.arange(len(values)),
                "part": values * len(texts.values) / num_words,
            }
        )

    averaged = (
        encoded.groupBy(
            F.pmod("hash", F.lit(-(-num_words // shard_words))).alias("shard")
        )
        .applyInArrow(train_shard, "index long, part double")
        .groupBy("index")
        .agg(F.sum("part").cast("float").alias("value"))
    )
    values = averaged.toArrow().sort_by("index")["value"].to_numpy()
    flat_params = np.split(
        values,
        np.cumsum([parameters[name].size for name in _TRAINABLE_PARAMETERS])[:-1],
    )
    return parameters | {
        name: flat_param.reshape(parameters[name].shape)
        for name, flat_param in zip(_TRAINABLE_PARAMETERS, flat_params, strict=True)
    }
