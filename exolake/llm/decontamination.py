"""Find and remove benchmark passages in training documents.

Benchmark word n-grams are matched against document n-grams with a broadcast hash join. Each match
is verified against the actual words to rule out hash collisions. Only matches are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exolake.llm import spans
from exolake.llm.documents import (
    DOC_KEY,
    SEPARATOR_PATTERN,
    WORD_PATTERN,
    ascii_lower,
    join_doc_results,
    with_doc_key,
    text_or_empty,
    unpack_with_results,
    words_of,
)
from exolake.operators.joins import skew_join
from exolake.storage.scratch import materialize

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_ENTRY = 64
# Scan documents in overlapping chunks so that row size does not grow with document length.
_CHUNK_WORDS = 256


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_spans` (word positions), `item_ids` and `contaminated`.

    `benchmark` must have `item_id` and `text` columns. An n-gram is `ngram_size` consecutive words
    of an item, or the whole item if it is shorter. ASCII letters are lowercased before matching.
    A word counts as a hit if it is part of a matching n-gram. Texts without words never match.
    Items with a null id still match, but are omitted from `item_ids`. If the n-grams exceed
    `max_broadcast_bytes`, a shuffle join is used instead and gives the same result.
    """
    matches = _find_benchmark_matches(docs, benchmark, ngram_size, max_broadcast_bytes)
    joined = join_doc_results(
        docs, matches, n_words=F.size(words_of(F.col("text"))).cast("long")
    )
    hit_spans = spans.spans_or_empty(F.col("spans"))
    empty_item_ids = F.array().cast(joined.schema["item_ids"].dataType)
    return unpack_with_results(
        joined,
        {
            "n_words": F.col("n_words"),
            "n_hit": spans.covered_length(hit_spans),
            "hit_spans": hit_spans,
            "item_ids": F.coalesce("item_ids", empty_item_ids),
            "contaminated": F.isnotnull("spans"),
        },
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows that `find_contamination` does not flag, unchanged."""
    joined = join_doc_results(
        docs, _find_benchmark_matches(docs, benchmark, ngram_size, max_broadcast_bytes)
    )
    return unpack_with_results(joined.where(F.isnull("spans")), {})


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return all rows, with matched words and their trailing separators removed from `text`."""
    joined = join_doc_results(
        docs, _find_benchmark_matches(docs, benchmark, ngram_size, max_broadcast_bytes)
    )
    tokens = F.regexp_extract_all(
        "text", F.lit(f"{WORD_PATTERN}{SEPARATOR_PATTERN}*"), 0
    )
    clean_tokens = spans.evaluate_once(
        tokens, lambda arr: spans.filter_outside_spans(arr, F.col("spans"))
    )
    clean_text = F.concat(
        F.regexp_extract("text", f"^{SEPARATOR_PATTERN}*", 0),
        F.array_join(clean_tokens, ""),
    )
    text = F.when(F.isnotnull("spans"), clean_text).otherwise(F.col("row.text"))
    return unpack_with_results(joined, {"text": text})


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, max_broadcast_bytes: int
) -> DataFrame:
    """Return the `DOC_KEY` columns, `spans` and `item_ids` for each contaminated document."""
    item_ngrams = materialize(_benchmark_ngrams(benchmark, ngram_size), "item-windows")
    distinct_ngrams = item_ngrams.select("hash", "window").distinct()
    ngram_lengths, estimated_bytes = item_ngrams.agg(
        F.collect_set("length"), F.sum(F.octet_length("window") + _BYTES_PER_ENTRY)
    ).first()
    can_broadcast = (estimated_bytes or 0) <= max_broadcast_bytes

    doc_ngrams = _document_ngrams(docs, ngram_lengths or [ngram_size])
    words = F.slice("words", F.col("offset") + 1, F.col("length"))
    doc_ngrams = doc_ngrams.withColumn("hash", F.xxhash64(words))
    if can_broadcast:
        matches = doc_ngrams.join(F.broadcast(distinct_ngrams), "hash").where(
            _join_words(words) == F.col("window")
        )
    else:
        matches = skew_join(
            doc_ngrams.withColumn("window", _join_words(words)),
            distinct_ngrams,
            "window",
            "semi",
        )

    start = F.col("base") + F.col("offset")
    matches = matches.select(
        *DOC_KEY, "window", start.alias("start"), (start + F.col("length")).alias("end")
    )
    matches = materialize(matches.distinct(), "hits")
    doc_spans = matches.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(F.collect_list("end")).alias("ends"),
    )
    doc_spans = doc_spans.select(
        *DOC_KEY, spans.merge_spans(F.col("starts"), F.col("ends")).alias("spans")
    )
    matched_items = (
        skew_join(
            matches.select(*DOC_KEY, "window").distinct(),
            item_ngrams,
            "window",
            "inner",
        )
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return doc_spans.join(matched_items, list(DOC_KEY))


def _benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return the distinct benchmark n-grams as (item_id, window, hash, length) rows."""
    items = benchmark.select(
        "item_id", words_of(ascii_lower(text_or_empty())).alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    ngrams = F.transform(starts, lambda start: F.slice("words", start, ngram_size))
    words = F.col("words")
    return (
        items.select("item_id", F.explode(ngrams).alias("words"))
        .where(F.size(words) > 0)
        .select(
            "item_id",
            _join_words(words).alias("window"),
            F.xxhash64(words).alias("hash"),
            F.size(words).alias("length"),
        )
        .distinct()
    )


def _document_ngrams(docs: DataFrame, ngram_lengths: list[int]) -> DataFrame:
    """Return each n-gram as an `offset` and `length` into a chunk of `words` starting at `base`."""
    tokenized = with_doc_key(docs).select(
        *DOC_KEY, words_of(ascii_lower(F.col("text"))).alias("all_words")
    )
    chunk_length = _CHUNK_WORDS + max(ngram_lengths) - 1
    chunks = F.transform(
        F.sequence(F.lit(0), F.size("all_words"), F.lit(_CHUNK_WORDS)),
        lambda base: F.struct(
            base.alias("base"),
            F.slice("all_words", base + 1, chunk_length).alias("words"),
        ),
    )
    last_offset = F.least(F.size("words") - F.col("length"), F.lit(_CHUNK_WORDS - 1))
    return (
        tokenized.select(*DOC_KEY, F.inline(chunks))
        .withColumn("length", F.explode(F.lit(ngram_lengths)))
        .where(last_offset >= 0)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), last_offset)))
    )


def _join_words(words: Column) -> Column:
    return F.array_join(words, " ")
