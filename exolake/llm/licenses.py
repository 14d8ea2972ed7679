"""Find licence notices using an exact set-similarity join between text blocks and templates.

A block matches a template if it contains at least a `threshold` fraction of the template's distinct
words. Words are ordered by ascending corpus frequency, and three filters prune pairs that cannot
match (Xiao, Wang, Lin and Yu, WWW 2008):

- length: the block has fewer template words than the required overlap;
- prefix: the block has no word from the template's prefix (its rarest words), which a match needs;
- position: too few words follow the shared word in either the block or the template.

Remaining candidates are verified by set intersection, so the result equals an all-pairs comparison.
"""

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from exolake.llm.documents import ascii_lower, text_or_empty, words_of
from exolake.llm.license_notices import LICENSE_PHRASES, LICENSE_TEMPLATES
from exolake.storage.scratch import materialize

CONTAINMENT_THRESHOLD = 0.8
# Template words are embedded in the query plan and broadcast, so their total size is capped.
MAX_TEMPLATE_CHARACTERS = 2_000_000
# A block is a sentence. It may span multiple lines, but ends at a blank line.
_BLOCK_DELIMITER_PATTERN = r"[.!?]\s|\n\r?\n"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `mentions`, `matches`, `labels` and `score` for each row.

    `mentions` lists (word, label) for each phrase occurrence, where `word` is its start position.
    Phrases must be lowercase and single-spaced. `matches` lists (block, label, containment) for
    each block that matches one of the (label, text) `templates`. `labels` is the sorted union of
    the labels from both. `score` is 1 if there is a mention, otherwise the highest containment, or
    0 if nothing matches. Null and empty texts have no words and score 0. Templates without words
    never match.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_CHARACTERS} template characters at once"
        )
    spark = docs.sparkSession
    tokenized_templates = _tokenize_templates(spark, templates)
    vocabulary = sorted({word for _, words in tokenized_templates for word in words})

    scanned = materialize(_scan_documents(docs, vocabulary, phrases), "license-blocks")
    blocks = scanned.select("row_number", F.inline("blocks"))
    ranks = _rank_words_by_frequency(blocks, vocabulary)
    matches = (
        _containment_join(blocks, tokenized_templates, ranks, threshold)
        .groupBy("row_number")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("block", "label", "containment"))
            ).alias("found")
        )
    )
    empty_matches = F.array().cast(matches.schema["found"].dataType)
    labels = F.array_union("mentions.label", "matches.label")
    max_containment = F.coalesce(F.array_max("matches.containment"), F.lit(0.0))
    return (
        scanned.join(matches, "row_number", "left")
        .select(
            "doc_id",
            "n_words",
            "mentions",
            F.coalesce("found", empty_matches).alias("matches"),
        )
        .withColumn("labels", F.sort_array(labels))
        .withColumn(
            "score", F.when(F.size("mentions") > 0, 1.0).otherwise(max_containment)
        )
    )


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[tuple[str, list[str]]]:
    """Return each template's label and distinct words, tokenized the same way as the documents."""
    rows = [{"label": label, "text": text} for label, text in templates]
    templates_df = _create_literal_df(spark, rows, "label string, text string")
    words = F.array_distinct(words_of(ascii_lower(F.col("text"))))
    return [
        (label, words)
        for label, words in templates_df.select("label", words).collect()
        if words
    ]


def _scan_documents(
    docs: DataFrame, vocabulary: list[str], phrases: Mapping[str, str]
) -> DataFrame:
    """Extract mentions and blocks in a single pass. Blocks keep only the words in `vocabulary`."""
    sentences = F.transform(
        F.split(ascii_lower(text_or_empty()), _BLOCK_DELIMITER_PATTERN), words_of
    )
    blocks = F.transform(
        "sentences",
        lambda words, block_index: F.struct(
            block_index.alias("block"),
            F.filter(words, lambda word: word.isin(vocabulary)).alias("words"),
        ),
    )
    return (
        docs.select("doc_id", sentences.alias("sentences"))
        .withColumn("words", F.flatten("sentences"))
        .withColumn("spaced", F.array_join("words", " "))
        .select(
            F.monotonically_increasing_id().alias("row_number"),
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            _find_mentions(F.col("words"), F.col("spaced"), phrases).alias("mentions"),
            F.filter(blocks, lambda block: F.size(block["words"]) > 0).alias("blocks"),
        )
    )


def _find_mentions(
    words: Column, normalized_text: Column, phrases: Mapping[str, str]
) -> Column:
    empty_mentions = F.array().cast("array<struct<word:long,label:string>>")

    def find_phrase(phrase: str, label: str) -> Column:
        tokens = phrase.split(" ")
        starts = F.filter(
            F.sequence(F.lit(0), F.size(words) - 1),
            lambda i: (words[i] == tokens[0])
            & (F.slice(words, i + 1, len(tokens)) == F.lit(tokens)),
        )
        mentions = F.transform(
            starts,
            lambda i: F.struct(
                i.cast("long").alias("word"), F.lit(label).alias("label")
            ),
        )
        return F.when(normalized_text.contains(phrase), mentions).otherwise(
            empty_mentions
        )

    return F.sort_array(
        reduce(
            F.concat, (find_phrase(*item) for item in phrases.items()), empty_mentions
        )
    )


def _rank_words_by_frequency(
    blocks: DataFrame, vocabulary: list[str]
) -> dict[str, int]:
    """Rank template words by their frequency in the whole corpus, rarest first."""
    counts = dict(
        blocks.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    sorted_words = sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))
    return {word: rank for rank, word in enumerate(sorted_words)}


def _containment_join(
    blocks: DataFrame,
    tokenized_templates: list[tuple[str, list[str]]],
    ranks: dict[str, int],
    threshold: float,
) -> DataFrame:
    """Return (row_number, block, label, containment) for all matches, possibly with duplicates."""
    prefixes = []
    for label, words in tokenized_templates:
        template = sorted(ranks[word] for word in words)
        required_overlap = next(
            n for n in range(1, len(template) + 1) if n / len(template) >= threshold
        )
        prefixes += [
            {
                "rank": rank,
                "label": label,
                "template": template,
                "needed": required_overlap,
                "skipped": position,
            }
            for position, rank in enumerate(
                template[: len(template) - required_overlap + 1]
            )
        ]
    prefix_index = _create_literal_df(
        blocks.sparkSession,
        prefixes,
        "rank int, label string, template array<int>, needed int, skipped int",
    )
    min_required_overlap = min((entry["needed"] for entry in prefixes), default=1)
    prefix_ranks = {entry["rank"] for entry in prefixes}
    prefix_words = [word for word, rank in ranks.items() if rank in prefix_ranks]

    rank_map = F.from_json(F.lit(json.dumps(ranks)), "map<string,int>")
    sorted_ranks = F.sort_array(
        F.array_distinct(F.transform("words", lambda word: rank_map[word]))
    )
    max_overlap = F.least(
        F.size("ranks") - F.col("place"), F.size("template") - F.col("skipped")
    )
    overlap = F.size(F.array_intersect("ranks", "template"))
    return (
        blocks.where(F.size("words") >= min_required_overlap)
        .where(F.exists("words", lambda word: word.isin(prefix_words)))
        .select("row_number", "block", sorted_ranks.alias("ranks"))
        .select("*", F.posexplode_outer("ranks").alias("place", "rank"))
        .join(F.broadcast(prefix_index), "rank")
        .where((F.size("ranks") >= F.col("needed")) & (max_overlap >= F.col("needed")))
        .where(overlap >= F.col("needed"))
        .select(
            "row_number",
            "block",
            "label",
            (overlap / F.size("template")).alias("containment"),
        )
    )


def _create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Build a small DataFrame in the JVM, since `createDataFrame` would start Python workers."""
    parsed = F.from_json(F.lit(json.dumps(rows)), ArrayType(StructType.fromDDL(schema)))
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
