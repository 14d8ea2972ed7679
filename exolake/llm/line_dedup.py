"""Deduplicate repeated runs of lines using a suffix array over line hashes.

A unique line cannot be part of a repeat, so it only delimits the segments of repeated lines. These
segments are the input strings of the suffix array. Suffixes that start with the same run form a
longest common prefix (LCP) interval; the earliest is the original and the others are duplicates.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exolake.llm import spans
from exolake.llm.documents import (
    DOC_KEY,
    WORD_PATTERN,
    filter_later_occurrences,
    join_doc_results,
    with_doc_key,
    filter_repeated,
    unpack_with_results,
)
from exolake.llm.suffix_array import SuffixArray, find_longest_repeats
from exolake.operators.joins import skew_join
from exolake.storage.scratch import materialize

MIN_RUN_LINES = 2
MIN_LINE_CHARS = 40
# Fewer documents than this can share a short line by chance.
MIN_DOCUMENTS = 5


def remove_repeated_lines(
    docs: DataFrame,
    min_run_lines: int = MIN_RUN_LINES,
    min_line_chars: int = MIN_LINE_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Remove repeated lines from `text`, and add `n_lines`, `n_removed` and two span arrays.

    A line is removed if it is part of a run of at least `min_run_lines` lines that also starts at
    an earlier position, ordered by document id and line number. A single line counts as such a run
    if it has at least `min_line_chars` characters, or if it contains a word and appears in at least
    `min_documents` documents. Other short lines, like `}`, are kept unless they are part of a
    longer repeat. The first occurrence of every line is kept. Lines are split on line feeds and
    trimmed before comparison. Blank lines neither count towards a run nor break it, and are only
    removed from inside a removed run.

    `removed_lines` holds the spans of removed line numbers (0-based). `repeated_runs` holds the
    maximal runs of at least `min_run_lines` lines that occur at least twice, including originals;
    these may overlap. Null and empty texts have no lines and are returned unchanged. A text may
    have all of its lines removed.
    """
    removed_spans = spans.spans_or_empty(F.col("removed"))
    n_lines = F.when(F.col("text") == "", 0).otherwise(F.size(F.split("text", "\n")))
    return unpack_with_results(
        _with_duplicate_spans(docs, min_run_lines, min_line_chars, min_documents),
        {
            "text": _text_without_removed_lines(),
            "n_lines": n_lines.cast("long"),
            "n_removed": spans.covered_length(removed_spans),
            "removed_lines": removed_spans,
            "repeated_runs": spans.spans_or_empty(F.col("runs")),
        },
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_run_lines: int = MIN_RUN_LINES,
    min_line_chars: int = MIN_LINE_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Deduplicate `text` like `remove_repeated_lines`, and drop rows that become blank."""
    annotated = _with_duplicate_spans(
        docs, min_run_lines, min_line_chars, min_documents
    )
    text = F.col("text")
    removed_spans = spans.spans_or_empty(F.col("removed"))
    keep_row = (F.size(removed_spans) == 0) | text.rlike(r"\S")
    return unpack_with_results(
        annotated.withColumn("text", _text_without_removed_lines()).where(keep_row),
        {"text": text},
    )


def _text_without_removed_lines() -> Column:
    lines = F.split("text", "\n")
    removed_spans = F.col("removed")
    kept_lines = spans.evaluate_once(
        lines, lambda arr: spans.filter_outside_spans(arr, removed_spans)
    )
    return F.when(F.size(removed_spans) > 0, F.array_join(kept_lines, "\n")).otherwise(
        F.col("row.text")
    )


def _with_duplicate_spans(
    docs: DataFrame, min_run_lines: int, min_line_chars: int, min_documents: int
) -> DataFrame:
    """Add the span arrays `runs` and `removed`, which may be null for rows without spans."""
    if min_run_lines < 1:
        raise ValueError("A run has at least one line")
    lines = materialize(
        _build_repeated_line_sequences(docs, min_line_chars), "repeated-lines"
    )
    suffix_array = SuffixArray.build(lines)
    common_prefixes = suffix_array.common_prefixes()

    ranks = suffix_array.intervals(common_prefixes, min_run_lines)
    ranks = ranks.join(find_longest_repeats(common_prefixes), "rank")
    run_starts = skew_join(
        suffix_array.suffixes(),
        ranks.where(F.col("repeat") >= min_run_lines),
        "rank",
        "inner",
    )
    run_starts = materialize(
        run_starts.select("position", "interval", "repeat"), "run-starts"
    )
    duplicate_runs = filter_later_occurrences(run_starts, "interval", ["position"])
    duplicate_lines = _find_duplicate_lines(lines, min_documents)
    run_lengths = (
        run_starts.select("position", "repeat", F.lit(0).alias("copied"))
        .union(duplicate_runs.select("position", F.lit(0), F.lit(min_run_lines)))
        .union(duplicate_lines.select("position", F.lit(0), F.lit(1)))
        .groupBy("position")
        .agg(F.max("repeat").alias("repeat"), F.max("copied").alias("copied"))
    )
    doc_spans = _collect_document_spans(lines.join(run_lengths, "position", "left"))
    return join_doc_results(docs, materialize(doc_spans, "line-spans"))


def _find_duplicate_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return all but the first occurrence of each line that qualifies as a single-line run."""
    candidates = lines.where(F.col("is_long") | F.col("has_word"))
    first_occurrences = (
        candidates.groupBy("symbol", "is_long")
        .agg(
            F.min("position").alias("original"),
            F.count_distinct(*DOC_KEY).alias("documents"),
        )
        .where(F.col("is_long") | (F.col("documents") >= min_documents))
        .select("symbol", "original")
    )
    joined = skew_join(candidates, first_occurrences, "symbol", "inner")
    return joined.where(F.col("position") != F.col("original"))


def _build_repeated_line_sequences(docs: DataFrame, min_line_chars: int) -> DataFrame:
    """Return the lines that occur more than once as suffix array input, in corpus order."""
    trimmed_lines = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    line_structs = F.transform(
        trimmed_lines,
        lambda line, line_number: F.when(
            line != "",
            F.struct(
                line_number.alias("line"),
                F.xxhash64(line).alias("symbol"),
                (F.substring(line, max(min_line_chars, 1), 1) != "").alias("is_long"),
                line.rlike(WORD_PATTERN).alias("has_word"),
            ),
        ),
    )
    lines = (
        with_doc_key(docs)
        .select(*DOC_KEY, F.array_compact(line_structs).alias("lines"))
        .distinct()
        .select(*DOC_KEY, F.posexplode_outer("lines").alias("number", "entry"))
        .select(*DOC_KEY, "number", "entry.*")
    )
    lines = materialize(lines, "lines").where(F.isnotnull("number"))

    doc_window = Window.partitionBy(*DOC_KEY).orderBy("number")
    segment_window = Window.partitionBy(*DOC_KEY, "stretch")
    # Range partitioning keeps each document in one partition, so the windows need no extra shuffle.
    return (
        filter_repeated(lines, "symbol")
        .repartitionByRange(*DOC_KEY)
        .withColumn("stretch", F.col("number") - F.row_number().over(doc_window))
        .withColumn("length", F.count("*").over(segment_window))
        .withColumn("rest", F.max("number").over(segment_window) - F.col("number") + 1)
        .sortWithinPartitions(*DOC_KEY, "number")
        .withColumn("position", F.monotonically_increasing_id())
        .withColumn("end", F.col("position") + F.col("rest"))
        .select(
            *DOC_KEY,
            "line",
            "symbol",
            "is_long",
            "has_word",
            "position",
            "end",
            "length",
        )
    )


def _collect_document_spans(annotated_lines: DataFrame) -> DataFrame:
    """Convert the run lengths at each repeated line into per-document spans of line numbers."""
    line_struct = F.struct(
        "line", F.col("repeat").cast("int").alias("repeat"), "copied"
    )
    doc_lines = annotated_lines.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_list(line_struct)).alias("lines")
    )
    lines = F.col("lines")

    def build_spans(
        length_field: str, predicate: Callable[[Column, Column], Column]
    ) -> Column:
        def to_span(line: Column, i: Column) -> Column:
            last_line = F.get(lines, i + line[length_field] - 1)["line"]
            return F.when(
                (line[length_field] > 0) & predicate(line, i),
                spans.span(line["line"], last_line + 1),
            )

        return F.array_compact(F.transform(lines, to_span))

    def is_maximal(line: Column, i: Column) -> Column:
        return F.coalesce(F.get(lines, i - 1)["repeat"], F.lit(0)) <= line["repeat"]

    return (
        doc_lines.select(
            *DOC_KEY,
            build_spans("repeat", is_maximal).alias("runs"),
            build_spans("copied", lambda *_: F.lit(True)).alias("copies"),
        )
        .select(
            *DOC_KEY,
            "runs",
            F.sort_array("copies.start").alias("starts"),
            F.sort_array("copies.end").alias("ends"),
        )
        .select(
            *DOC_KEY,
            "runs",
            spans.merge_spans(F.col("starts"), F.col("ends")).alias("removed"),
        )
    )
