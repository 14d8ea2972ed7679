"""Helpers for keying documents and joining results to them without column name collisions."""

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exolake.operators.columns import quoted
from exolake.operators.joins import skew_join

# Composite key that identifies a document. Sorting by it orders documents by id, nulls last.
DOC_KEY = ("id_key", "text_key")

# A word is a run of ASCII letters, digits and non-ASCII characters. Java matches this positive
# character class about ten times faster than the negated separator class.
WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Return the `DOC_KEY` columns, a non-null `text`, and the input columns in a `row` struct."""
    doc_id = F.col("doc_id").cast("long")
    return docs.select(
        F.coalesce(doc_id, F.lit(2**63 - 1)).alias("id_key"),
        F.xxhash64(text_or_empty(), doc_id.isNull()).alias("text_key"),
        text_or_empty().alias("text"),
        F.struct(*map(quoted, docs.columns)).alias("row"),
    )


def join_doc_results(
    docs: DataFrame, results: DataFrame, **metrics: Column
) -> DataFrame:
    """Left-join `results`, which must have at most one row per `DOC_KEY`, to `with_doc_key(docs)`.

    Text `metrics` are computed before the join, so the text is shuffled once, or not at all if the
    caller drops it. Heavily duplicated rows can be split across tasks to handle skew.
    """
    joined = skew_join(
        with_doc_key(docs).withColumns(metrics).drop("text"), results, DOC_KEY
    )
    return joined.withColumn("text", F.col("row.text")).withColumn(
        "text", text_or_empty()
    )


def unpack_with_results(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Unpack the `row` struct and append `results`, replacing any columns with the same name."""
    input_cols = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(input_cols | {name: c.alias(name) for name, c in results.items()}).values()
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def words_of(text: Column) -> Column:
    """Tokenize text into an ordered array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def filter_repeated(df: DataFrame, key_col: str) -> DataFrame:
    """Return the rows whose `key_col` value occurs more than once."""
    duplicate_keys = (
        df.groupBy(key_col).count().where(F.col("count") > 1).select(key_col)
    )
    return skew_join(df, duplicate_keys, key_col, "left_semi")


def filter_later_occurrences(
    df: DataFrame, key_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the rows whose `key_col` value also occurs in an earlier row, by `order_by`."""
    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    first_occurrences = df.groupBy(key_col).agg(F.min(sort_key).alias("first_place"))
    joined = skew_join(df, first_occurrences, key_col, "inner")
    return joined.where(sort_key != F.col("first_place")).drop("first_place")
