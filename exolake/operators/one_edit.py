"""Fuzzy-join two sets of strings on an edit distance of exactly one, without a cross join.

Each string is indexed by blocking keys: the string with a wildcard at one position. Two different
strings share a key only if a single substitution, insertion or deletion at that position turns one
into the other. Apart from equal strings and hash collisions, every candidate pair is therefore a
true match, however similar the strings are otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def find_one_edit_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the row pairs whose `text` is one code point edit apart, as structs `left`, `right`.

    On each side, `text` and the numeric `id` must both be unique. Only ids and hashes are shuffled
    per blocking key, so shuffle size is linear rather than quadratic in the string length.
    """
    candidates_df = (
        _build_blocking_keys(left, "left_id", longer="left", shorter="right")
        .join(
            _build_blocking_keys(right, "right_id", longer="right", shorter="left"),
            "outline",
        )
        .select("left_id", "right_id")
        .distinct()
    )
    return (
        candidates_df.join(_pack_rows_as_struct(left, "left"), "left_id")
        .join(_pack_rows_as_struct(right, "right"), "right_id")
        # Filter out equal strings and hash collisions.
        .where(F.levenshtein("left.text", "right.text", 1) == 1)
        .select("left", "right")
    )


def _build_blocking_keys(
    df: DataFrame, id_alias: str, longer: str, shorter: str
) -> DataFrame:
    """Build hashed blocking keys, tagged with the longer side of their matches or 'neither'."""
    position = F.col("place")
    prefix = F.left("text", position)

    def build_key(tag: str, skip_chars: int) -> Column:
        return F.xxhash64(
            F.lit(tag), position, prefix, F.substr("text", position + 1 + skip_chars)
        )

    insertion_key = build_key(shorter, skip_chars=0)
    character_keys = F.array(
        insertion_key,
        build_key(longer, skip_chars=1),
        build_key("neither", skip_chars=1),
    )
    blocking_keys = F.when(position < F.length("text"), character_keys).otherwise(
        F.array(insertion_key)
    )
    positions_df = df.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.length("text")))
    )
    return positions_df.select(
        F.col("id").alias(id_alias), F.explode(blocking_keys).alias("outline")
    )


def _pack_rows_as_struct(df: DataFrame, side: str) -> DataFrame:
    return df.select(F.col("id").alias(f"{side}_id"), F.struct("*").alias(side))
