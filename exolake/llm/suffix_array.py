"""Build a distributed suffix array and longest common prefix (LCP) array with the DataFrame API.

The input is a set of strings with one row per symbol: its `position` (consecutive within a
string), the string's exclusive `end` position, the string's `length`, and the `symbol`.

Prefix doubling (Manber and Myers, 1993) sorts the suffixes by their first 1, 2, 4, ... symbols. A
suffix's rank is the number of suffixes that sort before it, so it changes only when its own group
splits. Fully sorted strings can therefore be excluded from later iterations, which shrink quickly.
"""

from dataclasses import dataclass
from math import isqrt
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exolake.operators.columns import union_all
from exolake.operators.joins import skew_join
from exolake.session import get_shuffle_partitions
from exolake.storage.scratch import materialize

_SUFFIX_COLUMNS = ("position", "end", "length", "symbol")
# LCP lengths are computed from every third level, one octal digit at a time.
_DIGIT_BITS = 3


@dataclass(frozen=True)
class SuffixArray:
    """Suffix ranks at each level of prefix doubling.

    `levels[k]` ranks suffixes by their first 2^k symbols, for strings of length at least 2^(k-1).
    `slice_ranks` is the number of ranks per slice in the distributed prefix sums.
    """

    levels: list[DataFrame]
    slice_ranks: int

    @classmethod
    def build(cls, strings_df: DataFrame) -> Self:
        """Sort all suffixes. `strings_df` must have hashed symbols and is scanned several times."""
        num_symbols, max_length = strings_df.agg(F.count("*"), F.max("length")).first()
        # The square root keeps both the slice size and the number of slices small.
        slice_ranks = isqrt(num_symbols) + 1
        rows_per_partition = num_symbols / get_shuffle_partitions(
            strings_df.sparkSession
        )
        levels = [materialize(_rank_by_first_symbol(strings_df, slice_ranks), "ranks")]
        for level in range((max_length or 0).bit_length()):
            active_df = levels[-1].where(F.col("length") >= 2**level)
            second_rank = F.coalesce(_lead_rank(2**level), F.lit(-1))
            rank_pairs_df = active_df.drop("count").withColumn("second", second_rank)
            if active_df.where(F.col("count") > rows_per_partition).isEmpty():
                refined_df = _refine_ranks(rank_pairs_df)
            else:
                refined_df = _refine_ranks_in_slices(rank_pairs_df, slice_ranks)
            levels.append(materialize(refined_df, "ranks"))
        return cls(levels, slice_ranks)

    def suffixes(self) -> DataFrame:
        """Return all suffixes with their final `rank`. Equal suffixes have the same rank."""
        finished_dfs = (
            df.where(F.col("length") < 2**k) for k, df in enumerate(self.levels)
        )
        return union_all(finished_dfs).drop("count")

    def common_prefixes(self) -> DataFrame:
        """Return each distinct suffix's `rank`, `count`, `size` and `lcp` with its predecessor."""
        suffix_length = (F.col("end") - F.col("position")).alias("size")
        distinct_suffixes = self.suffixes().groupBy("rank", "symbol", suffix_length)
        distinct_suffixes = distinct_suffixes.agg(
            F.count("*").alias("count"), F.min("position").alias("own")
        )
        distinct_suffixes = materialize(distinct_suffixes, "suffixes")
        previous_df = distinct_suffixes.selectExpr(
            "rank + count AS rank", "symbol", "own AS other", "size AS rest"
        )
        # Most adjacent suffixes differ in their first symbol and need no further comparison.
        pairs_df = distinct_suffixes.join(previous_df, ["rank", "symbol"])
        pairs_df = pairs_df.selectExpr(
            "rank", "own", "other", "least(size, rest) AS limit", "0L AS lcp"
        )
        for level in reversed(range(0, len(self.levels) - 1, _DIGIT_BITS)):
            pairs_df = materialize(
                _extend_lcp(pairs_df, self.levels[level], 2**level), "neighbours"
            )
        lcp_df = distinct_suffixes.select("rank", "count", "size").join(
            pairs_df["rank", "lcp"], "rank", "left"
        )
        return materialize(lcp_df.fillna({"lcp": 0}), "common-prefixes")

    def intervals(self, lcp_df: DataFrame, depth: int) -> DataFrame:
        """Map each `rank` to an `interval` id shared by suffixes with equal first `depth` symbols.

        Suffixes shorter than `depth` are excluded.
        """
        is_interval_start = (F.col("lcp") < depth).cast("long").alias("count")
        flagged_df = lcp_df.where(F.col("size") >= depth).select(
            "rank", is_interval_start
        )
        numbered_df = _with_prefix_sum(
            flagged_df, "rank", F.expr(f"rank div {self.slice_ranks}")
        )
        return materialize(
            numbered_df.selectExpr("rank", "before + count AS interval"), "intervals"
        )


def find_longest_repeats(lcp_df: DataFrame) -> DataFrame:
    """For each `rank`, return `repeat`: the length of the longest prefix that occurs elsewhere."""
    next_df = lcp_df.selectExpr("rank AS next_rank", "lcp AS next_lcp")
    return (
        lcp_df.withColumn("next_rank", F.col("rank") + F.col("count"))
        .join(next_df, "next_rank", "left")
        .selectExpr("rank", "if(count > 1, size, greatest(lcp, next_lcp)) AS repeat")
    )


def _rank_by_first_symbol(strings_df: DataFrame, slice_ranks: int) -> DataFrame:
    leading_bits = F.shiftright("symbol", 64 - slice_ranks.bit_length())
    symbols_df = _with_prefix_sum(
        strings_df.groupBy("symbol").count(), "symbol", leading_bits
    )
    ranked_df = skew_join(strings_df, symbols_df, "symbol", "inner")
    return ranked_df.selectExpr(*_SUFFIX_COLUMNS, "before AS rank", "count")


def _refine_ranks(rank_pairs_df: DataFrame) -> DataFrame:
    """Break rank ties using `second`, the second half's rank. Each group must fit in one task."""
    rank_offset = F.rank().over(Window.partitionBy("rank").orderBy("second")) - 1
    count = F.count("*").over(Window.partitionBy("rank", "second"))
    return rank_pairs_df.select(
        *_SUFFIX_COLUMNS,
        (F.col("rank") + rank_offset).alias("rank"),
        count.alias("count"),
    )


def _refine_ranks_in_slices(rank_pairs_df: DataFrame, slice_ranks: int) -> DataFrame:
    """Refine ranks like `_refine_ranks`, but handle skewed groups of any size."""
    groups_df = rank_pairs_df.groupBy("rank", "second").count()
    groups_df = _with_prefix_sum(
        groups_df, "second", F.expr(f"second div {slice_ranks}"), "rank"
    )
    refined_df = skew_join(rank_pairs_df, groups_df, ["rank", "second"], "inner")
    return refined_df.selectExpr(*_SUFFIX_COLUMNS, "rank + before AS rank", "count")


def _extend_lcp(pairs_df: DataFrame, ranks_df: DataFrame, block_size: int) -> DataFrame:
    """Extend each pair's `lcp` over the next consecutive blocks of symbols with equal ranks."""
    block_ranks = F.array(
        *(_lead_rank(block * block_size) for block in range(2**_DIGIT_BITS - 1))
    )
    blocks_df = ranks_df.select("position", block_ranks)
    can_extend = F.col("lcp") + block_size <= F.col("limit")
    candidates_df = pairs_df.where(can_extend)
    for side in ("own", "other"):
        candidates_df = candidates_df.withColumn("position", F.col(side) + F.col("lcp"))
        candidates_df = candidates_df.join(
            blocks_df.toDF("position", f"{side}_ranks"), "position"
        )
    # The suffixes are distinct, so a block that extends past the end of either cannot match.
    matches = F.zip_with(
        "own_ranks", "other_ranks", lambda a, b: F.coalesce(a == b, F.lit(False))
    )
    num_matching = F.array_position(F.array_append(matches, False), False) - 1
    extended_df = candidates_df.withColumn(
        "lcp", F.col("lcp") + block_size * num_matching
    )
    return pairs_df.where(~can_extend).union(extended_df.select(*pairs_df.columns))


def _lead_rank(offset: int) -> Column:
    return F.lead("rank", offset).over(Window.partitionBy("end").orderBy("position"))


def _with_prefix_sum(
    df: DataFrame, order_by: str, slice_id: Column, *partition_by: str
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `count` within each `partition_by` group.

    `slice_id` must be non-decreasing in `order_by`. Each slice is summed separately and then offset
    by the total of the preceding slices, so no single task processes a whole group.
    """
    count = F.col("count")
    sliced_df = df.withColumn("slice", slice_id)
    slice_window = Window.partitionBy(*partition_by).orderBy("slice")
    offsets_df = (
        sliced_df.groupBy(*partition_by, "slice")
        .agg(F.sum(count).alias("count"))
        .select(
            *partition_by,
            "slice",
            (F.sum(count).over(slice_window) - count).alias("shift"),
        )
    )
    row_window = Window.partitionBy(*partition_by, "slice").orderBy(order_by)
    prefix_sum = F.col("shift") + F.sum(count).over(row_window) - count
    return sliced_df.join(offsets_df, [*partition_by, "slice"]).select(
        *df.columns, prefix_sum.alias("before")
    )
