"""A join that lets adaptive query execution (AQE) split a skewed key across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join `df`, which may be skewed on `join_key`, to a lookup table with one row per key.

    AQE splits a skewed join only if both sides come directly from a shuffle and no downstream
    operator relies on that partitioning. A plain join therefore leaves a hot key in one task when
    `lookup_df` was just aggregated by the key, or when the next operator uses the same key.
    Recomputing the key with a no-op expression before and after the join stops the planner from
    reusing the partitioning. A small `lookup_df` is still broadcast.
    """
    key_exprs = {
        name: F.greatest(name, name)
        for name in ([join_key] if isinstance(join_key, str) else join_key)
    }
    return df.join(lookup_df.withColumns(key_exprs), list(key_exprs), how).withColumns(
        key_exprs
    )
