"""Deduplicate rows by key.

These helpers use aggregations instead of window functions: map-side partial aggregation reduces
each task to one row per key before the shuffle, so a hot key costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exolake.operators.columns import quoted


def drop_null_keys(rows: DataFrame, key: str) -> DataFrame:
    """Drop the rows where `key` is null."""
    return rows.where(F.isnotnull(key))


def distinct_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of `key`."""
    return drop_null_keys(rows.select(key), key).distinct()


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the entire first row by `order_by`, including its nulls."""
    return _deduplicate_by_key(rows, keys, order_by, "min_by")


def keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the entire last row by `order_by`, including its nulls."""
    return _deduplicate_by_key(rows, keys, order_by, "max_by")


def insert_if_absent(target_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Append the `batch_df` rows whose key is not in `target_df`. Both must have unique keys."""
    return target_df.unionByName(batch_df.join(target_df.select(key), key, "left_anti"))


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_function: str
) -> DataFrame:
    value_columns = ", ".join(quoted(name) for name in rows.columns if name not in keys)
    sort_columns = ", ".join(map(quoted, order_by))
    agg_expr = F.expr(
        f"{agg_function}(struct({value_columns}), struct({sort_columns})) AS _row"
    )
    output_columns = [
        quoted(name) if name in keys else f"_row.{quoted(name)}"
        for name in rows.columns
    ]
    return rows.groupBy(*keys).agg(agg_expr).selectExpr(*output_columns)
