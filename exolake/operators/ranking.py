"""Assign ordered row numbers without sorting a large group in a single task.

Small groups use a regular window function. Large groups are range-partitioned, sorted and
materialized once with each row's position in its partition; the row number is that position plus
the group's row count in the preceding partitions. Later steps read only the materialized table, so
task retries cannot change the numbering.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exolake.operators.columns import quoted
from exolake.storage.scratch import materialize

MAX_WINDOW_ROWS = 100_000
# Keeps the average bucket far below the limit, so that a bucket of small groups rarely exceeds it.
_BUCKETS_PER_WINDOW = 100


def with_position(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    largest_window: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add the bigint `output_column`: the 1-based row number within each group, or globally.

    `order_by` sorts ascending with nulls first and should have no ties. Groups with more than
    `largest_window` rows are range-partitioned. `df` is scanned several times, so materialize it
    first if it is expensive to compute.
    """
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*partition_by).orderBy(*order_by))
        .cast("long")
    )
    row_count = df.count()
    if row_count <= largest_window:
        return df.withColumn(output_column, row_number)
    if not partition_by:
        return _row_number_by_range(df, output_column, order_by, partition_by)

    # Counting each group would shuffle every key, so count hash buckets instead. Small groups in a
    # large bucket are range-partitioned too, which yields the same row numbers.
    num_buckets = row_count * _BUCKETS_PER_WINDOW // max(largest_window, 1)
    bucket = F.pmod(F.xxhash64(*partition_by), F.lit(num_buckets))
    bucket_sizes = df.groupBy(bucket.alias("_bucket")).agg(F.count("*").alias("_size"))
    large_buckets = bucket_sizes.where(F.col("_size") > largest_window).select(
        "_bucket"
    )
    large_buckets = materialize(large_buckets, "large-groups")
    if large_buckets.isEmpty():
        return df.withColumn(output_column, row_number)
    in_large_bucket = bucket == F.col("_bucket")
    large_groups_df = _row_number_by_range(
        df.join(large_buckets, in_large_bucket, "left_semi"),
        output_column,
        order_by,
        partition_by,
    )
    return (
        df.join(large_buckets, in_large_bucket, "left_anti")
        .withColumn(output_column, row_number)
        .unionByName(large_groups_df)
    )


def top_n_per_group(
    df: DataFrame,
    output_column: str,
    n: int,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str],
) -> DataFrame:
    """Return the first `n` rows of each group, with their rank in `output_column`.

    Spark pushes a small rank limit below the shuffle (WindowGroupLimit), so each task shuffles at
    most `n` rows per group. A limit above the optimizer's threshold would lose that guarantee and
    raises ValueError.
    """
    max_n = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n > max_n:
        raise ValueError(
            f"A top list holds at most {max_n} rows; use with_position for more"
        )
    rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn(output_column, rank).where(F.col(output_column) <= n)


def _row_number_by_range(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str],
) -> DataFrame:
    sorted_df = df.repartitionByRange(*partition_by, *order_by).sortWithinPartitions(
        *partition_by, *order_by
    )
    position_columns = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    materialized_df = materialize(
        sorted_df.withColumns(position_columns), "ranges"
    ).select("*", _group(partition_by))

    preceding_count = F.sum("size").over(
        Window.partitionBy("_group").orderBy("_slice")
    ) - F.col("size")
    offsets_df = (
        materialized_df.groupBy("_group", "_slice")
        .agg(F.count("*").alias("size"), F.min("_place").alias("first"))
        .select(
            "_group", "_slice", (preceding_count + 1 - F.col("first")).alias("_shift")
        )
    )
    joined_df = materialized_df.join(
        materialize(offsets_df, "shifts"), ["_group", "_slice"]
    )
    return joined_df.select(
        *map(quoted, df.columns),
        (F.col("_place") + F.col("_shift")).alias(output_column),
    )


def _group(partition_by: Sequence[str]) -> Column:
    """Pack the group columns into one non-null join key, so that null values match in a join."""
    return (F.struct(*partition_by) if partition_by else F.lit(0)).alias("_group")
