"""Sort-based exact deduplication.

Normalised texts are range-partitioned and sorted with Spark's external sort, which makes duplicates
adjacent. Each text is compared in full with the previous row, so equality never relies on a hash.

A duplicate group large enough to skew a partition is salted into several slices. The first rows of
those slices are then sorted and compared in a second pass, which merges the per-slice results.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exolake.llm.documents import with_doc_key, text_or_empty, unpack_with_results
from exolake.session import get_shuffle_partitions
from exolake.storage.scratch import materialize

# Range-partition on a prefix of this length plus a hash, so long texts never reach the sampler.
_SPLITTER_BYTES = 32
_SAMPLE_ROWS_PER_RANGE = 100
_SAMPLE_ROWS_PER_SLICE = 25


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    return F.regexp_replace(text, r"[ \t-\r]{2,}|[\t-\r]", " ")


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row.

    Texts are compared and hashed after normalisation, so the type and length of whitespace runs are
    ignored. Null and empty texts form one group. Exactly one row per group is kept: the one with
    the smallest id, even if that row is repeated. A null id is kept only if the group has no
    non-null id.
    """
    normalized = docs.select(
        F.col("doc_id").cast("long").alias("id"),
        normalize_whitespace(text_or_empty()).alias("content"),
    )
    marked = _mark_duplicates(normalized, F.sha2("content", 256))
    return marked.selectExpr(
        "id AS doc_id", "keep_id", "group_size", "kept", "row AS text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, with all columns unchanged."""
    normalized = with_doc_key(docs).select(
        F.col("row.doc_id").cast("long").alias("id"),
        normalize_whitespace(F.col("text")).alias("content"),
        "row",
    )
    return unpack_with_results(
        _mark_duplicates(normalized, F.col("row")).where("kept"), {}
    )


def _mark_duplicates(df: DataFrame, payload: Column) -> DataFrame:
    """Map (id, content) rows to `id`, `keep_id`, `group_size`, `kept`, and `payload` as `row`."""
    df = df.withColumns(
        {
            "lead": F.substring(F.col("content").cast("binary"), 1, _SPLITTER_BYTES),
            "hash": F.xxhash64("content"),
            "copies": F.lit(1).cast("long"),
        }
    )
    salt = F.pmod(F.xxhash64("id", F.spark_partition_id()), F.col("slices"))
    salted = df.join(F.broadcast(_find_skewed_groups(df)), "hash", "left")
    salted = salted.withColumn("slice", salt).repartitionByRange(
        "lead", "hash", "slice"
    )

    is_salted = F.col("slice").isNotNull()
    runs = _compare_adjacent_rows(salted, "lead", "hash", "slice").select(
        "id",
        "keep_id",
        "group_size",
        "kept",
        payload.alias("row"),
        F.when(is_salted, F.struct("hash", "slice", "run")).alias("part"),
        F.when(is_salted & F.col("kept"), F.col("content")).alias("content"),
    )
    runs = materialize(runs, "runs")

    representatives = runs.where(F.isnotnull("content")).selectExpr(
        "part", "part.hash", "content", "keep_id AS id", "group_size AS copies"
    )
    merged = _compare_adjacent_rows(representatives, "hash")
    merged = merged.select(
        "part", F.struct("keep_id", "group_size", "kept").alias("whole")
    )
    # Safe to broadcast: one row per slice, and `_find_skewed_groups` bounds the number of slices.
    return runs.join(F.broadcast(merged), "part", "left").select(
        "id",
        F.coalesce("whole.keep_id", "keep_id").alias("keep_id"),
        F.coalesce("whole.group_size", "group_size").alias("group_size"),
        (F.col("kept") & F.coalesce("whole.kept", F.lit(True))).alias("kept"),
        "row",
    )


def _compare_adjacent_rows(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Sort by content and id, and add `kept`, `keep_id` and `group_size` per `run` of duplicates."""
    ordered_window = Window.partitionBy(*partition_cols).orderBy(
        "content", F.asc_nulls_last("id")
    )
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_window = Window.partitionBy(*partition_cols, "run")
    return (
        df.withColumn(
            "kept", ~F.lag("content").over(ordered_window).eqNullSafe(F.col("content"))
        )
        .withColumn("run", F.count_if("kept").over(cumulative_window))
        .withColumns(
            {
                "keep_id": F.min("id").over(run_window),
                "group_size": F.sum("copies").over(run_window),
            }
        )
    )


def _find_skewed_groups(df: DataFrame) -> DataFrame:
    """Return the `hash` of each text that would skew a partition, and its number of `slices`.

    Sampling only affects load balancing. The sample size yields about four slices per range
    partition in total, regardless of table size.
    """
    sample_size = _SAMPLE_ROWS_PER_RANGE * get_shuffle_partitions(df.sparkSession)
    sample = df.sample(min(1.0, sample_size / max(df.count(), 1)), seed=0)
    num_slices = F.ceil(F.count("*") / _SAMPLE_ROWS_PER_SLICE)
    skewed_groups = (
        sample.groupBy("hash")
        .agg(num_slices.alias("slices"))
        .where(F.col("slices") > 1)
    )
    return materialize(skewed_groups, "large-groups")
