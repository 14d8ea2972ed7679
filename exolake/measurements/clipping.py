"""Compute each star's mean temperature with iterative sigma clipping.

Each iteration discards values more than three standard deviations from the mean of the remaining
values, until no more are discarded. Two strategies give the same result and handle data skew:

* A star with a bounded number of values is collected into one array and clipped in a single task.
  Larger stars are first pre-aggregated into value counts, which nearly always fit within the limit.
* A star with too many distinct values is never collected. Each iteration is a distributed
  aggregation, and the only state carried between iterations is the range of retained values.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exolake.operators.columns import union_all
from exolake.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from exolake.sources.tables import read_table
from exolake.storage.scratch import materialize

CLIP_SIGMA = 3
TOLERANCE = 1e-9

CLIPPED_SCHEMA = build_schema(
    hostname=TEXT,
    plain_teff=DOUBLE,
    clipped_teff=DOUBLE,
    kept=LONG,
    discarded=LONG,
    rounds=INT,
)


def compute_clipped_averages(
    measurements: DataFrame, max_collected_values: int = 500_000
) -> DataFrame:
    """Return each star's raw and clipped mean, kept and discarded counts, and iteration count.

    No task holds more than `max_collected_values` values of one star.
    """
    values = measurements.select("hostname", "st_teff").dropna()
    skewed_stars = _find_large_stars(values, max_collected_values)
    if skewed_stars.isEmpty():
        return _clip_with_arrow(_collect_values(values))

    skewed_values = values.join(skewed_stars, "hostname", "left_semi")
    value_counts = materialize(
        skewed_values.groupBy("hostname", "st_teff").count(), "value-counts"
    )
    high_cardinality_stars = _find_large_stars(value_counts, max_collected_values)
    collected = [
        _collect_values(values.join(skewed_stars, "hostname", "left_anti")),
        _collect_value_counts(
            value_counts.join(high_cardinality_stars, "hostname", "left_anti")
        ),
    ]
    results = [_clip_with_arrow(union_all(collected))]
    if not high_cardinality_stars.isEmpty():
        high_cardinality_values = materialize(
            values.join(high_cardinality_stars, "hostname", "left_semi"), "values"
        )
        results.append(_clip_by_aggregation(high_cardinality_values))
    return union_all(results)


def star_clipped_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each star's sigma-clipped mean temperature from the stored measurements."""
    return compute_clipped_averages(read_table(spark, data_dir, "host_measurements"))


def _find_large_stars(df: DataFrame, max_rows: int) -> DataFrame:
    row_counts = df.groupBy("hostname").agg(F.count("*").alias("size"))
    return materialize(
        row_counts.where(F.col("size") > max_rows).select("hostname"), "large-stars"
    )


def _collect_values(values: DataFrame) -> DataFrame:
    collected = values.groupBy("hostname").agg(
        F.collect_list("st_teff").alias("values")
    )
    return collected.withColumn(
        "copies", F.array_repeat(F.lit(1).cast(LONG), F.size("values"))
    )


def _collect_value_counts(value_counts: DataFrame) -> DataFrame:
    pairs = F.collect_list(F.struct("st_teff", "count")).alias("pairs")
    collected = value_counts.groupBy("hostname").agg(pairs)
    return collected.selectExpr(
        "hostname", "pairs.st_teff AS values", "pairs.count AS copies"
    )


def _clip_with_arrow(collected: DataFrame) -> DataFrame:
    return collected.mapInArrow(
        lambda batches: map(_clip_batch, batches), CLIPPED_SCHEMA
    )


def _clip_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Sigma-clip all stars in a batch at once, dropping each from the arrays once it converges."""
    values, weights = (
        batch[name].flatten().to_numpy() for name in ("values", "copies")
    )
    star_idx = np.repeat(np.arange(batch.num_rows), batch["values"].value_lengths())

    def sum_by_star(terms: np.ndarray | int) -> np.ndarray:
        return np.bincount(star_idx, terms * weights, batch.num_rows)

    total_counts = sum_by_star(1)
    raw_means = sum_by_star(values) / total_counts
    means = raw_means
    kept_counts = total_counts
    iterations = np.zeros(batch.num_rows, dtype=np.int32)
    while len(values):
        distances = np.abs(values - means[star_idx])
        stddevs = np.sqrt(sum_by_star(distances**2) / np.maximum(kept_counts - 1, 1))
        is_outlier = distances > CLIP_SIGMA * stddevs[star_idx] + TOLERANCE
        outlier_counts = sum_by_star(is_outlier)
        unconverged = outlier_counts > 0
        keep_mask = unconverged[star_idx] & ~is_outlier
        values, weights, star_idx = (
            values[keep_mask],
            weights[keep_mask],
            star_idx[keep_mask],
        )
        kept_counts = kept_counts - outlier_counts
        iterations = iterations + unconverged
        means = np.where(unconverged, sum_by_star(values) / kept_counts, means)
    counts = [
        kept_counts.astype(np.int64),
        (total_counts - kept_counts).astype(np.int64),
        iterations,
    ]
    return pa.record_batch(
        [batch["hostname"], raw_means, means, *counts], names=CLIPPED_SCHEMA.names
    )


def _clip_by_aggregation(values: DataFrame) -> DataFrame:
    summaries = []
    kept_values = values
    for iteration in count():
        summary = materialize(
            _summarize_iteration(kept_values, iteration), "clipping-pass"
        )
        summaries.append(summary)
        unconverged = summary.where("discards")
        if unconverged.isEmpty():
            break
        in_range = F.col("st_teff").between(F.col("lowest"), F.col("highest"))
        kept_values = (
            values.join(unconverged, "hostname").where(in_range).select(*values.columns)
        )
    return (
        union_all(summaries)
        .groupBy("hostname")
        .agg(
            F.min_by("mean", "passes").alias("plain_teff"),
            F.max_by("mean", "passes").alias("clipped_teff"),
            F.min("kept").alias("kept"),
            (F.max("kept") - F.min("kept")).alias("discarded"),
            F.max("passes").alias("rounds"),
        )
    )


def _summarize_iteration(kept_values: DataFrame, iteration: int) -> DataFrame:
    """Return each star's current mean and the clipping bounds for the next iteration."""
    threshold = CLIP_SIGMA * F.nanvl(F.stddev_samp("st_teff"), F.lit(None)) + TOLERANCE
    mean = F.avg("st_teff")
    min_value = F.min("st_teff")
    max_value = F.max("st_teff")
    return kept_values.groupBy("hostname").agg(
        F.lit(iteration).alias("passes"),
        F.count("*").alias("kept"),
        mean.alias("mean"),
        F.greatest(min_value, mean - threshold).alias("lowest"),
        F.least(max_value, mean + threshold).alias("highest"),
        ((min_value < mean - threshold) | (max_value > mean + threshold)).alias(
            "discards"
        ),
    )
