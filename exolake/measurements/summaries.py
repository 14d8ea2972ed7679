"""Summarise the star measurements using aggregates that support map-side partial aggregation.

The data is heavily skewed towards one star, so nothing here collects a star's rows in one task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exolake.functions.times import month_label, utc_month
from exolake.operators.keys import drop_null_keys
from exolake.schemas import STAR_MEASURES
from exolake.sources.tables import read_table

# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_SKETCH_PRECISION = 14


def compute_measurement_spread(measurements: DataFrame) -> DataFrame:
    """Return the count, mean, range and standard deviation per star and measure with values.

    Every task shuffles partial aggregates for each of its stars, so these are kept small: `avg`
    would carry a second count, and aggregates of the same kind compress better when adjacent.
    """
    agg_functions = {
        "count": F.count,
        "sum": F.sum,
        "min": F.min,
        "max": F.max,
        "std": F.stddev_samp,
    }
    agg_exprs = [
        agg_fn(measure).alias(f"{measure}_{stat}")
        for stat, agg_fn in agg_functions.items()
        for measure in STAR_MEASURES
    ]
    summaries = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.col(f"{measure}_count").alias("measurements"),
            F.try_divide(f"{measure}_sum", f"{measure}_count").alias("mean_value"),
            F.col(f"{measure}_min").alias("min_value"),
            F.col(f"{measure}_max").alias("max_value"),
            F.col(f"{measure}_std").alias("std_dev"),
        )
        for measure in STAR_MEASURES
    ]
    return (
        drop_null_keys(measurements, "hostname")
        .groupBy("hostname")
        .agg(*agg_exprs)
        .select("hostname", F.inline(F.array(*summaries)))
        .where(F.col("measurements") > 0)
    )


def compute_approx_medians(measurements: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Return each star's median temperature and luminosity, with rank error <= 1 / `accuracy`."""
    return (
        drop_null_keys(measurements, "hostname")
        .groupBy("hostname")
        .agg(
            F.count("st_teff").alias("teff_values"),
            F.count("st_lum").alias("lum_values"),
            F.percentile_approx("st_teff", 0.5, accuracy).alias("median_teff"),
            F.percentile_approx("st_lum", 0.5, accuracy).alias("median_lum"),
        )
    )


def estimate_monthly_coverage(measurements: DataFrame) -> DataFrame:
    """Estimate the monthly and cumulative distinct star counts by UTC month of arrival."""
    # Hash the name so that empty strings are counted; the sketch would otherwise skip them.
    star_hash = F.when(F.isnotnull("hostname"), F.xxhash64("hostname"))
    monthly = measurements.groupBy(utc_month(F.col("received_at")).alias("month")).agg(
        F.count("*").alias("measurements"),
        F.hll_sketch_agg(star_hash, _SKETCH_PRECISION).alias("stars"),
    )
    # A self-union drops the sketch's running estimate, which depends on row order.
    monthly_sketch = F.hll_union("stars", "stars")
    # The unpartitioned window is safe: it has one row per calendar month, regardless of input size.
    cumulative_sketch = F.hll_union_agg(monthly_sketch).over(Window.orderBy("month"))
    return monthly.select(
        month_label(F.col("month")).alias("received_month"),
        "measurements",
        F.hll_sketch_estimate(monthly_sketch).alias("stars_in_month"),
        F.hll_sketch_estimate(cumulative_sketch).alias("stars_so_far"),
    )


def find_heavy_hitter_stars(measurements: DataFrame, one_in_n: int = 1000) -> DataFrame:
    """Return exact counts for stars with at least 1 / `one_in_n` of the rows with a hostname."""
    counts = (
        drop_null_keys(measurements, "hostname")
        .groupBy("hostname")
        .agg(F.count("*").alias("estimated_rows"))
    )
    # Derive the total from the counts so that Spark reuses their shuffle and scans the table once.
    total_rows = counts.agg(F.sum("estimated_rows")).scalar()
    return counts.withColumn("total_rows", total_rows).where(
        F.col("estimated_rows") * one_in_n >= F.col("total_rows")
    )


def star_measurement_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread of each star's stored measurements."""
    return compute_measurement_spread(read_table(spark, data_dir, "host_measurements"))


def approx_star_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each star's approximate medians, which are more robust to outliers than means."""
    return compute_approx_medians(read_table(spark, data_dir, "host_measurements"))


def approx_star_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stars in the stored measurements by month."""
    return estimate_monthly_coverage(read_table(spark, data_dir, "host_measurements"))


def most_measured_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter stars in the stored measurements."""
    return find_heavy_hitter_stars(read_table(spark, data_dir, "host_measurements"))
