"""Aggregate published measurements into one row per star."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from exolake.operators.columns import conform_to_schema, require_columns
from exolake.schemas import (
    DOUBLE,
    LONG,
    MEASUREMENT_RESPONSE,
    STAR_MEASURES,
    TEXT,
    build_schema,
)
from exolake.sources.archive import (
    MEASUREMENT_TABLE,
    MEASUREMENT_TIMEOUT,
    ArchiveService,
    ColumnSelection,
    scan_ranges,
    build_range_predicates,
)
from exolake.sources.tables import read_table

# Two ways to range-partition the measurements. The first needs only the columns being averaged.
TEMPERATURE_RANGES = build_range_predicates("st_teff", [4000, 5000, 5500, 6000])
RELEASE_RANGES = {
    "none": "released_at IS NULL",
    "to_2024": "released_at < '2025-01-01T00:00:00Z'",
    "from_2025": "released_at >= '2025-01-01T00:00:00Z'",
}

_SUM_EXPRS = {f"{measure}_sum": f"SUM({measure})" for measure in STAR_MEASURES}
_COUNT_EXPRS = {"measurements": "COUNT(*)"} | {
    f"{measure}_count": f"COUNT({measure})" for measure in STAR_MEASURES
}
_TOTALS_SCHEMA = build_schema(
    sy_name=TEXT,
    hostname=TEXT,
    **dict.fromkeys(_SUM_EXPRS, DOUBLE),
    **dict.fromkeys(_COUNT_EXPRS, LONG),
)


def average_star_measurements(
    measurements: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Average each measure per system and star, ignoring missing values.

    Luminosity is averaged as published, in log units. Supports batch and streaming DataFrames.
    """
    require_columns(measurements, ["sy_name", "hostname"], "The star measurements")
    means = [F.avg(measure).alias(measure) for measure in STAR_MEASURES]
    return _group_by_star(conform_to_schema(measurements, MEASUREMENT_RESPONSE)).agg(
        *extra_aggregates, *means
    )


def request_star_averages(
    spark: SparkSession,
    service: ArchiveService,
    range_predicates: Mapping[str, str] = TEMPERATURE_RANGES,
) -> DataFrame:
    """Fetch per-star averages from the archive, with `answered_lines` and `measurements` counts.

    The averages match `average_star_measurements`. Sums and counts for each range are pushed down
    to the service, so individual measurements are never downloaded.
    """
    selection = ColumnSelection(
        MEASUREMENT_TABLE,
        _TOTALS_SCHEMA,
        _TOTALS_SCHEMA.names,
        _SUM_EXPRS | _COUNT_EXPRS,
    )
    partial_aggregates = scan_ranges(
        spark, service, selection, range_predicates, timeout=MEASUREMENT_TIMEOUT
    )
    means = {
        measure: F.try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count"))
        for measure in STAR_MEASURES
    }
    return _group_by_star(partial_aggregates).agg(
        F.count("*").alias("answered_lines"),
        F.sum("measurements").alias("measurements"),
        *(mean.alias(measure) for measure, mean in means.items()),
    )


def star_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved measurements and average them per system and star."""
    return average_star_measurements(read_table(spark, data_dir, "host_measurements"))


def _group_by_star(df: DataFrame) -> GroupedData:
    return df.groupBy(
        F.col("sy_name").alias("system_key"), F.col("hostname").alias("star_name")
    )
