"""Maintain star averages and daily ingestion metrics from a stream of measurements.

Measurements can arrive months late and must still be counted, so these aggregations have no
watermark. Their state is one small row per star or per day.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from exolake.extract.stars import average_star_measurements
from exolake.functions.times import micros_between, utc_date, micros_to_seconds
from exolake.schemas import DOUBLE, LONG, STAR_MEASURES, TEXT, build_schema
from exolake.sources.tables import stream_table
from exolake.storage.scratch import resolve_output_path
from exolake.streaming.sinks import StreamTable, upsert_by_key, start_upserts

LATENESS_THRESHOLD = timedelta(days=7)

_STAR_AVERAGES_SCHEMA = build_schema(
    system_key=TEXT,
    star_name=TEXT,
    measurements=LONG,
    **dict.fromkeys(STAR_MEASURES, DOUBLE),
)
_DAILY_INTAKE_SCHEMA = build_schema(
    release_day=DateType(), measurements=LONG, late_rows=LONG, max_delay_seconds=LONG
)


def star_averages_table(output_dir: str) -> StreamTable:
    """Return the table of measurement counts and averages per system and star."""
    path = f"{output_dir}/star_averages"
    return StreamTable(
        path, _STAR_AVERAGES_SCHEMA, upsert_by_key("system_key", "star_name")
    )


def daily_intake_table(output_dir: str) -> StreamTable:
    """Return the table of measurement counts and arrival delays per UTC release date."""
    return StreamTable(
        f"{output_dir}/daily_intake", _DAILY_INTAKE_SCHEMA, upsert_by_key("release_day")
    )


def start_star_averages(
    measurements: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates `star_averages_table`."""
    averages = average_star_measurements(
        measurements, F.count("*").alias("measurements")
    )
    return start_upserts(averages, star_averages_table(output_dir), every)


def start_daily_intake(
    measurements: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates `daily_intake_table`. Late rows count toward their release day."""
    delay_micros = micros_between(F.col("released_at"), F.col("received_at"))
    daily_metrics = measurements.groupBy(
        utc_date(F.col("released_at")).alias("release_day")
    ).agg(
        F.count("*").alias("measurements"),
        F.count_if(
            delay_micros > LATENESS_THRESHOLD // timedelta(microseconds=1)
        ).alias("late_rows"),
        micros_to_seconds(F.max(delay_micros)).alias("max_delay_seconds"),
    )
    return start_upserts(daily_metrics, daily_intake_table(output_dir), every)


def stream_star_averages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available measurement files and return the star averages."""
    output_path = resolve_output_path(spark, output_dir)
    measurements = stream_table(spark, data_dir, "host_measurements")
    start_star_averages(measurements, output_path).awaitTermination()
    return star_averages_table(output_path).read(spark)


def stream_measurement_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available measurement files and return the daily ingestion metrics."""
    output_path = resolve_output_path(spark, output_dir)
    measurements = stream_table(spark, data_dir, "host_measurements")
    start_daily_intake(measurements, output_path).awaitTermination()
    return daily_intake_table(output_path).read(spark)
