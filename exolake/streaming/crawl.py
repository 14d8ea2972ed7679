"""Stream the crawl log to maintain each page's planet type and hourly crawler health metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from exolake.enrichment.pages import classify_pages
from exolake.functions.labels import fetch_outcome, is_success_status
from exolake.operators.keys import keep_last
from exolake.schemas import TIMESTAMP, LONG, TEXT, build_schema
from exolake.sources.sites import FETCH_ORDER_COLUMNS
from exolake.sources.tables import stream_table
from exolake.storage.scratch import resolve_output_path
from exolake.streaming.sinks import (
    StreamTable,
    upsert_by_key,
    start_merges,
    start_upserts,
)

_OUTCOME_COUNTS = {
    "answered": "ok",
    "not_found": "not_found",
    "errors": "error",
    "timeouts": "timeout",
}
_FETCH_HEALTH_SCHEMA = build_schema(
    hour_start=TIMESTAMP, fetches=LONG, **dict.fromkeys(_OUTCOME_COUNTS, LONG)
)
_PAGE_TYPES_SCHEMA = build_schema(
    url=TEXT, fetch_id=LONG, planet_type=TEXT, fetched_at=TIMESTAMP
)

_latest_per_url = partial(keep_last, keys=["url"], order_by=FETCH_ORDER_COLUMNS)


def page_types_table(output_dir: str) -> StreamTable:
    """Return the table of planet types from each URL's latest successful fetch.

    A URL with no successful fetch has type 'Unknown' and a null fetch ID and timestamp.
    """
    return StreamTable(f"{output_dir}/page_types", _PAGE_TYPES_SCHEMA, _latest_per_url)


def fetch_health_table(output_dir: str) -> StreamTable:
    """Return the table of fetch counts per UTC hour, in total and by outcome."""
    return StreamTable(
        f"{output_dir}/fetch_health", _FETCH_HEALTH_SCHEMA, upsert_by_key("hour_start")
    )


def start_page_types(
    fetches: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates `page_types_table`. Older or failed fetches overwrite nothing."""
    return start_merges(
        fetches, (page_types_table(output_dir), _get_latest_page_types), every=every
    )


def start_fetch_health(
    fetches: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates `fetch_health_table`.

    Duplicates are dropped however late they arrive, so the state retains every fetch ID. Use the
    RocksDB state store, as `build_session` does, to keep that state on disk.
    """
    hourly_counts = (
        fetches.select("fetch_id", "fetched_at", "http_status")
        .dropDuplicates(["fetch_id"])
        .groupBy(F.window("fetched_at", "1 hour"))
        .agg(
            F.count("*").alias("fetches"),
            *(
                F.count_if(fetch_outcome(F.col("http_status")) == outcome).alias(name)
                for name, outcome in _OUTCOME_COUNTS.items()
            ),
        )
        .withColumn("hour_start", F.col("window.start"))
    )
    return start_upserts(hourly_counts, fetch_health_table(output_dir), every)


def stream_page_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available crawl log files and return the planet type for each URL."""
    output_path = resolve_output_path(spark, output_dir)
    start_page_types(
        stream_table(spark, data_dir, "catalog_pages"), output_path
    ).awaitTermination()
    return page_types_table(output_path).read(spark).drop("fetched_at")


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available crawl log files and return the hourly fetch counts."""
    output_path = resolve_output_path(spark, output_dir)
    start_fetch_health(
        stream_table(spark, data_dir, "catalog_pages"), output_path
    ).awaitTermination()
    return fetch_health_table(output_path).read(spark)


def _get_latest_page_types(fetches: DataFrame) -> DataFrame:
    # Null out the timestamp and ID of failed fetches so they sort before all successful ones.
    is_success = is_success_status(F.col("http_status"))
    order_columns = {
        column: F.when(is_success, F.col(column)) for column in FETCH_ORDER_COLUMNS
    }
    return _latest_per_url(
        classify_pages(fetches)
        .withColumns(order_columns)
        .select(*_PAGE_TYPES_SCHEMA.names)
    )
