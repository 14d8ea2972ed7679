"""Look up each planet's type in the cache, falling back to its web page on a cache miss."""

import logging
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exolake.enrichment.fetching import PageFetcher, cache_misses
from exolake.enrichment.pages import PLANET_DESCRIPTION_SELECTOR, classify_pages
from exolake.enrichment.type_cache import CACHE_SCHEMA, TypeCache
from exolake.functions.labels import UNKNOWN
from exolake.functions.markup import Selector
from exolake.sources.tables import read_table
from exolake.storage.scratch import materialize, resolve_output_path

log = logging.getLogger(__name__)


class ExtendedCache(NamedTuple):
    """All cache entries with an `is_new` flag, and the page responses fetched in this run."""

    entries: DataFrame
    requested: DataFrame


def extend_cache(
    planets: DataFrame,
    cache: TypeCache,
    fetcher: PageFetcher,
    selector: Selector = PLANET_DESCRIPTION_SELECTOR,
) -> ExtendedCache:
    """Fetch and classify the pages of uncached planets, saving the cache if entries were added.

    Failed fetches are cached as 'Unknown', and existing entries are never evicted. The cache is
    only an optimization, so a write failure is logged as a warning instead of raised.
    """
    existing_entries = cache.read()
    responses, new_responses = fetcher.fetch(cache_misses(planets, existing_entries))
    new_entries = classify_pages(responses, selector).select(
        *CACHE_SCHEMA.names, F.lit(True).alias("is_new")
    )
    entries = materialize(
        existing_entries.withColumn("is_new", F.lit(False)).unionByName(new_entries),
        "types",
    )
    if not responses.isEmpty():
        try:
            cache.save(entries)
        except (Py4JJavaError, PySparkException, OSError) as error:
            log.warning(
                "The type cache could not be saved: %s", str(error).splitlines()[:2]
            )
    fetcher.finish_run(planets.sparkSession)
    return ExtendedCache(entries, new_responses)


def with_cached_types(planets: DataFrame, cache_entries: DataFrame) -> DataFrame:
    """Join on `pl_name` to set `planet_type` and `type_source` ('cache', 'page' or 'none')."""
    is_new = F.col("is_new")
    return (
        planets.drop("planet_type")
        .join(cache_entries, "pl_name", "left")
        .select(
            *planets.drop("planet_type", "type_source").columns,
            F.coalesce("planet_type", F.lit(UNKNOWN)).alias("planet_type"),
            F.when(is_new, "page")
            .when(~is_new, "cache")
            .otherwise("none")
            .alias("type_source"),
        )
    )


def add_planet_types(
    planets: DataFrame, cache: TypeCache, fetcher: PageFetcher
) -> DataFrame:
    """Add planet types to `planets`, returning it unchanged if it is empty or lacks `pl_name`."""
    if "pl_name" not in planets.columns or planets.isEmpty():
        return planets
    return with_cached_types(planets, extend_cache(planets, cache, fetcher).entries)


def type_cache_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the saved extract's uncached planets to the cache and return all entries."""
    output_path = resolve_output_path(spark, output_dir)
    return extend_cache(
        read_table(spark, data_dir, "archive_planets"),
        TypeCache.seeded_from(spark, data_dir, output_path),
        PageFetcher.of_crawl(spark, data_dir, output_path),
    ).entries


def planet_type_enrichment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the cache and return the planet type and its source for each saved extract row."""
    planets = read_table(spark, data_dir, "archive_planets").select("row_no", "pl_name")
    return with_cached_types(planets, type_cache_merge(spark, data_dir, output_dir))
