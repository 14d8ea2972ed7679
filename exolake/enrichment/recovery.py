"""Evict or retry the 'Unknown' entries that failed page requests leave in the type cache."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exolake.enrichment.fetching import PageFetcher
from exolake.enrichment.pages import classify_pages
from exolake.enrichment.type_cache import TypeCache
from exolake.functions.labels import UNKNOWN, fetch_outcome, is_success_status
from exolake.sources.sites import PageSource, StoredCrawl
from exolake.sources.tables import read_table
from exolake.storage.scratch import materialize, resolve_output_path


def evict_failed_entries(cache: TypeCache, fetcher: PageFetcher) -> DataFrame:
    """Evict 'Unknown' entries whose last request timed out or errored, and return their names.

    The next enrichment run refetches their pages. A 404 does not count as a failure, and entries
    that have since been assigned a type are kept.
    """
    fetcher.finish_run(cache.spark)
    responses = fetcher.last_answers(cache.spark)
    failed = responses.where(
        fetch_outcome(F.col("http_status")).isin("timeout", "error")
    )
    entries = cache.read()
    evicted = entries.where(F.col("planet_type") == UNKNOWN).join(
        failed, "pl_name", "left_semi"
    )
    evicted = materialize(evicted.select("pl_name"), "forgotten")
    cache.save(entries.join(evicted, "pl_name", "left_anti"))
    return evicted


def retry_unknown(entries: DataFrame, fetcher: PageFetcher) -> DataFrame:
    """Refetch the page of every 'Unknown' entry and return all entries with a `changed` flag."""
    previous = entries.selectExpr("pl_name", "planet_type AS old_type")
    is_unknown = F.col("old_type") == UNKNOWN
    responses = fetcher.fetch(previous.where(is_unknown).select("pl_name")).answers
    retried = classify_pages(responses).withColumn("old_type", F.lit(UNKNOWN))
    known = previous.where(~is_unknown).withColumn("planet_type", F.col("old_type"))
    is_changed = F.col("planet_type") != F.col("old_type")
    return known.unionByName(retried.select(*known.columns)).withColumn(
        "changed", is_changed
    )


def type_cache_retry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site: PageSource | None = None,
) -> DataFrame:
    """Retry the 'Unknown' entries against `site` and save the updated cache.

    By default, each URL is served from its latest successful fetch in the crawl log in `data_dir`.
    """
    output_path = resolve_output_path(spark, output_dir)
    if site is None:
        crawl_log = read_table(spark, data_dir, "catalog_pages")
        site = StoredCrawl(crawl_log.where(is_success_status(F.col("http_status"))))
    cache = TypeCache.seeded_from(spark, data_dir, output_path)
    fetcher = PageFetcher(site, f"{output_path}/retries")
    updated_entries = materialize(retry_unknown(cache.read(), fetcher), "retried-types")
    cache.save(updated_entries)
    fetcher.finish_run(spark)
    return updated_entries
