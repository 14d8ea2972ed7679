"""Identify uncached planets, fetch each one's page once and persist the responses."""

import logging
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exolake.enrichment.type_cache import TypeCache
from exolake.functions.cells import is_present
from exolake.functions.labels import fetch_outcome, is_success_status
from exolake.functions.names import page_url
from exolake.operators.columns import union_all
from exolake.operators.keys import keep_last
from exolake.operators.ranking import with_position
from exolake.sources.sites import (
    PAGE_RESPONSE_SCHEMA,
    CRAWL_SITE_URL,
    PageSource,
    StoredCrawl,
)
from exolake.sources.tables import read_table
from exolake.storage.scratch import materialize, resolve_output_path
from exolake.storage.versions import Version, VersionedFolder, read_parquet_folders

log = logging.getLogger(__name__)

_REQUEST_COLUMNS = ["pl_name", "url"]


class FetchResult(NamedTuple):
    """Responses for all input names (`answers`) and the newly fetched subset (`requested`)."""

    answers: DataFrame
    requested: DataFrame


@dataclass(frozen=True)
class PageFetcher:
    """Fetches pages from `site` and checkpoints each response before it is read downstream.

    This prevents later Spark actions and job restarts from refetching a stored page. Responses
    are reused until the run is marked as finished; the next run starts with an empty checkpoint.
    """

    site: PageSource
    output_dir: str

    @classmethod
    def of_crawl(cls, spark: SparkSession, data_dir: str, output_dir: str) -> Self:
        """Create a fetcher that replays the crawl log in `data_dir` and writes to `output_dir`."""
        return cls(
            StoredCrawl(read_table(spark, data_dir, "catalog_pages")), output_dir
        )

    def fetch(self, names: DataFrame) -> FetchResult:
        """Return one response per `pl_name`, including failures. The names must be distinct."""
        spark = names.sparkSession
        store = self._store(spark, self._finished_runs(spark) + 1)
        existing_versions = store.versions()
        stored_responses = _read_responses(spark, existing_versions)
        requests = with_page_url(names, self.site.base_url)
        pending_requests = materialize(
            requests.join(stored_responses, _REQUEST_COLUMNS, "left_anti"),
            "page-requests",
        )

        new_versions = []
        batches = (
            () if pending_requests.isEmpty() else self.site.fetch(pending_requests)
        )
        for batch_number, batch in enumerate(batches, len(existing_versions) + 1):
            version = store.draft(batch_number)
            version.write({"answers": batch})
            version.publish()
            new_versions.append(version)
            log.info("Stored instalment %d of page answers", batch_number)

        new_responses = _read_responses(spark, new_versions)
        reused_responses = stored_responses.join(
            requests, _REQUEST_COLUMNS, "left_semi"
        )
        return FetchResult(new_responses.unionByName(reused_responses), new_responses)

    def finish_run(self, spark: SparkSession) -> None:
        """Mark the current run as finished so later fetches do not reuse its responses."""
        run = self._finished_runs(spark) + 1
        if self._store(spark, run).versions():
            self._runs(spark).draft(run).publish()

    def last_answers(self, spark: SparkSession) -> DataFrame:
        """Return the latest `run` and its HTTP status for every name requested in any run."""
        responses_by_run = [
            _read_responses(spark, self._store(spark, run).versions()).withColumn(
                "run", F.lit(run)
            )
            for run in range(1, self._finished_runs(spark) + 2)
        ]
        return keep_last(union_all(responses_by_run).drop("html"), ["pl_name"], ["run"])

    def _runs(self, spark: SparkSession) -> VersionedFolder:
        return VersionedFolder(spark, f"{self.output_dir}/pages")

    def _finished_runs(self, spark: SparkSession) -> int:
        return len(self._runs(spark).versions())

    def _store(self, spark: SparkSession, run: int) -> VersionedFolder:
        return VersionedFolder(spark, f"{self.output_dir}/pages/run-{run}")


def cache_misses(planets: DataFrame, cache_entries: DataFrame) -> DataFrame:
    """Return the distinct planet names not in the cache. An 'Unknown' entry is a cache hit."""
    names = planets.where(is_present(F.col("pl_name"))).select("pl_name").distinct()
    return names.join(cache_entries, "pl_name", "left_anti")


def with_page_url(names: DataFrame, base_url: str) -> DataFrame:
    """Add the `url` of each planet's page."""
    return names.withColumn("url", page_url(F.col("pl_name"), base_url))


def fetch_worklist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_url: str = CRAWL_SITE_URL,
) -> DataFrame:
    """Return the uncached planet names and their page URLs, numbered in name order."""
    cache = TypeCache.seeded_from(
        spark, data_dir, resolve_output_path(spark, output_dir)
    )
    misses = cache_misses(read_table(spark, data_dir, "archive_planets"), cache.read())
    numbered = with_position(
        materialize(misses, "cache-misses"), "fetch_order", ["pl_name"]
    )
    return with_page_url(numbered, base_url).select("pl_name", "url", "fetch_order")


def page_fetch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fetch each uncached planet's page from the stored crawl and report the outcome."""
    output_path = resolve_output_path(spark, output_dir)
    cache_entries = TypeCache.seeded_from(spark, data_dir, output_path).read()
    misses = cache_misses(read_table(spark, data_dir, "archive_planets"), cache_entries)
    responses = PageFetcher.of_crawl(spark, data_dir, output_path).fetch(misses).answers
    status = F.col("http_status")
    return responses.select(
        "pl_name",
        "url",
        status,
        fetch_outcome(status).alias("outcome"),
        F.when(is_success_status(status), F.col("html")).alias("html"),
    )


def _read_responses(spark: SparkSession, versions: list[Version]) -> DataFrame:
    return read_parquet_folders(
        spark, [version.path("answers") for version in versions], PAGE_RESPONSE_SCHEMA
    )
