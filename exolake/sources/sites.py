"""Planet page sources: a live website or a stored crawl."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from http.client import HTTPException
from string import punctuation
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exolake import __version__
from exolake.functions.labels import NOT_FOUND_STATUS, is_success_status
from exolake.operators.joins import skew_join
from exolake.operators.keys import keep_last
from exolake.operators.ranking import with_position
from exolake.schemas import INT, TEXT, build_schema
from exolake.storage.scratch import materialize

# Base URLs of pages on the public site and in stored crawls.
PUBLIC_SITE_URL = "https://science.nasa.gov/exoplanet-catalog/"
CRAWL_SITE_URL = "https://catalog.example/"

PAGE_RESPONSE_SCHEMA = build_schema(pl_name=TEXT, url=TEXT, http_status=INT, html=TEXT)
FETCH_ORDER_COLUMNS = ("fetched_at", "fetch_id")

PageResponse = tuple[int | None, str | None]
Transport = Callable[[str, float], PageResponse]


class PageSource(Protocol):
    """Interface for fetching planet pages."""

    base_url: str

    def fetch(self, requests: DataFrame) -> Iterator[DataFrame]:
        """Fetch each (`pl_name`, `url`) row once, yielding PAGE_RESPONSE_SCHEMA batches to store."""


@dataclass(frozen=True)
class StoredCrawl:
    """A crawl log that returns the latest fetch of each URL, or 404 if it was never fetched."""

    fetches: DataFrame
    base_url: str = CRAWL_SITE_URL

    def fetch(self, requests: DataFrame) -> Iterator[DataFrame]:
        """Yield all responses in one batch. The latest fetch is chosen without reading bodies."""
        matching_fetches = skew_join(self.fetches, requests, "url", "left_semi")
        latest_fetches = keep_last(
            matching_fetches.drop("html"), ["url"], FETCH_ORDER_COLUMNS
        )
        fetch_keys = ["url", "fetch_id"]
        bodies = matching_fetches.where(is_success_status(F.col("http_status"))).select(
            *fetch_keys, "html"
        )
        status = F.when(F.isnull("fetch_id"), NOT_FOUND_STATUS).otherwise(
            F.col("http_status")
        )
        yield (
            requests.join(latest_fetches, "url", "left")
            .join(bodies.dropDuplicates(fetch_keys), fetch_keys, "left")
            .withColumn("http_status", status)
            .select(*PAGE_RESPONSE_SCHEMA.names)
        )


def http_get(url: str, timeout: float) -> PageResponse:
    """Fetch a page and return its status and body. The body is None for an error status."""
    headers = {"User-Agent": f"exolake/{__version__}"}
    request = Request(quote(url, safe=punctuation), headers=headers)
    try:
        with urlopen(request, timeout=timeout) as response:
            encoding = response.headers.get_content_charset("utf-8")
            return response.status, response.read().decode(encoding, errors="replace")
    except HTTPError as error:
        return error.code, None


@dataclass(frozen=True)
class LiveSite:
    """A website fetched from the executors in planet name order, with rate limiting.

    `pause` is the interval between requests across the whole job, so each connection waits
    `pause * connections`. A request that gets no response is not retried and has a null status.
    An interrupted job loses at most one batch of responses.
    """

    base_url: str = PUBLIC_SITE_URL
    pause: float = 0.2
    timeout: float = 15
    connections: int = 4
    instalment_size: int = 2000
    transport: Transport = http_get

    def fetch(self, requests: DataFrame) -> Iterator[DataFrame]:
        """Fetch the requested pages in batches of `instalment_size`."""
        queue = materialize(with_position(requests, "turn", ["pl_name"]), "page-queue")
        request_page = partial(_request_page, self.transport, self.timeout)
        fetch_partition = partial(
            _fetch_throttled, request_page, self.pause, self.connections
        )
        for batch_start in range(1, queue.count() + 1, self.instalment_size):
            yield (
                queue.where(
                    F.col("turn").between(
                        batch_start, batch_start + self.instalment_size - 1
                    )
                )
                .repartitionByRange(self.connections, "turn")
                .sortWithinPartitions("turn")
                .mapInPandas(fetch_partition, PAGE_RESPONSE_SCHEMA)
            )


def _fetch_throttled(
    request: Callable[[str], PageResponse],
    pause: float,
    connections: int,
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    # Stagger the connections by one `pause` each so that their requests interleave.
    time.sleep(pause * TaskContext.get().partitionId())
    for batch in batches:
        responses = []
        for url in batch["url"]:
            time.sleep(pause * connections)
            responses.append(request(url))
        yield batch[["pl_name", "url"]].assign(
            http_status=pd.array([status for status, _ in responses], dtype="Int32"),
            html=[body for _, body in responses],
        )


def _request_page(transport: Transport, timeout: float, url: str) -> PageResponse:
    try:
        return transport(url, timeout)
    except (OSError, HTTPException, LookupError, ValueError):
        return None, None
