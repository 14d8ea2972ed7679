"""Read tables from an archive's TAP query service, which returns CSV.

A table is requested as independent ranges. Each request runs in its own task and streams its
response in blocks of lines, so no response is fully held in memory. Use more ranges to increase
parallelism.
"""

import csv
import io
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from http.client import HTTPException, IncompleteRead
from itertools import batched, pairwise
from typing import Protocol
from urllib.parse import urlencode
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from exolake.functions.csv_text import line_fields, iter_records
from exolake.operators.columns import MissingColumnsError
from exolake.operators.csv_blocks import parse_blocks
from exolake.storage.scratch import materialize

# Endpoint of the public exoplanet archive, and its planet and star measurement tables.
PUBLIC_ARCHIVE_URL = "https://exoplanetarchive.ipac.caltech.edu/TAP/sync"
PLANET_TABLE = "PSCompPars"
MEASUREMENT_TABLE = "stellarhosts"

# Request timeouts, in seconds.
FULL_TIMEOUT = 300
LIMITED_TIMEOUT = 60
MEASUREMENT_TIMEOUT = 120

RESPONSE_BLOCK_SCHEMA = (
    "range_name string, rows_before bigint, header array<string>, lines array<string>"
)

_LINES_PER_BLOCK = 2000
_ROW_NUMBERS_PER_RANGE = 2**40

Transport = Callable[[str, float], Iterable[str]]


class ArchiveRequestError(RuntimeError):
    """Raised when a request fails or its response is incomplete or invalid."""


@dataclass(frozen=True)
class ColumnSelection:
    """The `schema` columns to select from a table. Responses must include the `required` ones.

    Columns with an expression in `aggregates` are computed server-side, grouped by the remaining
    columns.
    """

    table: str
    schema: StructType
    required: Sequence[str]
    aggregates: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class RangeRequest:
    """A request for the selected columns of the rows that match an SQL predicate."""

    range_name: str
    selection: ColumnSelection
    condition: str
    limit: int | None
    timeout: float

    @property
    def query(self) -> str:
        """The query in ADQL, the service's SQL dialect."""
        aggregates = self.selection.aggregates
        plain_columns = [
            name for name in self.selection.schema.names if name not in aggregates
        ]
        columns = ", ".join(
            [
                *plain_columns,
                *(f"{expr} AS {name}" for name, expr in aggregates.items()),
            ]
        )
        top_clause = f"TOP {self.limit} " if self.limit else ""
        query = f"SELECT {top_clause}{columns} FROM {self.selection.table} WHERE {self.condition}"
        return f"{query} GROUP BY {', '.join(plain_columns)}" if aggregates else query


class ArchiveService(Protocol):
    """Interface for services that execute range requests."""

    def answer(
        self, spark: SparkSession, requests: Sequence[RangeRequest]
    ) -> DataFrame:
        """Return RESPONSE_BLOCK_SCHEMA rows. `rows_before` is the row offset; gaps are allowed."""


def http_lines(url: str, timeout: float) -> Iterator[str]:
    """Stream the lines of an HTTP response, preserving line endings."""
    with urlopen(url, timeout=timeout) as response:
        yield from io.TextIOWrapper(response, encoding="utf-8-sig", newline="\n")
        if remaining_bytes := getattr(response, "length", None):
            raise IncompleteRead(b"", remaining_bytes)


@dataclass(frozen=True)
class TapService:
    """A TAP endpoint, queried from the executors through `transport`."""

    url: str = PUBLIC_ARCHIVE_URL
    transport: Transport = http_lines

    def answer(
        self, spark: SparkSession, requests: Sequence[RangeRequest]
    ) -> DataFrame:
        """Send the requests and materialize the responses so later steps never resend them."""
        url, transport = self.url, self.transport

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for index in batch["id"]:
                    yield from fetch_response_blocks(
                        url, transport, requests[index], index
                    )

        request_ids = spark.range(0, len(requests), numPartitions=max(len(requests), 1))
        # Rebalance so that a skewed range is spread over many files.
        return materialize(
            request_ids.mapInPandas(fetch_partition, RESPONSE_BLOCK_SCHEMA).hint(
                "rebalance"
            ),
            "answers",
        )


def build_range_predicates(column: str, boundaries: Sequence[int]) -> dict[str, str]:
    """Build named, disjoint predicates that cover all rows, split at the ascending `boundaries`."""
    first, last = boundaries[0], boundaries[-1]
    bounded_ranges = {
        f"{start}_{end - 1}": f"{column} >= {start} AND {column} < {end}"
        for start, end in pairwise(boundaries)
    }
    return {
        "none": f"{column} IS NULL",
        f"to_{first - 1}": f"{column} < {first}",
        **bounded_ranges,
        f"from_{last}": f"{column} >= {last}",
    }


def scan_ranges(
    spark: SparkSession,
    service: ArchiveService,
    selection: ColumnSelection,
    ranges: Mapping[str, str],
    limit: int | None = None,
    timeout: float | None = None,
) -> DataFrame:
    """Read the selected columns from all ranges, adding `range_name` and `row_no` (response order).

    A positive `limit` is pushed down to every request and then applied to the combined result. An
    empty response yields no rows. The job fails if a request fails or a response is missing a
    required column.
    """
    limit = limit if limit and limit > 0 else None
    timeout = timeout or (LIMITED_TIMEOUT if limit else FULL_TIMEOUT)
    requests = [
        RangeRequest(name, selection, condition, limit, timeout)
        for name, condition in ranges.items()
    ]
    blocks = service.answer(spark, requests).withColumn(
        "lines", F.transform("lines", line_fields)
    )
    row_no = (F.col("rows_before") + F.col("line_no")).alias("row_no")
    df = parse_blocks(blocks, selection.schema)
    df = df.select("range_name", row_no, *selection.schema.names)
    return df.orderBy("row_no").limit(limit) if limit else df


def fetch_response_blocks(
    url: str, transport: Transport, request: RangeRequest, request_index: int
) -> Iterator[pd.DataFrame]:
    """Send one request and yield RESPONSE_BLOCK_SCHEMA blocks that sort by `request_index`."""
    request_url = f"{url}?{urlencode({'query': request.query, 'format': 'csv'})}"
    rows_before = request_index * _ROW_NUMBERS_PER_RANGE
    try:
        records = iter_records(transport(request_url, request.timeout))
        header = next(csv.reader(records), request.selection.required)
        if missing := [
            name for name in request.selection.required if name not in header
        ]:
            raise MissingColumnsError("The answer", missing)
        for lines in batched(records, _LINES_PER_BLOCK):
            yield pd.DataFrame([(request.range_name, rows_before, header, list(lines))])
            rows_before += len(lines)
    except (OSError, HTTPException, ValueError, csv.Error) as error:
        message = f"The request for range '{request.range_name}' failed: {error!r}"
        raise ArchiveRequestError(message) from error
