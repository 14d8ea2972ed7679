"""Atomically update the five warehouse tables using the write-audit-publish pattern."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession

from exolake.session import run_concurrently
from exolake.storage.versions import Version, VersionedFolder
from exolake.warehouse.catalog import (
    TABLES,
    Catalog,
    conform_table,
    audit_keys,
    violations,
)

log = logging.getLogger(__name__)


class PublishOutcome(StrEnum):
    """Outcome of an attempt to publish a new warehouse version."""

    PUBLISHED = "published"
    REJECTED = "rejected"
    SKIPPED = "skipped"


class RejectedLoadError(RuntimeError):
    """Raised when the new tables violate the warehouse constraints."""


@dataclass(frozen=True)
class PublishReport:
    """Outcome of a load, with per-table row counts and any constraint violations."""

    outcome: PublishOutcome
    row_counts: dict[str, int] = field(default_factory=dict)
    violation_count: int = 0
    violations: DataFrame | None = None

    def raise_if_rejected(self) -> None:
        """Raise `RejectedLoadError` if the load was rejected."""
        if self.outcome is PublishOutcome.REJECTED:
            examples = [tuple(row) for row in self.violations.take(5)]
            raise RejectedLoadError(
                f"{self.violation_count} violations, such as {examples}"
            )


SKIPPED = PublishReport(PublishOutcome.SKIPPED)

type ReportHandler = Callable[[PublishReport], None]


def log_report(report: PublishReport) -> None:
    """Log the report at INFO if published, otherwise at WARNING. This is the default handler."""
    level = (
        logging.INFO if report.outcome is PublishOutcome.PUBLISHED else logging.WARNING
    )
    log_args = report.outcome, report.violation_count, report.row_counts
    log.log(level, "The load was %s, with %d violations in %s", *log_args)


class Warehouse:
    """Versioned catalog storage. Reads return empty tables until a version is published."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, root)

    def read(self) -> Catalog:
        """Return a snapshot of the current tables, unaffected by versions published later."""
        return Catalog(
            **self.folder.read(**{name: table.schema for name, table in TABLES.items()})
        )

    def result_of(
        self, report: PublishReport, on_report: ReportHandler = log_report
    ) -> Catalog:
        """Pass the latest load's report to `on_report` and return the tables it published.

        A skipped or rejected load returns empty tables, even if an earlier version exists.
        """
        on_report(report)
        is_published = report.outcome is PublishOutcome.PUBLISHED
        return self.read() if is_published else Catalog.empty(self.spark)

    def replace(self, catalog: Catalog) -> PublishReport:
        """Publish prebuilt tables, unless planets or stars are empty or a constraint is violated.

        Keys are audited before any data is copied, so a rejected load writes no catalog tables.
        """
        if lacks_planets_or_stars(catalog.planets, catalog.stars):
            return SKIPPED
        report = _audit_catalog(
            Catalog(**_conform_tables(catalog)), self.folder.draft(), enforce=True
        )
        return (
            report
            if report.outcome is PublishOutcome.REJECTED
            else self.publish(catalog)
        )

    def publish(self, catalog: Catalog, enforce: bool = True) -> PublishReport:
        """Write the tables as a new version, audit the files, and publish them if they pass.

        If `enforce` is False, violations are reported but do not block publishing. This is useful
        when updating tables that already contain violations.
        """
        version = self.folder.draft()
        written_catalog = Catalog(
            **self.write_tables(version, _conform_tables(catalog))
        )
        report = _audit_catalog(written_catalog, version, enforce)
        if report.outcome is PublishOutcome.PUBLISHED:
            version.publish()
            log.info("Published version %d with %s", version.number, report.row_counts)
        return report

    def write_tables(
        self, version: Version, tables: dict[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Write the tables to a draft version that is not yet visible to readers."""
        return version.write(tables)


def lacks_planets_or_stars(planets: DataFrame, stars_df: DataFrame) -> bool:
    """Return True and log a warning if either input is empty, so the load must be skipped."""
    is_empty = any(
        run_concurrently(planets.sparkSession, planets.isEmpty, stars_df.isEmpty)
    )
    if is_empty:
        log.warning("Skipping the load: there are no planets or no stars")
    return is_empty


def _conform_tables(catalog: Catalog) -> dict[str, DataFrame]:
    return {name: conform_table(name, df) for name, df in catalog.tables.items()}


def _audit_catalog(catalog: Catalog, version: Version, enforce: bool) -> PublishReport:
    """Count rows and violations in one query, and write any violations to the version's folder."""
    totals = (
        audit_keys(catalog)
        .groupBy("table_name")
        .sum("key_rows", "violations")
        .collect()
    )
    counts_by_table = {table: row_count for table, row_count, _ in totals}
    row_counts = {table: counts_by_table.get(table, 0) for table in TABLES}
    violation_count = sum(table_violations for *_, table_violations in totals)
    if not violation_count:
        return PublishReport(PublishOutcome.PUBLISHED, row_counts)
    violations_df = version.write({"violations": violations(catalog)})["violations"]
    log.warning(
        "%d violations, listed in %s", violation_count, version.path("violations")
    )
    outcome = PublishOutcome.REJECTED if enforce else PublishOutcome.PUBLISHED
    return PublishReport(outcome, row_counts, violation_count, violations_df)
