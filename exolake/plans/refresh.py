"""Refresh pipeline: extract, merge, add planet types and replace the five warehouse tables.

The output directory holds the warehouse, the type cache and the fetched pages. Each is updated
only by publishing a complete version, so a run that fails at any point can safely be rerun.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from exolake.analytics.views import summarize_discoveries
from exolake.enrichment.fetching import PageFetcher
from exolake.enrichment.planet_types import (
    ExtendedCache,
    extend_cache,
    with_cached_types,
)
from exolake.enrichment.type_cache import TypeCache
from exolake.extract.planets import (
    DISCOVERY_YEAR_RANGES,
    request_planets,
    stage_planets,
)
from exolake.extract.stars import (
    TEMPERATURE_RANGES,
    average_star_measurements,
    request_star_averages,
)
from exolake.extract.supplement import read_supplement_cells, stage_supplement
from exolake.linking.merge import filter_matching_supplement
from exolake.schemas import AXIS, ZONE_BOUNDS
from exolake.session import run_concurrently
from exolake.sources.archive import ArchiveService
from exolake.sources.sites import PageSource, StoredCrawl
from exolake.sources.tables import read_table, table_path
from exolake.storage.scratch import materialize, resolve_output_path, new_scratch_path
from exolake.warehouse.catalog import Catalog
from exolake.warehouse.load import HOST_COLUMN, stage_merge, stage_sources
from exolake.warehouse.publishing import (
    SKIPPED,
    PublishReport,
    ReportHandler,
    Warehouse,
    lacks_planets_or_stars,
    log_report,
)

log = logging.getLogger(__name__)

TRIAL_ROW_LIMIT = 100


@dataclass(frozen=True)
class RefreshSources:
    """The raw inputs of a refresh. `cache_seed` is a file used to initialize the type cache.

    If `is_averaged` is set, `measurements` already has one averaged row per system and star.
    """

    archive_rows: DataFrame
    measurements: DataFrame
    supplement_cells: DataFrame
    site: PageSource
    cache_seed: str | None = None
    is_averaged: bool = False

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        data_dir: str,
        supplement_path: str | None = None,
        cache_seed: str | None = None,
    ) -> Self:
        """Read the tables in `data_dir`, optionally overriding the supplement and cache paths."""
        supplement_path = supplement_path or table_path(data_dir, "supplement_rows")
        inputs = run_concurrently(
            spark,
            lambda: read_table(spark, data_dir, "archive_planets"),
            lambda: read_table(spark, data_dir, "host_measurements"),
            lambda: read_supplement_cells(spark, supplement_path),
            lambda: StoredCrawl(read_table(spark, data_dir, "catalog_pages")),
        )
        return cls(*inputs, cache_seed or table_path(data_dir, "type_cache"))

    @classmethod
    def from_services(
        cls,
        spark: SparkSession,
        archive: ArchiveService,
        site: PageSource,
        supplement_path: str | None = None,
        cache_seed: str | None = None,
        limit: int | None = None,
        planet_ranges: Mapping[str, str] = DISCOVERY_YEAR_RANGES,
        star_ranges: Mapping[str, str] = TEMPERATURE_RANGES,
    ) -> Self:
        """Extract fresh data from the archive, one task per range, using `site` for pages."""
        archive_rows, stars = run_concurrently(
            spark,
            lambda: request_planets(spark, archive, planet_ranges, limit),
            lambda: request_star_averages(spark, archive, star_ranges),
        )
        supplement_cells = read_supplement_cells(spark, supplement_path)
        return cls(
            archive_rows, stars, supplement_cells, site, cache_seed, is_averaged=True
        )


@dataclass(frozen=True)
class RefreshStages:
    """The tables produced by each stage of a refresh."""

    planets: DataFrame
    supplement: DataFrame
    averaged_stars: DataFrame
    types: ExtendedCache
    catalog: Catalog


@dataclass(frozen=True)
class RefreshReport:
    """The outcome of a refresh. `stages` is None if it was skipped due to empty input."""

    warehouse: Warehouse
    publication: PublishReport
    stages: RefreshStages | None = None

    def published(self, on_report: ReportHandler = log_report) -> Catalog:
        """Return the tables published by this refresh; see `Warehouse.result_of`."""
        return self.warehouse.result_of(self.publication, on_report)


def refresh_catalog(
    sources: RefreshSources,
    output_dir: str,
    limit: int | None = None,
    warehouse: Warehouse | None = None,
) -> RefreshReport:
    """Replace the warehouse tables if the input is non-empty and the new tables are valid.

    A positive `limit` caps the number of extracted planet rows. `warehouse` defaults to the one in
    `output_dir`, alongside the type cache and the fetched pages.
    """
    warehouse = warehouse or Warehouse(sources.archive_rows.sparkSession, output_dir)
    if lacks_planets_or_stars(sources.archive_rows, sources.measurements):
        return RefreshReport(warehouse, SKIPPED)
    stages = prepare_refresh(sources, output_dir, limit)
    return RefreshReport(warehouse, warehouse.publish(stages.catalog), stages)


def prepare_refresh(
    sources: RefreshSources, output_dir: str, limit: int | None = None
) -> RefreshStages:
    """Run every stage except publishing. Pages are fetched while the tables are built."""
    spark = sources.archive_rows.sparkSession
    planets = stage_planets(sources.archive_rows, limit)
    supplement = supplement_to_merge = stage_supplement(sources.supplement_cells)
    averaged_stars = (
        sources.measurements
        if sources.is_averaged
        else average_star_measurements(sources.measurements)
    )
    if limit and limit > 0:
        # Once the planets table is known to be small, the other sources are filtered at scan time.
        planets = materialize(planets, "limited-extract")
        supplement_to_merge = filter_matching_supplement(planets, supplement)

    cache = TypeCache(spark, output_dir, sources.cache_seed)
    types, staged, is_supplement_empty = run_concurrently(
        spark,
        lambda: extend_cache(planets, cache, PageFetcher(sources.site, output_dir)),
        lambda: stage_merge(planets, supplement_to_merge, averaged_stars),
        supplement.isEmpty,
    )
    if is_supplement_empty:
        log.warning(
            "The supplement gave no lines; going on with the archive's data alone"
        )
    enriched = staged._replace(planets=with_cached_types(staged.planets, types.entries))
    return RefreshStages(planets, supplement, averaged_stars, types, enriched.catalog())


def catalog_full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    on_report: ReportHandler = log_report,
) -> DataFrame:
    """Refresh the warehouse from a data directory and return the published planets."""
    report = refresh_catalog(
        RefreshSources.from_folder(spark, data_dir),
        resolve_output_path(spark, output_dir),
    )
    return report.published(on_report).planets


def catalog_trial_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int | None = TRIAL_ROW_LIMIT,
    on_report: ReportHandler = log_report,
) -> DataFrame:
    """Smoke-test the sources and output directory by refreshing the first `limit` planet rows."""
    sources = RefreshSources.from_folder(spark, data_dir)
    catalog = refresh_catalog(
        sources, resolve_output_path(spark, output_dir), limit
    ).published(on_report)
    return catalog.planets.join(catalog.stars, "star_name").select(
        "pl_name", "star_name", "system_key", "method_id", "facility_id", "planet_type"
    )


def refresh_without_supplement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    on_report: ReportHandler = log_report,
) -> DataFrame:
    """Refresh the warehouse as if the supplement file were missing."""
    sources = RefreshSources.from_folder(
        spark, data_dir, new_scratch_path(spark, "absent-supplement")
    )
    return (
        refresh_catalog(sources, resolve_output_path(spark, output_dir))
        .published(on_report)
        .planets
    )


def refresh_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the discovery summary from the raw sources, without fetching pages or publishing."""
    planets, supplement, stars = stage_sources(spark, data_dir)
    # The staging tables are materialized, so prune the columns the summary does not need first.
    staged = stage_merge(
        planets.select("row_no", "pl_name", HOST_COLUMN, AXIS),
        supplement.drop("constellation_en", *ZONE_BOUNDS),
        stars.select("system_key", "star_name"),
    )
    return summarize_discoveries(staged.catalog())
