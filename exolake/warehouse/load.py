"""Normalize the wide planet table and averaged stars into five warehouse tables and load them.

The order of filtering and deduplication matters and differs by table:

* Lookup entries and systems are derived from all rows, including those whose planet is dropped.
* Orphaned star rows are filtered out before deduplication, so a star listed under both a known
  and an unknown system is retained.
* Planets are deduplicated before filtering, so a planet whose first row has an unknown host is
  dropped even if a later row has a known one.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from exolake import schemas
from exolake.extract.planets import planet_extract, stage_planets
from exolake.extract.stars import average_star_measurements, star_extract
from exolake.extract.supplement import supplement_ingest
from exolake.linking.merge import MERGE_ORDER, matched_lines, merge_first_lines
from exolake.operators.columns import conform_to_schema, require_columns
from exolake.operators.joins import skew_join
from exolake.operators.keys import distinct_keys, drop_null_keys, keep_first
from exolake.session import run_concurrently
from exolake.sources.tables import read_table
from exolake.storage.scratch import materialize, resolve_output_path
from exolake.warehouse.catalog import Catalog, conform_table
from exolake.warehouse.dimensions import encode_names, number_entries, to_lookup_tables
from exolake.warehouse.outline import outline
from exolake.warehouse.publishing import (
    SKIPPED,
    PublishReport,
    ReportHandler,
    Warehouse,
    lacks_planets_or_stars,
    log_report,
)

HOST_COLUMN = "star_name_api"

_SYSTEM_ATTRIBUTES = schemas.SYSTEMS[1:]
_PLANET_ATTRIBUTES = schemas.build_schema(
    pl_name=schemas.TEXT,
    star_name_api=schemas.TEXT,
    detection_method_name=schemas.TEXT,
    facility_name=schemas.TEXT,
    planet_type=schemas.TEXT,
    discovery_year=schemas.INT,
    **dict.fromkeys((*schemas.PLANET_MEASURES, "esi"), schemas.FLOAT),
)


class StagedLoad(NamedTuple):
    """Staged lookup entries, systems, stars and planets. Planet rows have no lookup IDs yet."""

    entries: DataFrame
    systems: DataFrame
    stars: DataFrame
    planets: DataFrame

    def catalog(self) -> Catalog:
        """Build the five warehouse tables, dropping planets with no matching host star."""
        matched_planets_df = skew_join(
            self.planets, self.stars, "star_name", "left_semi"
        )
        return Catalog(
            **to_lookup_tables(self.entries),
            systems=self.systems,
            stars=self.stars,
            planets=conform_table(
                "planets", encode_names(matched_planets_df, self.entries)
            ),
        )


def build_systems(
    wide_df: DataFrame,
    order_by: Sequence[str] = MERGE_ORDER,
    supplement_df: DataFrame | None = None,
) -> DataFrame:
    """Build one system per host name from the host's first row, even if its attributes are null.

    For unmerged planet rows, the attributes come from `supplement_df`. Only each host's first row
    and the system columns are merged, which avoids shuffling unused data.
    """
    required_cols = _SYSTEM_ATTRIBUTES.names if supplement_df is None else ["pl_name"]
    hosts_df = drop_null_keys(wide_df, HOST_COLUMN).select(
        HOST_COLUMN, *order_by, *required_cols
    )
    systems_df = keep_first(hosts_df, [HOST_COLUMN], order_by)
    if supplement_df is not None:
        attributes_df = supplement_df.select(
            "line_no", "pl_name_local", *_SYSTEM_ATTRIBUTES.names
        )
        systems_df = merge_first_lines(systems_df, attributes_df)
    return conform_table(
        "systems", systems_df.withColumnRenamed(HOST_COLUMN, "system_key")
    )


def build_stars(averaged_stars_df: DataFrame, planets_df: DataFrame) -> DataFrame:
    """Keep stars whose `system_key` matches a planet host, using the smallest such key per star."""
    stars_df = drop_null_keys(conform_table("stars", averaged_stars_df), "star_name")
    system_keys_df = distinct_keys(planets_df, HOST_COLUMN).toDF("system_key")
    matched_df = skew_join(stars_df, system_keys_df, "system_key", "left_semi")
    return keep_first(matched_df, ["star_name"], ["system_key"]).select(
        *schemas.STARS.names
    )


def deduplicate_planets(
    wide_df: DataFrame, order_by: Sequence[str] = MERGE_ORDER
) -> DataFrame:
    """Keep the first row per planet name and rename the host column to `star_name`."""
    planets_df = drop_null_keys(wide_df, "pl_name").drop(*_SYSTEM_ATTRIBUTES.names)
    return keep_first(planets_df, ["pl_name"], order_by).withColumnRenamed(
        HOST_COLUMN, "star_name"
    )


def stage_wide_table(
    wide_df: DataFrame,
    averaged_stars_df: DataFrame,
    order_by: Sequence[str] = MERGE_ORDER,
) -> StagedLoad:
    """Stage a wide planet table, using `order_by` to determine row precedence.

    Missing optional columns load as null, extra columns are ignored, and NaN becomes null.
    """
    require_columns(
        wide_df, ["pl_name", HOST_COLUMN, *order_by], "The wide planet table"
    )
    require_columns(averaged_stars_df, ["star_name", "system_key"], "The star table")
    conformed_df = materialize(_conform_wide(wide_df, order_by), "wide-planets")
    stars_df, entries_df = run_concurrently(
        wide_df.sparkSession,
        lambda: materialize(build_stars(averaged_stars_df, conformed_df), "stars"),
        lambda: number_entries(conformed_df, order_by),
    )
    systems_df = build_systems(conformed_df, order_by)
    planets_df = deduplicate_planets(conformed_df, order_by)
    return StagedLoad(entries_df, systems_df, stars_df, planets_df)


def stage_merge(
    planets: DataFrame, supplement_df: DataFrame, averaged_stars_df: DataFrame
) -> StagedLoad:
    """Stage the planets and supplement without computing their full many-to-many join.

    The result is the same as calling `stage_wide_table` on the full merge, where a join key with
    m planet rows and n supplement lines produces m * n rows. Only the first match of each planet
    row and each supplement line can reach the output, so m + n rows are enough. The lookup entries
    and stars re-read only the name columns, which is cheaper than materializing them.
    """
    order_by = ["row_no"]
    merged_df, stars_df, entries_df = run_concurrently(
        planets.sparkSession,
        lambda: materialize(merge_first_lines(planets, supplement_df), "wide-planets"),
        lambda: materialize(build_stars(averaged_stars_df, planets), "stars"),
        lambda: number_entries(matched_lines(planets, supplement_df)),
    )
    wide_df = _conform_wide(merged_df, order_by)
    return StagedLoad(
        entries_df,
        build_systems(wide_df, order_by),
        stars_df,
        deduplicate_planets(wide_df, order_by),
    )


def load_catalog(
    warehouse: Warehouse,
    wide_df: DataFrame,
    averaged_stars_df: DataFrame,
    order_by: Sequence[str] = MERGE_ORDER,
) -> PublishReport:
    """Normalize, validate and publish a wide planet table. Skip if either input is empty."""
    if lacks_planets_or_stars(wide_df, averaged_stars_df):
        return SKIPPED
    return warehouse.publish(
        stage_wide_table(wide_df, averaged_stars_df, order_by).catalog()
    )


def stage_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return the staged planets, supplement and averaged stars from `data_dir`."""
    readers = planet_extract, supplement_ingest, star_extract
    return run_concurrently(
        spark, *(partial(reader, spark, data_dir) for reader in readers)
    )


def build_catalog_from_sources(spark: SparkSession, data_dir: str) -> Catalog:
    """Build the five warehouse tables from the raw sources in `data_dir`, without planet types."""
    return stage_merge(*stage_sources(spark, data_dir)).catalog()


def systems_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the systems table from the raw sources."""
    planets_df = planet_extract(spark, data_dir)
    supplement_df = supplement_ingest(spark, data_dir)
    return build_systems(planets_df, ["row_no"], supplement_df)


def stars_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stars table from the raw sources."""
    return build_stars(star_extract(spark, data_dir), planet_extract(spark, data_dir))


def planets_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the planets table from the raw sources, without planet types."""
    return build_catalog_from_sources(spark, data_dir).planets


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    on_report: ReportHandler = log_report,
) -> DataFrame:
    """Load the raw sources, without planet types, and return an outline of the published tables."""
    warehouse = Warehouse(spark, resolve_output_path(spark, output_dir))
    # Check the raw tables for empty input so the check does not trigger the star aggregation.
    archive_df, measurements_df, supplement_df = run_concurrently(
        spark,
        lambda: read_table(spark, data_dir, "archive_planets"),
        lambda: read_table(spark, data_dir, "host_measurements"),
        lambda: supplement_ingest(spark, data_dir),
    )
    report = SKIPPED
    if not lacks_planets_or_stars(archive_df, measurements_df):
        staged = stage_merge(
            stage_planets(archive_df),
            supplement_df,
            average_star_measurements(measurements_df),
        )
        report = warehouse.publish(staged.catalog())
    return outline(warehouse.result_of(report, on_report))


def _conform_wide(wide_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    order_schema = wide_df.select(*order_by).schema
    return conform_to_schema(
        wide_df, StructType([*order_schema, *_PLANET_ATTRIBUTES, *_SYSTEM_ATTRIBUTES])
    )
