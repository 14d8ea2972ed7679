"""Stage the archive's planet rows using the catalogue's column names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from exolake.operators.columns import conform_to_schema, require_columns, select_renamed
from exolake.schemas import ARCHIVE_RENAMES, ARCHIVE_PLANETS, PLANET_RESPONSE
from exolake.sources.archive import (
    PLANET_TABLE,
    ArchiveService,
    ColumnSelection,
    scan_ranges,
    build_range_predicates,
)
from exolake.sources.tables import read_table

DISCOVERY_YEAR_RANGES = build_range_predicates("disc_year", [2010, 2015, 2020])


def stage_planets(archive_rows: DataFrame, limit: int | None = None) -> DataFrame:
    """Rename the archive's columns and convert NaN to null, with no other cleaning or filtering.

    A positive `limit` keeps the first `limit` rows by `row_no`; any other value keeps all rows.
    """
    require_columns(archive_rows, ["row_no", "pl_name"], "The planet extract")
    staged = select_renamed(
        conform_to_schema(archive_rows, ARCHIVE_PLANETS),
        ARCHIVE_RENAMES,
        keep=["row_no"],
    )
    return staged.orderBy("row_no").limit(limit) if limit and limit > 0 else staged


def request_planets(
    spark: SparkSession,
    service: ArchiveService,
    range_predicates: Mapping[str, str] = DISCOVERY_YEAR_RANGES,
    limit: int | None = None,
) -> DataFrame:
    """Fetch the archive's planet table, one request per range, as input for `stage_planets`."""
    selection = ColumnSelection(
        PLANET_TABLE, PLANET_RESPONSE, required=("hostname", "pl_name")
    )
    return scan_ranges(spark, service, selection, range_predicates, limit)


def planet_extract(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Read the saved planet extract and convert it to the staging schema."""
    return stage_planets(read_table(spark, data_dir, "archive_planets"), limit)
