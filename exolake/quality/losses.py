"""Report the source rows and cells that are not loaded into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exolake.extract.supplement import NUMERIC_COLUMNS, read_supplement_cells
from exolake.functions.cells import is_present, number_value
from exolake.operators.joins import skew_join
from exolake.operators.keys import distinct_keys
from exolake.schemas import SUPPLEMENT_RENAMES
from exolake.sources.tables import read_table, table_path
from exolake.storage.scratch import resolve_output_path
from exolake.storage.versions import VersionedFolder


def find_dropped_rows(archive_rows: DataFrame, measurements: DataFrame) -> DataFrame:
    """Return the extract rows that a load drops, each with the first `reason` that applies."""
    planets = archive_rows.select("row_no", "pl_name", "hostname")
    duplicate_names = (
        planets.groupBy("pl_name")
        .agg(F.min("row_no").alias("first_row_no"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    systems = distinct_keys(planets, "hostname").selectExpr(
        "hostname AS sy_name", "true AS is_loaded"
    )
    measured_hosts = (
        skew_join(
            measurements.select("hostname", "sy_name").distinct(), systems, "sy_name"
        )
        .groupBy("hostname")
        .agg(F.count("is_loaded").alias("loaded_systems"))
    )
    reason = (
        F.when(F.isnull("pl_name"), "null_name")
        .when(F.col("row_no") > F.col("first_row_no"), "repeated_name")
        .when(F.isnull("hostname"), "null_host")
        .when(F.isnull("loaded_systems"), "host_not_measured")
        .when(F.col("loaded_systems") == 0, "system_unknown")
    )
    with_first_row_no = skew_join(planets, duplicate_names, "pl_name")
    joined = skew_join(with_first_row_no, measured_hosts, "hostname")
    return joined.select(*planets.columns, reason.alias("reason")).where(
        F.isnotnull("reason")
    )


def find_unparseable_numbers(cells: DataFrame) -> DataFrame:
    """Return the non-empty numeric supplement cells that fail to parse and so load as null."""
    numeric_headers = [
        header for header, name in SUPPLEMENT_RENAMES.items() if name in NUMERIC_COLUMNS
    ]
    cell = F.col("cell")
    return cells.unpivot(
        ["line_no", "p_name"], numeric_headers, "column_name", "cell"
    ).where(is_present(cell) & number_value(cell).isNull())


def load_losses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rows dropped when loading the saved extract to a quarantine table."""
    dropped_rows = find_dropped_rows(
        read_table(spark, data_dir, "archive_planets"),
        read_table(spark, data_dir, "host_measurements"),
    )
    folder = VersionedFolder(spark, resolve_output_path(spark, output_dir))
    return folder.publish(quarantine=dropped_rows)["quarantine"]


def supplement_cell_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the saved supplement values that are lost because they do not parse as numbers."""
    return find_unparseable_numbers(
        read_supplement_cells(spark, table_path(data_dir, "supplement_rows"))
    )
