"""Read input tables from a data directory. Each table is a `<name>.parquet` file or directory."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from exolake import schemas
from exolake.operators.columns import nan_to_null, require_columns
from exolake.storage import files

FILES_PER_BATCH = 1000


class InputTable(NamedTuple):
    """An input table's schema and required columns, which would silently read as null if absent."""

    schema: StructType
    required: Sequence[str] = ()


INPUT_TABLES = {
    "archive_planets": InputTable(
        schemas.ARCHIVE_PLANETS, ("row_no", "hostname", "pl_name")
    ),
    "host_measurements": InputTable(schemas.HOST_MEASUREMENTS, ("hostname", "sy_name")),
    "catalog_pages": InputTable(schemas.CATALOG_PAGES, schemas.CATALOG_PAGES.names),
    "archive_replies": InputTable(
        schemas.ARCHIVE_RESPONSES, ("reply_id", "http_status", "csv_text")
    ),
    "catalog_edits": InputTable(schemas.CATALOG_EDITS, schemas.CATALOG_EDITS.names),
    "pages": InputTable(schemas.WEB_PAGES, ("page_id", "html")),
    "stored_methods": InputTable(schemas.METHODS),
    "stored_facilities": InputTable(schemas.FACILITIES),
    "stored_systems": InputTable(schemas.SYSTEMS),
    "stored_stars": InputTable(schemas.STARS),
    "stored_planets": InputTable(schemas.PLANETS),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, dropping extra columns. NaN becomes null."""
    schema, required = INPUT_TABLES[name]
    return read_parquet(spark, table_path(data_dir, name), schema, required)


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, required: Sequence[str] = ()
) -> DataFrame:
    """Read Parquet with an explicit schema, after checking the footer for required columns."""
    if required:
        require_columns(spark.read.parquet(path), required, path)
    return nan_to_null(spark.read.schema(schema).parquet(path))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files."""
    schema = INPUT_TABLES[name].schema
    return stream_parquet(spark, table_path(data_dir, name), schema, files_per_batch)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet file or directory as a stream, converting NaN to null."""
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so use a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return nan_to_null(reader.parquet(path))
