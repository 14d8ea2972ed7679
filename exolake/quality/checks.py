"""Find keys, foreign keys and labels that violate the warehouse constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exolake.curation.edits import filter_edits
from exolake.functions.cells import is_present
from exolake.functions.labels import is_invalid_type
from exolake.operators.columns import union_all
from exolake.operators.constraints import key_problems, missing_parents
from exolake.schemas import TYPE_CACHE
from exolake.sources.csv_files import read_optional
from exolake.sources.tables import read_table, table_path
from exolake.warehouse.catalog import (
    FOREIGN_KEYS,
    read_stored_catalog,
    read_stored_table,
)


def find_invalid_labels(**sources: DataFrame) -> DataFrame:
    """Count each invalid `planet_type` label per source, with an example `pl_name`."""
    labels = union_all(
        df.selectExpr("pl_name", "planet_type AS label").withColumn(
            "source_table", F.lit(name)
        )
        for name, df in sources.items()
    )
    return (
        labels.where(is_invalid_type(F.col("label")))
        .groupBy("source_table", "label")
        .agg(F.count("*").alias("occurrences"), F.min("pl_name").alias("first_planet"))
    )


def key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate names in the extracts and the stored lookup tables."""
    measurements = read_table(spark, data_dir, "host_measurements")
    return key_problems(
        {
            "planet_name": (read_table(spark, data_dir, "archive_planets"), "pl_name"),
            "star_name": (
                measurements.select("sy_name", "hostname").distinct(),
                "hostname",
            ),
            "method_name": (
                read_stored_table(spark, data_dir, "methods"),
                "method_name",
            ),
            "facility_name": (
                read_stored_table(spark, data_dir, "facilities"),
                "facility_name",
            ),
        }
    )


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned foreign keys between the extracts and in the stored warehouse."""
    archive_rows = read_table(spark, data_dir, "archive_planets")
    measurements = read_table(spark, data_dir, "host_measurements")
    stored_tables = read_stored_catalog(spark, data_dir).tables
    return missing_parents(
        keys={
            "staged_planet_star": (measurements, "hostname"),
            "staged_star_system": (archive_rows, "hostname"),
            **{
                name: (stored_tables[key.parent], key.column)
                for name, key in FOREIGN_KEYS.items()
            },
        },
        foreign_keys={
            "staged_planet_star": (archive_rows, "hostname"),
            "staged_star_system": (measurements, "sy_name"),
            **{
                name: (stored_tables[key.child], key.column)
                for name, key in FOREIGN_KEYS.items()
            },
        },
    )


def type_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid planet types in the cache, the pending updates and the stored planets."""
    cache_entries = read_optional(
        spark, "type cache", table_path(data_dir, "type_cache"), TYPE_CACHE
    )
    type_updates = (
        filter_edits(read_table(spark, data_dir, "catalog_edits"), "update")
        .where(F.col("target_column") == "planet_type")
        .selectExpr("edit_id", "target_key AS pl_name", "new_value AS planet_type")
    )
    return find_invalid_labels(
        type_cache=cache_entries.where(is_present(F.col("planet_type"))),
        catalog_edits=type_updates.distinct(),
        stored_planets=read_stored_table(spark, data_dir, "planets"),
    )
