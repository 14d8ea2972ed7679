"""Merge a new batch into the stored warehouse, inserting only rows whose key is new."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exolake.operators.keys import insert_if_absent
from exolake.storage.scratch import materialize, resolve_output_path
from exolake.warehouse.catalog import Catalog, read_stored_catalog
from exolake.warehouse.dimensions import (
    ENTRY_KEY,
    decode_ids,
    encode_names,
    extend_entries,
    to_entries,
    to_lookup_tables,
)
from exolake.warehouse.load import build_catalog_from_sources
from exolake.warehouse.publishing import Warehouse


def merge_catalogs(stored: Catalog, batch: Catalog) -> Catalog:
    """Insert the batch's new rows into all five tables. Existing rows are never updated or deleted.

    The batch assigns its own surrogate keys to methods and facilities, so its planets' foreign keys
    are remapped by name to the IDs in the extended lookup tables.
    """
    extended_entries = extend_entries(
        to_entries(stored.methods, stored.facilities),
        to_entries(batch.methods, batch.facilities),
    )
    entries = materialize(extended_entries, "entries")
    min_entry_ids = entries.groupBy(*ENTRY_KEY).agg(F.min("entry_id").alias("entry_id"))
    planets = encode_names(
        decode_ids(batch.planets, batch.methods, batch.facilities), min_entry_ids
    )
    return Catalog(
        **to_lookup_tables(entries),
        systems=insert_if_absent(stored.systems, batch.systems, "system_key"),
        stars=insert_if_absent(stored.stars, batch.stars, "star_name"),
        planets=insert_if_absent(stored.planets, planets, "pl_name"),
    )


def warehouse_incremental_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new source rows into the stored tables, publish the result, and return all planets."""
    stored = read_stored_catalog(spark, data_dir)
    batch = build_catalog_from_sources(spark, data_dir)
    warehouse = Warehouse(spark, resolve_output_path(spark, output_dir))
    warehouse.publish(merge_catalogs(stored, batch), enforce=False)
    merged = warehouse.read()
    stored_names = stored.planets.select("pl_name", F.lit(True).alias("was_stored"))
    return (
        merged.planets.join(
            merged.stars.select("star_name", "system_key"), "star_name", "left"
        )
        .join(stored_names, "pl_name", "left")
        .select(
            *merged.planets.columns,
            "system_key",
            F.isnull("was_stored").alias("is_new"),
        )
    )
