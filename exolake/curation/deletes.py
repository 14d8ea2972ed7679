"""Delete rows from any catalogue table, with ON DELETE SET NULL semantics for child rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exolake.curation.edits import filter_edits
from exolake.operators.joins import skew_join
from exolake.operators.keys import distinct_keys
from exolake.sources.tables import read_table
from exolake.storage.scratch import resolve_output_path
from exolake.warehouse.catalog import (
    FOREIGN_KEYS,
    TABLES,
    Catalog,
    conform_table,
    read_stored_catalog,
)
from exolake.warehouse.dimensions import DIMENSIONS
from exolake.warehouse.outline import outline
from exolake.warehouse.publishing import Warehouse

# Delete requests identify dimension rows by name and all other rows by primary key.
_DELETE_LOOKUP_COLUMNS = {name: table.key for name, table in TABLES.items()} | {
    dimension.table: dimension.name_column for dimension in DIMENSIONS.values()
}


def resolve_delete_keys(catalog: Catalog, edits: DataFrame) -> dict[str, DataFrame]:
    """Return the primary keys of the stored rows that match a delete request, by table."""
    return {
        table: df.join(
            distinct_keys(filter_edits(edits, "delete", table), "target_key").toDF(
                _DELETE_LOOKUP_COLUMNS[table]
            ),
            _DELETE_LOOKUP_COLUMNS[table],
            "left_semi",
        ).select(TABLES[table].key)
        for table, df in catalog.tables.items()
    }


def delete_rows(catalog: Catalog, deleted_keys: Mapping[str, DataFrame]) -> Catalog:
    """Delete rows by primary key and nullify foreign keys to them. The keys must be distinct."""
    tables = catalog.tables
    for table, keys in deleted_keys.items():
        tables[table] = tables[table].join(keys, TABLES[table].key, "left_anti")
    for fk in FOREIGN_KEYS.values():
        if fk.parent in deleted_keys:
            tables[fk.child] = _nullify_foreign_key(
                tables[fk.child], fk.column, deleted_keys[fk.parent]
            )
    return Catalog(**{name: conform_table(name, df) for name, df in tables.items()})


def delete_set_null(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the logged deletes, publish the tables and return a summary of stars and planets."""
    catalog = read_stored_catalog(spark, data_dir)
    deleted_keys = resolve_delete_keys(
        catalog, read_table(spark, data_dir, "catalog_edits")
    )
    warehouse = Warehouse(spark, resolve_output_path(spark, output_dir))
    warehouse.publish(delete_rows(catalog, deleted_keys), enforce=False)
    return outline(warehouse.read(), ["stars", "planets"])


def _nullify_foreign_key(
    child_df: DataFrame, column: str, deleted_keys: DataFrame
) -> DataFrame:
    flagged = skew_join(
        child_df, deleted_keys.withColumn("_deleted", F.lit(True)), column
    )
    return flagged.withColumn(column, F.when(F.isnull("_deleted"), F.col(column))).drop(
        "_deleted"
    )
