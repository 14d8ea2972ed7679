"""The five catalog tables and their primary and foreign key constraints.

systems 1--* stars 1--* planets *--1 methods
                                *--1 facilities
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from exolake import schemas
from exolake.functions.labels import is_invalid_type
from exolake.functions.names import visualization_url
from exolake.operators.columns import conform_to_schema, empty_dataframe
from exolake.operators.constraints import key_usage
from exolake.sources.tables import read_table
from exolake.storage.versions import VersionedFolder, read_parquet_folders


class TableSpec(NamedTuple):
    """A table's schema, primary key, and name as exposed to SQL clients."""

    schema: StructType
    key: str
    sql_name: str


class ForeignKey(NamedTuple):
    """A nullable column in `child` that references the same-named primary key of `parent`."""

    child: str
    parent: str

    @property
    def column(self) -> str:
        """The key column's name in both tables."""
        return TABLES[self.parent].key


# In dependency order: parent tables come before their children.
TABLES = {
    "methods": TableSpec(schemas.METHODS, "method_id", "detection_methods"),
    "facilities": TableSpec(schemas.FACILITIES, "facility_id", "discovery_facilities"),
    "systems": TableSpec(schemas.SYSTEMS, "system_key", "systems"),
    "stars": TableSpec(schemas.STARS, "star_name", "stars"),
    "planets": TableSpec(schemas.PLANETS, "pl_name", "planets"),
}
FOREIGN_KEYS = {
    "star_system": ForeignKey("stars", "systems"),
    "planet_star": ForeignKey("planets", "stars"),
    "planet_method": ForeignKey("planets", "methods"),
    "planet_facility": ForeignKey("planets", "facilities"),
}


class Catalog(NamedTuple):
    """A snapshot of the five warehouse tables."""

    methods: DataFrame
    facilities: DataFrame
    systems: DataFrame
    stars: DataFrame
    planets: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> Self:
        """Return a catalog of five empty tables."""
        return cls(*(empty_dataframe(spark, spec.schema) for spec in TABLES.values()))

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The tables keyed by name, parent tables first."""
        return self._asdict()


def conform_table(table: str, df: DataFrame) -> DataFrame:
    """Conform `df` to the table's schema and recompute any generated columns."""
    return _with_generated_columns(table, conform_to_schema(df, TABLES[table].schema))


def read_stored_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> list[DataFrame]:
    """Read the given warehouse tables from a consistent snapshot of `data_dir`.

    A table published in the directory takes precedence over its `stored_<table>.parquet`. This lets
    jobs run on the output of a refresh, and lets successive edits accumulate in one directory.
    """
    return read_tables_as_of(
        spark, data_dir, VersionedFolder(spark, data_dir).locate(tables), tables
    )


def read_tables_as_of(
    spark: SparkSession,
    data_dir: str,
    published_paths: Mapping[str, str],
    tables: Iterable[str],
) -> list[DataFrame]:
    """Read each table from `published_paths`, falling back to its `stored_<table>.parquet`."""
    return [
        (
            read_parquet_folders(spark, [published_paths[table]], TABLES[table].schema)
            if table in published_paths
            else _with_generated_columns(
                table, read_table(spark, data_dir, f"stored_{table}")
            )
        )
        for table in tables
    ]


def read_stored_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a single warehouse table from `data_dir`."""
    return read_stored_tables(spark, data_dir, table)[0]


def read_stored_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read all five warehouse tables from `data_dir`."""
    return Catalog(*read_stored_tables(spark, data_dir, *TABLES))


def audit_keys(catalog: Catalog) -> DataFrame:
    """Return `key_rows`, `rule` and the `violations` count for each `table_name` and key `value`.

    A null or duplicate primary key counts as one violation. An orphaned foreign key counts once per
    referencing row, as does an invalid planet type, which is reported under 'planet_types'.
    """
    invalid_type = F.when(is_invalid_type(F.col("planet_type")), F.col("planet_type"))
    tables = catalog.tables | {
        "planets": catalog.planets.withColumn("invalid_type", invalid_type)
    }
    key_counts = key_usage(
        keys={name: (df, TABLES[name].key) for name, df in tables.items()},
        foreign_keys={
            **{
                fk.parent: (tables[fk.child], fk.column) for fk in FOREIGN_KEYS.values()
            },
            "planet_types": (tables["planets"], "invalid_type"),
        },
    )
    return key_counts.selectExpr(
        "check_name AS table_name",
        "value",
        "key_rows",
        """CASE WHEN key_rows > 0 THEN 'primary_key'
                WHEN check_name = 'planet_types' THEN 'type_label'
                ELSE 'foreign_key' END AS rule""",
        """CASE WHEN key_rows > 1 OR (key_rows = 1 AND value IS NULL) THEN 1
                WHEN key_rows = 0 AND value IS NOT NULL THEN child_rows
                ELSE 0 END AS violations""",
    )


def violations(catalog: Catalog) -> DataFrame:
    """Return the values that violate a primary key, foreign key or planet type constraint."""
    return audit_keys(catalog).where("violations > 0").drop("key_rows")


def _with_generated_columns(table: str, df: DataFrame) -> DataFrame:
    if table == "planets":
        return df.withColumn("visualization_url", visualization_url(F.col("pl_name")))
    return df
