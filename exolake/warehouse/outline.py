"""Combine the row keys and foreign keys of several warehouse tables into a single DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exolake.operators.columns import conform_to_schema, union_all
from exolake.schemas import LONG, TEXT, build_schema
from exolake.warehouse.catalog import TABLES, Catalog

OUTLINE_SCHEMA = build_schema(
    table_name=TEXT, row_key=TEXT, parent_key=TEXT, method_id=LONG, facility_id=LONG
)

_OUTLINE_RENAMES = {
    "methods": {"method_name": "row_key"},
    "facilities": {"facility_name": "row_key"},
    "systems": {"system_key": "row_key"},
    "stars": {"star_name": "row_key", "system_key": "parent_key"},
    "planets": {"pl_name": "row_key", "star_name": "parent_key"},
}


def outline(catalog: Catalog, table_names: Sequence[str] = tuple(TABLES)) -> DataFrame:
    """Union the row keys, parent keys and IDs of the given tables, tagged with `table_name`."""

    def build_table_outline(table_name: str) -> DataFrame:
        renamed_df = catalog.tables[table_name].withColumnsRenamed(
            _OUTLINE_RENAMES[table_name]
        )
        return conform_to_schema(
            renamed_df.withColumn("table_name", F.lit(table_name)), OUTLINE_SCHEMA
        )

    return union_all(map(build_table_outline, table_names))
