"""Apply column-level updates to stored planets, rejecting those that violate the schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exolake.curation.edits import filter_edits
from exolake.functions.cells import number_value
from exolake.functions.labels import TYPE_LABELS
from exolake.schemas import PLANET_MEASURES, PLANETS
from exolake.sources.tables import read_table
from exolake.storage.scratch import resolve_output_path
from exolake.storage.versions import VersionedFolder
from exolake.warehouse.catalog import read_stored_table

EDITABLE_COLUMNS = ("planet_type", "discovery_year", *PLANET_MEASURES, "esi")


def get_valid_updates(edits: DataFrame) -> DataFrame:
    """Return `pl_name`, `target_column`, `edit_id` and `new_value` for each valid update."""
    return _select_updates(edits).where(_validation_error().isNull())


def refused_updates(edits: DataFrame, planets: DataFrame) -> DataFrame:
    """Return the updates that cannot be applied, each with its rejection `reason`."""
    stored_names = planets.select("pl_name", F.lit(True).alias("is_stored"))
    reason = F.when(F.isnull("is_stored"), "unknown_planet").otherwise(
        _validation_error()
    )
    return (
        _select_updates(edits)
        .distinct()
        .join(stored_names, "pl_name", "left")
        .select(
            "edit_id", "pl_name", "target_column", "new_value", reason.alias("reason")
        )
        .where(F.isnotnull("reason"))
    )


def apply_updates(planets: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the latest valid update per planet and column. A null update clears the value."""

    def build_latest_update_aggs(column: str) -> list[Column]:
        edit_id = F.when(F.col("target_column") == column, F.col("edit_id"))
        return [
            F.max(edit_id).alias(f"_edit_{column}"),
            F.max_by("new_value", edit_id).alias(f"_new_{column}"),
        ]

    def apply_column_update(column: str) -> Column:
        if column not in EDITABLE_COLUMNS:
            return F.col(column)
        new_value = F.col(f"_new_{column}").cast(PLANETS[column].dataType)
        return (
            F.when(F.isnull(f"_edit_{column}"), F.col(column))
            .otherwise(new_value)
            .alias(column)
        )

    latest_updates = updates.groupBy("pl_name").agg(
        *(
            expr
            for column in EDITABLE_COLUMNS
            for expr in build_latest_update_aggs(column)
        )
    )
    return planets.join(latest_updates, "pl_name", "left").select(
        *map(apply_column_update, planets.columns)
    )


def planet_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the logged updates and publish both the planets table and the rejected updates."""
    planets = read_stored_table(spark, data_dir, "planets")
    edits = read_table(spark, data_dir, "catalog_edits")
    written_tables = VersionedFolder(
        spark, resolve_output_path(spark, output_dir)
    ).publish(
        planets=apply_updates(planets, get_valid_updates(edits)),
        refused_updates=refused_updates(edits, planets),
    )
    return written_tables["planets"].select("pl_name", *EDITABLE_COLUMNS)


def planet_update_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report logged updates that cannot be applied to the stored planets, for curators to fix."""
    edits = read_table(spark, data_dir, "catalog_edits")
    return refused_updates(edits, read_stored_table(spark, data_dir, "planets"))


def _select_updates(edits: DataFrame) -> DataFrame:
    return filter_edits(edits, "update").selectExpr(
        "target_key AS pl_name", "target_column", "edit_id", "new_value"
    )


def _validation_error() -> Column:
    column = F.col("target_column")
    value = F.col("new_value")
    is_valid = (
        F.when(value.isNull(), True)
        .when(column == "planet_type", value.isin(*TYPE_LABELS))
        .when(column == "discovery_year", value.rlike(r"\A[0-9]{1,4}\z"))
        .otherwise(F.abs(number_value(value).cast("float")) < float("inf"))
    )
    return F.when(
        column.isin(*EDITABLE_COLUMNS),
        F.when(is_valid, None).otherwise("invalid_value"),
    ).otherwise("unknown_column")
