"""Compare a new extract with the stored planets before a refresh replaces them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exolake.extract.planets import planet_extract
from exolake.schemas import PLANET_MEASURES
from exolake.warehouse.catalog import conform_table, read_stored_table
from exolake.warehouse.load import deduplicate_planets

COMPARED_COLUMNS = ("star_name", "discovery_year", *PLANET_MEASURES)


def compare_planets(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each planet as 'added', 'removed', 'same' or 'changed', listing changed columns."""
    values = F.struct(*COMPARED_COLUMNS)
    joined = old.select("pl_name", values.alias("old")).join(
        new.select("pl_name", values.alias("new")), "pl_name", "full"
    )
    changed_columns = [
        F.when(~F.equal_null(f"old.{column}", f"new.{column}"), column)
        for column in COMPARED_COLUMNS
    ]
    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(F.col("differing") == "", "same")
        .otherwise("changed")
    )
    return joined.withColumn("differing", F.concat_ws(",", *changed_columns)).select(
        "pl_name",
        change_kind.alias("change_kind"),
        F.when(change_kind == "changed", F.col("differing")).alias("changed_columns"),
    )


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the saved extract against the stored planets."""
    new = conform_table(
        "planets", deduplicate_planets(planet_extract(spark, data_dir), ["row_no"])
    )
    return compare_planets(read_stored_table(spark, data_dir, "planets"), new)
