"""Rename stored planets and resolve former names to current ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exolake.curation.edits import filter_edits
from exolake.functions.names import visualization_url
from exolake.operators.constraints import key_problems
from exolake.operators.graphs import resolve_chains
from exolake.operators.keys import keep_last
from exolake.sources.tables import read_table
from exolake.storage.scratch import materialize, resolve_output_path
from exolake.storage.versions import VersionedFolder
from exolake.warehouse.catalog import conform_table, read_stored_table
from exolake.warehouse.publishing import RejectedLoadError


def apply_renames(planets: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply each planet's latest rename request and add `old_name` and `outcome` columns.

    All requests are applied simultaneously. A request is rejected if the new name is null or
    empty, already exists, or is also requested for another planet.
    """
    existing_names = planets.select("pl_name")
    requests = (
        _get_latest_renames(edits)
        .toDF("pl_name", "wanted")
        .join(existing_names, "pl_name", "left_semi")
    )
    valid_renames = (
        requests.where(F.col("wanted") != "")
        .groupBy(F.col("wanted").alias("new_name"))
        .agg(F.count("*").alias("claims"), F.min("pl_name").alias("pl_name"))
        .where(F.col("claims") == 1)
        .join(existing_names.toDF("new_name"), "new_name", "left_anti")
    )
    outcomes = requests.join(valid_renames, "pl_name", "left").select(
        "pl_name",
        "new_name",
        F.when(F.isnull("new_name"), "refused").otherwise("renamed").alias("outcome"),
    )
    return (
        planets.join(outcomes, "pl_name", "left")
        .withColumn("old_name", F.col("pl_name"))
        .withColumn("pl_name", F.coalesce("new_name", "old_name"))
        .withColumn("visualization_url", visualization_url(F.col("pl_name")))
        .fillna({"outcome": "untouched"})
        .drop("new_name")
    )


def resolve_rename_chains(edits: DataFrame) -> DataFrame:
    """Resolve each former name to its final name and hop count, flagging cycles as `endless`."""
    edges = _get_latest_renames(edits.dropna(subset=["target_key", "new_value"]))
    return resolve_chains(edges.toDF("source", "target")).selectExpr(
        "source AS old_name",
        "target AS final_name",
        "CAST(hops AS INT) AS hops",
        "endless",
    )


def planet_rename(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the logged renames, publish the planets table and return each planet's outcome."""
    edits = read_table(spark, data_dir, "catalog_edits")
    renamed = materialize(
        apply_renames(read_stored_table(spark, data_dir, "planets"), edits), "renamed"
    )
    version = VersionedFolder(spark, resolve_output_path(spark, output_dir)).draft()
    written_tables = version.write({"planets": conform_table("planets", renamed)})
    if not key_problems({"planets": (written_tables["planets"], "pl_name")}).isEmpty():
        raise RejectedLoadError("Planet names are not unique after the renames")
    version.publish()
    return renamed.select("old_name", "pl_name", "outcome", "visualization_url")


def rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final name for every former planet name in the edit log."""
    return resolve_rename_chains(read_table(spark, data_dir, "catalog_edits"))


def _get_latest_renames(edits: DataFrame) -> DataFrame:
    renames = filter_edits(edits, "rename").select("target_key", "new_value", "edit_id")
    return keep_last(renames, ["target_key"], ["edit_id"]).drop("edit_id")
