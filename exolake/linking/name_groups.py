"""Group star and system names into connected components linked by aliases and shared members.

The load joins on exact names, so it drops stars that are listed under an alias of their system.
These groups show which names a curator could unify and how many planets would be affected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exolake.operators.columns import union_all
from exolake.operators.graphs import connected_components
from exolake.operators.joins import skew_join
from exolake.operators.keys import distinct_keys
from exolake.sources.tables import read_table
from exolake.storage.scratch import materialize


def group_names(measurements: DataFrame, archive_rows: DataFrame) -> DataFrame:
    """Return each name with its group's minimum name, size and distinct planet count."""
    edges = materialize(
        measurements.selectExpr("hostname a", "sy_name b").distinct(), "name-pairs"
    )
    nodes = distinct_keys(
        edges.select(F.explode(F.array("a", "b")).alias("node")), "node"
    )
    components = connected_components(edges.where(F.col("a") != F.col("b")))
    members = materialize(
        nodes.join(components, "node", "left").select(
            F.col("node").alias("member_name"),
            F.coalesce("component", "node").alias("component"),
        ),
        "group-members",
    )
    host_planets = archive_rows.selectExpr("hostname AS member_name", "pl_name")
    component_planets = (
        host_planets.join(members, "member_name")
        .select("component", "pl_name")
        .distinct()
    )
    group_stats = (
        union_all([members, component_planets])
        .groupBy("component")
        .agg(
            F.min("member_name").alias("group_name"),
            F.count("member_name").alias("group_size"),
            F.count("pl_name").alias("group_planets"),
        )
    )
    return skew_join(members, group_stats, "component").drop("component")


def system_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups of connected star and system names in the saved measurements."""
    return group_names(
        read_table(spark, data_dir, "host_measurements"),
        read_table(spark, data_dir, "archive_planets"),
    )
