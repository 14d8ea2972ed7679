"""Look up, rank and count planets, and derive their physical properties."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exolake.functions import physics
from exolake.operators.ranking import with_position
from exolake.schemas import AXIS, MASS, RADIUS, TEMPERATURE
from exolake.warehouse.catalog import read_stored_table, read_stored_tables

ORBIT_RANK = "planet_order_in_system"


def with_orbit_rank(planets: DataFrame) -> DataFrame:
    """Rank each star's planets by ascending semi-major axis, nulls last, breaking ties by name.

    The rank is null for planets without a host star.
    """
    ranked = with_position(
        planets, ORBIT_RANK, [F.isnull(AXIS), AXIS, "pl_name"], ["star_name"]
    )
    rank = F.when(F.isnotnull("star_name"), F.col(ORBIT_RANK)).cast("int")
    return ranked.withColumn(ORBIT_RANK, rank)


def with_planet_count(
    lookup: DataFrame, planets: DataFrame, id_column: str
) -> DataFrame:
    """Add `planet_count` to a lookup table, using 0 for rows that no planet references."""
    counts = planets.groupBy(id_column).agg(F.count("*").alias("planet_count"))
    return lookup.join(counts, id_column, "left").fillna(0, ["planet_count"])


def planet_lookup(
    spark: SparkSession, data_dir: str, star_name: str | None = "Veldra-1"
) -> DataFrame:
    """Return stored planets by exact `star_name`. The filter is pushed down to the file scan."""
    planets = read_stored_table(spark, data_dir, "planets")
    return planets.where(F.col("star_name") == F.lit(star_name)).select(
        "pl_name",
        "planet_type",
        "method_id",
        "facility_id",
        "discovery_year",
        "visualization_url",
    )


def planet_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored planet's orbit rank within its system."""
    planets = read_stored_table(spark, data_dir, "planets")
    return with_orbit_rank(planets).select("pl_name", "star_name", ORBIT_RANK)


def facility_planet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored planets by discovery facility."""
    return with_planet_count(
        *read_stored_tables(spark, data_dir, "facilities", "planets"), "facility_id"
    )


def method_planet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored planets by detection method."""
    return with_planet_count(
        *read_stored_tables(spark, data_dir, "methods", "planets"), "method_id"
    )


def planet_physics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored planet's density and escape velocity."""
    radius_and_mass = F.col(RADIUS), F.col(MASS)
    return read_stored_table(spark, data_dir, "planets").select(
        "pl_name",
        physics.density_kgm3(*radius_and_mass).alias("density_kgm3"),
        physics.relative_density(*radius_and_mass).alias("density_earth"),
        physics.relative_escape_velocity(*radius_and_mass).alias(
            "escape_velocity_earth"
        ),
    )


def earth_similarity(
    spark: SparkSession,
    data_dir: str,
    earth_temperature: float = physics.EARTH_EQUILIBRIUM_K,
) -> DataFrame:
    """Compute each stored planet's Earth similarity index and its four component terms."""
    terms = physics.similarity_terms(
        F.col(RADIUS), F.col(MASS), F.col(TEMPERATURE), earth_temperature
    )
    return read_stored_table(spark, data_dir, "planets").select(
        "pl_name",
        *(term.alias(f"{name}_term") for name, term in terms.items()),
        physics.similarity_index(terms).alias("esi_computed"),
    )
