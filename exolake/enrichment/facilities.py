"""Enrich discovery facilities with attributes parsed from their names and discovery statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exolake.warehouse.catalog import read_stored_table, read_stored_tables

# Keyword regex for each facility kind. Order matters: the first match is used.
FACILITY_KIND_PATTERNS = {
    "space telescope": r"(?:orbital|space) (?:telescope|observatory)|satellite",
    "airborne platform": r"balloon|airborne",
    "radio station": r"radio",
    "telescope array": r"(?:deep )?array|interferometer",
    "sky survey": r"survey",
    "collaboration": r"joint|consortium|collaboration|multiple",
    "observatory": r"observatory|telescope|dome",
}
_BASE_BY_KIND = {
    "space telescope": "space",
    "airborne platform": "air",
    "collaboration": "mixed",
}


def classify_facilities(facilities: DataFrame) -> DataFrame:
    """Derive `facility_kind`, `based` and `site` (the name's prefix) from the facility name."""
    name = F.col("facility_name")
    kind = F.col("facility_kind")
    kind_cases = [
        F.when(name.rlike(_whole_word_pattern(pattern)), label)
        for label, pattern in FACILITY_KIND_PATTERNS.items()
    ]
    base_cases = [F.when(kind == label, base) for label, base in _BASE_BY_KIND.items()]
    site_pattern = rf'(?s)\A(.*?)(?:"|{_whole_word_pattern("|".join(FACILITY_KIND_PATTERNS.values()))})'
    return (
        facilities.withColumn("facility_kind", F.coalesce(*kind_cases))
        .withColumn(
            "based", F.coalesce(*base_cases, F.when(kind.isNotNull(), "ground"))
        )
        .withColumn(
            "site", F.nullif(F.trim(F.regexp_extract(name, site_pattern, 1)), F.lit(""))
        )
    )


def summarize_discoveries(planets: DataFrame, methods: DataFrame) -> DataFrame:
    """Aggregate planet and method counts, year range and most used method by `facility_id`."""
    planets_with_method = planets.join(methods, "method_id", "left")
    method_stats = planets_with_method.groupBy("facility_id", "method_name").agg(
        F.count("*").alias("planets"),
        F.min("discovery_year").alias("first_year"),
        F.max("discovery_year").alias("last_year"),
    )
    method_sort_key = F.when(
        F.isnotnull("method_name"), F.struct(-F.col("planets"), "method_name")
    )
    return method_stats.groupBy("facility_id").agg(
        F.sum("planets").alias("planet_count"),
        F.min("first_year").alias("first_discovery_year"),
        F.max("last_year").alias("last_discovery_year"),
        F.count("method_name").alias("methods_used"),
        F.min(method_sort_key)["method_name"].alias("main_method"),
    )


def facility_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored facility with its kind, base, site and discovery statistics."""
    discovery_stats = summarize_discoveries(
        *read_stored_tables(spark, data_dir, "planets", "methods")
    )
    return (
        classify_facilities(read_stored_table(spark, data_dir, "facilities"))
        .join(discovery_stats, "facility_id", "left")
        .fillna(0, ["planet_count", "methods_used"])
    )


def _whole_word_pattern(alternatives: str) -> str:
    return rf"(?iU)\b(?:{alternatives})\b"
