"""Aggregate tables for the habitability, completeness and detection bias dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exolake.analytics.hosts import ZONE_STATUSES, stored_hosted_planets
from exolake.analytics.views import with_discovery_names
from exolake.functions.labels import UNKNOWN
from exolake.functions.physics import similarity_index, similarity_terms
from exolake.schemas import SIMILARITY_INPUTS
from exolake.warehouse.catalog import read_stored_table, read_stored_tables

_DRILLDOWN_COLUMNS = {
    "method": "method_name",
    "facility": "facility_name",
    "year": "discovery_year",
}


def count_by_zone_agreement(hosted_planets: DataFrame) -> DataFrame:
    """Count planets by published and calculated habitable zone status."""
    published, calculated = map(F.col, ZONE_STATUSES)
    agreement = (
        F.when(
            published.startswith(UNKNOWN) | calculated.startswith(UNKNOWN), "unknown"
        )
        .when(published == calculated, "agree")
        .otherwise("disagree")
    )
    counts = hosted_planets.groupBy(*ZONE_STATUSES).agg(F.count("*").alias("planets"))
    return _with_share(
        counts.select(*ZONE_STATUSES, agreement.alias("verdict"), "planets")
    )


def count_missing_inputs(planets: DataFrame) -> DataFrame:
    """Count planets by which of radius, mass and temperature are null."""
    null_flags = [
        F.isnull(column).alias(f"{name}_missing")
        for name, column in SIMILARITY_INPUTS.items()
    ]
    counts = planets.groupBy(*null_flags).agg(
        F.count("*").alias("planets"), F.count("esi").alias("with_catalog_esi")
    )
    return _with_share(counts).select(*counts.columns[:-1], "share", "with_catalog_esi")


def missing_rates_by_method(planets: DataFrame, methods: DataFrame) -> DataFrame:
    """Compute the null rates of radius, mass and temperature for each detection method."""
    null_flags = {
        name: F.isnull(column).cast("int") for name, column in SIMILARITY_INPUTS.items()
    }
    null_flags["any"] = F.greatest(*null_flags.values())
    return (
        planets.join(methods, "method_id", "left")
        .groupBy("method_name")
        .agg(
            F.count("*").alias("planets"),
            *(
                F.avg(flag).alias(f"{name}_missing_rate")
                for name, flag in null_flags.items()
            ),
        )
    )


def build_completeness_cube(
    planets: DataFrame, methods: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Count planets and missing values by method, facility and year, with all subtotals."""
    # The cube expands each input row into eight, so pre-aggregate to the finest grain first.
    count_exprs = {
        "planets": F.count("*"),
        **{
            f"missing_{name}": F.count_if(F.isnull(c))
            for name, c in SIMILARITY_INPUTS.items()
        },
    }
    pre_aggregated = planets.groupBy("method_id", "facility_id", "discovery_year").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    levels = [
        F.when(F.grouping(column) == 0, level)
        for level, column in _DRILLDOWN_COLUMNS.items()
    ]
    grouped_by = F.coalesce(
        F.nullif(F.concat_ws(",", *levels), F.lit("")), F.lit("total")
    )
    return (
        with_discovery_names(pre_aggregated, methods, facilities)
        .cube(*_DRILLDOWN_COLUMNS.values())
        .agg(
            grouped_by.alias("grouped_by"),
            *(F.sum(name).alias(name) for name in count_exprs),
        )
        .select("grouped_by", *_DRILLDOWN_COLUMNS.values(), *count_exprs)
    )


def summarize_esi_differences(planets: DataFrame) -> DataFrame:
    """Compare the computed and published Earth similarity index (ESI) by planet type."""
    computed_esi = similarity_index(
        similarity_terms(*map(F.col, SIMILARITY_INPUTS.values()))
    )
    has_published = F.isnotnull("esi")
    has_computed = F.isnotnull("computed")
    difference = F.col("computed") - F.col("esi")
    return (
        planets.withColumn("computed", computed_esi)
        .groupBy("planet_type")
        .agg(
            F.count_if(has_published & has_computed).alias("compared"),
            F.count_if(has_published & ~has_computed).alias("catalog_only"),
            F.count_if(~has_published & has_computed).alias("computed_only"),
            F.count_if(~has_published & ~has_computed).alias("neither"),
            F.avg(difference).alias("mean_difference"),
            F.avg(F.abs(difference)).alias("mean_abs_difference"),
            F.max(F.abs(difference)).alias("max_abs_difference"),
        )
    )


def hz_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often stored planets' published and calculated habitable zone statuses agree."""
    return count_by_zone_agreement(stored_hosted_planets(spark, data_dir))


def esi_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which Earth similarity index inputs are missing for the stored planets."""
    return count_missing_inputs(read_stored_table(spark, data_dir, "planets"))


def method_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored planets' missing measurement rates by detection method."""
    return missing_rates_by_method(
        *read_stored_tables(spark, data_dir, "planets", "methods")
    )


def discovery_gap_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the drill-down table of discoveries and missing values from the stored tables."""
    return build_completeness_cube(
        *read_stored_tables(spark, data_dir, "planets", "methods", "facilities")
    )


def esi_discrepancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the differences between stored and computed Earth similarity indices."""
    return summarize_esi_differences(read_stored_table(spark, data_dir, "planets"))


def _with_share(counts: DataFrame) -> DataFrame:
    """Add each group's `share` of all planets. Callers pass at most 16 groups to collect."""
    rows = F.collect_list(F.struct("*")).alias("rows")
    with_total = counts.agg(F.sum("planets").alias("total"), rows).select(
        "total", F.inline("rows")
    )
    return with_total.select(
        *counts.columns, (F.col("planets") / F.col("total")).alias("share")
    )
