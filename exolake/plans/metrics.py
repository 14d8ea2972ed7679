"""Row count metrics for each stage of a refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exolake.enrichment.planet_types import with_cached_types
from exolake.functions.labels import UNKNOWN
from exolake.linking.merge import count_merge_rows
from exolake.operators.columns import union_all
from exolake.plans.refresh import RefreshSources, RefreshStages, prepare_refresh
from exolake.storage.scratch import resolve_output_path


def count_stage_rows(stages: RefreshStages) -> DataFrame:
    """Return a `row_count` per `metric` for rows read, merged, enriched, prepared and dropped."""
    one = F.lit(1)
    is_known = F.col("planet_type") != UNKNOWN
    merge_counts = count_merge_rows(stages.planets, stages.supplement)
    tables_to_count = {
        "supplement_lines": stages.supplement,
        "averaged_stars": stages.averaged_stars,
        **stages.catalog.tables,
    }
    # Union the per-row increments so that a single aggregation computes all metrics.
    increments = union_all(
        [
            with_cached_types(merge_counts, stages.types.entries).select(
                F.col("planet_rows").alias("extracted_planets"),
                "merged_rows",
                F.when(is_known, F.col("merged_rows")).alias("rows_with_known_type"),
            ),
            stages.types.entries.where("is_new").select(
                one.alias("cache_misses"),
                F.when(is_known, one).alias("new_types_found"),
            ),
            *(df.select(one.alias(name)) for name, df in tables_to_count.items()),
        ]
    )
    totals = increments.agg(
        *(F.sum(name).alias(name) for name in increments.columns)
    ).fillna(0)
    dropped_counts = {
        "dropped_star_rows": F.col("averaged_stars") - F.col("stars"),
        "dropped_planet_rows": F.col("extracted_planets") - F.col("planets"),
    }
    return totals.withColumns(dropped_counts).unpivot([], None, "metric", "row_count")


def run_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a refresh from a data directory without publishing, and return row counts per stage."""
    sources = RefreshSources.from_folder(spark, data_dir)
    return count_stage_rows(
        prepare_refresh(sources, resolve_output_path(spark, output_dir))
    )
