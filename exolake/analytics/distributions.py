"""Estimate the distribution of planet measurements by detection method to show selection bias."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exolake.schemas import AXIS, MASS, RADIUS, TEMPERATURE
from exolake.warehouse.catalog import read_stored_tables

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
_MEASURES = (RADIUS, MASS, TEMPERATURE, AXIS)


def quantiles_by_method(
    planets: DataFrame, methods: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Compute approximate p10, p50 and p90 for each detection method and measure.

    The relative rank error is at most 1 / `accuracy`. Each task aggregates its rows into small
    quantile sketches, which avoids a full sort of the dominant method's rows.
    """
    summaries = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("value_count"),
            F.percentile_approx(measure, list(QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
        for measure in _MEASURES
    ]
    quantiles = [
        F.get("quantiles", i).cast("double").alias(q) for i, q in enumerate(QUANTILES)
    ]
    return (
        planets.join(methods, "method_id", "left")
        .groupBy("method_name")
        .agg(F.array(*summaries).alias("summaries"))
        .select("method_name", F.inline("summaries"))
        .where(F.col("value_count") > 0)
        .select("method_name", "measure", "value_count", *quantiles)
    )


def approx_planet_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored planets' radius, mass, temperature and semi-major axis quantiles by method."""
    return quantiles_by_method(
        *read_stored_tables(spark, data_dir, "planets", "methods")
    )
