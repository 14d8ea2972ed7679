"""Detect observed values inconsistent with the rest of a planet's record and propose corrections.

Unit errors are the typical cause. The result is a report for curators; no data is modified.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exolake.analytics.hosts import with_hosts
from exolake.functions.zones import calculated_zone_status, catalog_zone_status
from exolake.models.estimator import Estimator, to_parameter_unit
from exolake.models.features import (
    ORBIT_POWER_LAWS,
    PARAMETERS,
    baseline_estimates,
    with_features,
)
from exolake.schemas import ZONE_BOUNDS
from exolake.storage.scratch import materialize
from exolake.warehouse.catalog import read_stored_tables

# Converts a median absolute error to a standard deviation, assuming normally distributed errors.
_MAD_TO_STDDEV = 1.4826
_MIN_STDDEV = 0.005
_MIN_OUTLIER_FACTOR = 2


def propose_corrections(
    hosted_planets: DataFrame, z_threshold: float = 6, zone_z_threshold: float = 3
) -> DataFrame:
    """Flag and propose corrections for suspect values of planets joined to their star and system.

    Every observed value is compared with its estimate from the planet's other measures, giving a
    robust z-score. The `evidence` column holds the reason a value was flagged:

    * 'measures': its z-score exceeds `z_threshold`, it is off by more than a factor of two, and no
      physical relation supports it.
    * 'zone_verdicts': it is an axis whose z-score exceeds `zone_z_threshold`, and the published and
      calculated zone statuses disagree for the observed value but agree for the estimate.

    One wrong value makes related values look wrong too, so a planet's suspect size measures and its
    suspect orbit measures are ranked separately: `rank` 1 is the value contradicted by the most
    `relations`. With a single relation, the other value in it may be the wrong one instead.
    """
    outliers = materialize(
        _find_outliers(hosted_planets, min(z_threshold, zone_z_threshold)), "outliers"
    )
    label = F.col("label")
    estimate = F.col("log_estimate")
    z_score = F.col("deviations")
    baseline_cases = [
        F.when(F.col("parameter") == name, F.array(*baseline_estimates(name)))
        for name in PARAMETERS
    ]
    baselines = F.array_compact(F.coalesce(*baseline_cases))
    is_supported = F.exists(
        baselines, lambda baseline: F.abs(baseline - label) < F.abs(baseline - estimate)
    )
    is_outlier = (z_score > z_threshold) & (
        F.pow(10.0, F.abs(label - estimate)) > _MIN_OUTLIER_FACTOR
    )
    is_axis_outlier = (F.col("parameter") == "axis") & (z_score > zone_z_threshold)
    resolves_zone_conflict = ~_verdicts_agree(F.col("observed")) & _verdicts_agree(
        F.col("proposed")
    )
    evidence = F.when(is_outlier & ~is_supported, "measures").when(
        is_axis_outlier & resolves_zone_conflict, "zone_verdicts"
    )
    flagged = outliers.select(
        "pl_name",
        "parameter",
        "observed",
        "proposed",
        "deviations",
        F.size(baselines).alias("relations"),
        evidence.alias("evidence"),
        F.col("parameter").isin(*ORBIT_POWER_LAWS).alias("concerns_orbit"),
    ).where(F.isnotnull("evidence") & (F.col("relations") > 0))
    window = Window.partitionBy("pl_name", "concerns_orbit")
    rank = F.row_number().over(
        window.orderBy(F.desc("relations"), F.desc("deviations"), "parameter")
    )
    return flagged.withColumn("rank", rank).drop("concerns_orbit")


def inconsistent_value_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose corrections for implausible values in the stored planets."""
    tables = read_stored_tables(spark, data_dir, "planets", "stars", "systems")
    return propose_corrections(with_hosts(*tables))


def _find_outliers(hosted_planets: DataFrame, z_threshold: float) -> DataFrame:
    """Return observed values whose out-of-fold error has a robust z-score above `z_threshold`."""
    estimator = Estimator(
        with_features(hosted_planets), list(PARAMETERS), [*ZONE_BOUNDS, "st_lum"]
    )
    observed = estimator.by_parameter(estimator.from_other_folds()).where(
        F.isnotnull("label")
    )
    abs_error = F.abs(F.col("label") - F.col("log_estimate"))
    robust_stddev = F.greatest(
        F.percentile_approx(abs_error, 0.5, 1000) * _MAD_TO_STDDEV, F.lit(_MIN_STDDEV)
    )
    # Small enough to broadcast: one row per model.
    stddev_by_model = observed.groupBy("model").agg(robust_stddev.alias("usual_error"))
    return (
        observed.join(F.broadcast(stddev_by_model), "model")
        .withColumn("deviations", abs_error / F.col("usual_error"))
        .where(F.col("deviations") > z_threshold)
        .withColumn("proposed", to_parameter_unit(F.col("log_estimate")))
    )


def _verdicts_agree(axis: Column) -> Column:
    """Check if the published and calculated zone statuses match. Unknown statuses never match."""
    float_axis = axis.cast("float")
    published_status = catalog_zone_status(
        float_axis, [F.col(bound) for bound in ZONE_BOUNDS]
    )
    return published_status == calculated_zone_status(float_axis, F.col("st_lum"))
