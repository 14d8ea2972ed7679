"""Impute missing radii, masses and temperatures, and quantify the uncertainty of the estimates."""

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exolake.models.estimator import CONTRIBUTIONS, Estimator, to_parameter_unit
from exolake.models.features import impute_missing, with_features
from exolake.schemas import SIMILARITY_INPUTS
from exolake.storage.scratch import resolve_output_path
from exolake.storage.versions import VersionedFolder
from exolake.warehouse.catalog import read_stored_tables

log = logging.getLogger(__name__)

# A model with fewer residuals falls back to the pooled residuals of all models for its parameter.
_MIN_CALIBRATION_RESIDUALS = 20


def train_estimator(planets: DataFrame, stars: DataFrame) -> Estimator:
    """Train an estimator for radius, mass and temperature on the observed values."""
    features_df = with_features(planets.join(stars, "star_name", "left"))
    return Estimator(features_df, list(SIMILARITY_INPUTS))


def impute_planets(estimator: Estimator) -> DataFrame:
    """Impute each planet's missing radius, mass and temperature, in the `impute_missing` schema."""
    estimates = [F.get(f"fits.{name}.estimates", 0) for name in SIMILARITY_INPUTS]
    return impute_missing(estimator.from_all_folds(), estimates)


def explain_estimates(estimator: Estimator) -> DataFrame:
    """Decompose the log10 of each `impute_planets` estimate into additive feature contributions.

    `baseline` is the log10 of Earth's value. Each `from_` column is the contribution of one feature
    group, including the effect of its missing values.
    """
    contributions = {
        name: F.get("estimates", i) for i, name in enumerate(CONTRIBUTIONS)
    }
    feature_groups = ("size", "orbit", "star", "method", "facility", "year")
    return (
        estimator.by_parameter(estimator.explained())
        .where(F.isnull("observed"))
        .select(
            "pl_name",
            "parameter",
            to_parameter_unit(sum(contributions.values())).alias("estimate"),
            F.log10("earth_value").alias("baseline"),
            *(contributions[name].alias(f"from_{name}") for name in feature_groups),
        )
    )


def predict_out_of_fold(estimator: Estimator) -> DataFrame:
    """Return every observed value with its out-of-fold prediction."""
    predicted = to_parameter_unit(F.col("log_estimate")).alias("predicted")
    return (
        estimator.by_parameter(estimator.from_other_folds())
        .where(F.isnotnull("observed"))
        .select("pl_name", "parameter", "fold", "observed", predicted, "method_id")
    )


def error_report(predictions: DataFrame) -> DataFrame:
    """Compute the log10 RMSE of the model and of a mean baseline, per parameter and method.

    The mean is computed from the other folds, so it is held out like the model's predictions.
    """
    labeled_df = predictions.withColumn("truth", F.log10("observed"))
    parameter_window = Window.partitionBy("parameter")
    out_of_fold_total = F.sum("total").over(parameter_window) - F.col("total")
    out_of_fold_count = F.sum("count").over(parameter_window) - F.col("count")
    # One row per parameter and fold.
    means_df = (
        labeled_df.groupBy("parameter", "fold")
        .agg(F.sum("truth").alias("total"), F.count("*").alias("count"))
        .select(
            "parameter",
            "fold",
            F.try_divide(out_of_fold_total, out_of_fold_count).alias("mean"),
        )
    )
    log_predictions = {"model_error": F.log10("predicted"), "mean_error": F.col("mean")}
    return (
        labeled_df.join(F.broadcast(means_df), ["parameter", "fold"])
        .groupBy("parameter", "method_id")
        .agg(
            F.count("*").alias("planets"),
            *(
                F.sqrt(F.avg((x - F.col("truth")) ** 2)).alias(name)
                for name, x in log_predictions.items()
            ),
        )
    )


def estimate_intervals(estimator: Estimator, coverage: float = 0.9) -> DataFrame:
    """Return out-of-fold estimates with prediction intervals at the given `coverage`.

    Intervals are calibrated on held-out residuals of the same kind of model in the other folds.
    An estimate based on few inputs therefore gets a wide interval, and a planet's own fold leaks
    into neither its estimate nor its bounds. If the other folds have no observations of the
    parameter, the interval spans every value that the warehouse can store.
    """
    log_estimate = F.col("log_estimate")
    residuals_df = (
        estimator.by_parameter(estimator.without_two_folds())
        .where(F.isnotnull("label"))
        .withColumnRenamed("fold", "own_fold")
        .select("*", F.posexplode("estimates").alias("fold", "unseen"))
        .where(F.col("fold") != F.col("own_fold"))
        .withColumn("error", F.col("label") - F.col("unseen"))
    )
    # One row per parameter and fold. The interval pooled over all models is stored as model -1.
    margins_df = (
        residuals_df.withColumn("model", F.explode(F.array("model", F.lit(-1))))
        .groupBy("parameter", "fold", "model")
        .agg(
            F.count("*").alias("errors"),
            _shortest_interval("error", coverage).alias("band"),
        )
        .where((F.col("errors") >= _MIN_CALIBRATION_RESIDUALS) | (F.col("model") == -1))
        .groupBy("parameter", "fold")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("model", "band"))).alias("bands")
        )
    )
    interval = F.expr(
        "coalesce(try_element_at(bands, model), try_element_at(bands, -1L))"
    )
    lower_margin = F.least(F.coalesce(interval["low"], F.lit(-math.inf)), F.lit(0.0))
    upper_margin = F.greatest(F.coalesce(interval["high"], F.lit(math.inf)), F.lit(0.0))
    return (
        estimator.by_parameter(estimator.from_other_folds())
        .join(F.broadcast(margins_df), ["parameter", "fold"], "left")
        .select(
            "pl_name",
            "parameter",
            "fold",
            "observed",
            to_parameter_unit(log_estimate).alias("estimate"),
            to_parameter_unit(log_estimate + lower_margin).alias("lower_bound"),
            to_parameter_unit(log_estimate + upper_margin).alias("upper_bound"),
        )
    )


def impute_parameters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing radius, mass and temperature for all stored planets and publish the table."""
    imputed_df = impute_planets(_train_from_stored_tables(spark, data_dir))
    folder = VersionedFolder(spark, resolve_output_path(spark, output_dir))
    return folder.publish(completed_planets=imputed_df)["completed_planets"]


def imputation_cross_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return out-of-fold predictions of all observed values and write them with an error report."""
    version = VersionedFolder(spark, resolve_output_path(spark, output_dir)).draft()
    predictions = predict_out_of_fold(_train_from_stored_tables(spark, data_dir))
    written_df = version.write({"predictions": predictions})["predictions"]
    version.write({"error_report": error_report(written_df)})
    version.publish()
    log.info(
        "The errors by parameter and method are in %s", version.path("error_report")
    )
    return written_df.drop("method_id")


def imputation_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature contributions to each imputed value of the stored planets."""
    return explain_estimates(_train_from_stored_tables(spark, data_dir))


def imputation_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's error with a mean baseline, per parameter and detection method."""
    return error_report(predict_out_of_fold(_train_from_stored_tables(spark, data_dir)))


def imputation_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stored planet's radius, mass and temperature with 90% prediction intervals."""
    return estimate_intervals(_train_from_stored_tables(spark, data_dir))


def _shortest_interval(column: str, coverage: float) -> Column:
    """Aggregate to the approximately shortest `low`-`high` range holding `coverage` of the values.

    Planets cluster into distinct populations, so residuals are skewed and an equal-tailed interval
    would be wider than necessary.
    """
    lower_probs = [(1 - coverage) * step / 10 for step in range(1, 10)]
    quantiles = F.percentile_approx(
        column, [*lower_probs, *(p + coverage for p in lower_probs)], 1000
    )
    lows = F.slice(quantiles, 1, len(lower_probs))
    highs = F.slice(quantiles, len(lower_probs) + 1, len(lower_probs))

    def build_interval(low: Column, high: Column) -> Column:
        return F.struct(
            (high - low).alias("width"), low.alias("low"), high.alias("high")
        )

    return F.array_min(F.zip_with(lows, highs, build_interval))


def _train_from_stored_tables(spark: SparkSession, data_dir: str) -> Estimator:
    return train_estimator(*read_stored_tables(spark, data_dir, "planets", "stars"))
