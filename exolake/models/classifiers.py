"""Predict planet types and habitable zone status with decision trees.

Predictions are out-of-fold: each planet is classified by a tree trained without its fold. Accuracy
on labelled planets is therefore a leakage-free estimate of accuracy on the unlabelled ones.
"""

from collections import Counter
from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exolake.analytics.hosts import stored_hosted_planets
from exolake.functions.labels import KNOWN_TYPES
from exolake.functions.zones import CONSERVATIVE, OPTIMISTIC, OUTSIDE
from exolake.models import features
from exolake.operators.columns import union_all
from exolake.session import run_concurrently
from exolake.storage.scratch import materialize
from exolake.warehouse.catalog import read_stored_table

# Lower than any real feature value, so that a single split isolates the missing values.
_MISSING_SENTINEL = -1e300


def classify_out_of_fold(
    df: DataFrame,
    feature_cols: Sequence[Column | str],
    label_col: str,
    classes: Sequence[str],
    classifier: DecisionTreeClassifier,
    balanced: bool = False,
) -> DataFrame:
    """Return `pl_name`, `fold`, the label and the out-of-fold `predicted` class for every row.

    Rows whose label is not in `classes` are excluded from training. With `balanced`, classes are
    weighted by inverse frequency. A fold with no training data is assigned the first class.
    """
    index_cases = [
        F.when(F.col(label_col) == name, index) for index, name in enumerate(classes)
    ]
    label_index = F.coalesce(*index_cases)
    feature_array = F.array(
        *(F.coalesce(column, F.lit(_MISSING_SENTINEL)) for column in feature_cols)
    )
    dataset = materialize(
        df.select(
            "pl_name",
            "fold",
            label_col,
            label_index.alias("label"),
            feature_array.alias("inputs"),
        ),
        "classifier-inputs",
    ).withColumn("features", array_to_vector(F.col("inputs")))
    labelled = dataset.where(F.isnotnull("label"))
    # Small enough to collect: one row per fold and class.
    fold_class_counts = labelled.groupBy("fold", "label").count().collect()

    def classify_fold(fold: int) -> DataFrame:
        held_out = dataset.where(F.col("fold") == fold)
        class_counts = Counter()
        for other_fold, index, count in fold_class_counts:
            class_counts[index] += count if other_fold != fold else 0
        if not class_counts.total():
            return held_out.withColumn("prediction", F.lit(0.0))
        class_weights = F.lit(
            [
                class_counts.total() / max(class_counts[index], 1)
                for index in range(len(classes))
            ]
        )
        training = labelled.where(F.col("fold") != fold).select(
            "features",
            F.col("label").alias("label", metadata=_nominal_metadata(len(classes))),
            (F.get(class_weights, "label") if balanced else F.lit(1.0)).alias("weight"),
        )
        return classifier.fit(training, {classifier.weightCol: "weight"}).transform(
            held_out
        )

    fold_jobs = [partial(classify_fold, fold) for fold in range(features.NUM_FOLDS)]
    predicted = F.get(F.lit(list(classes)), F.col("prediction").cast("int")).alias(
        "predicted"
    )
    return union_all(
        predictions.select("pl_name", "fold", label_col, predicted)
        for predictions in run_concurrently(df.sparkSession, *fold_jobs)
    )


def predict_types(planets: DataFrame) -> DataFrame:
    """Predict each planet's type. `final_type` is the known type if any, else the prediction."""
    known_type = F.when(F.col("planet_type").isin(*KNOWN_TYPES), F.col("planet_type"))
    feature_cols = [
        F.coalesce("log_radius", features.radius_from_mass()),
        *features.PLANET_FEATURES,
        *features.CATEGORY_FEATURES,
    ]
    features_df = features.with_category_features(
        features.with_planet_features(planets)
    )
    predictions = classify_out_of_fold(
        features_df.withColumn("known_type", known_type),
        feature_cols,
        "known_type",
        KNOWN_TYPES,
        DecisionTreeClassifier(maxDepth=6, maxBins=128, minInstancesPerNode=8, seed=0),
    )
    type_predictions = predictions.withColumnRenamed("predicted", "predicted_type")
    return type_predictions.withColumn(
        "final_type", F.coalesce("known_type", "predicted_type")
    )


def predict_zone_status(hosted_planets: DataFrame) -> DataFrame:
    """Predict each planet's published habitable zone status from planet and star features.

    A zone is a band of stellar flux, so the features are different indicators of a planet's flux.
    Few planets lie in a zone, so class weights are used to offset the imbalance.
    """
    flux_from_axis, *other_flux_estimates = features.baseline_estimates("insolation")
    main_sequence_flux = features.main_sequence_estimate("insolation")
    best_flux = F.coalesce(
        flux_from_axis, "log_insolation", *other_flux_estimates, main_sequence_flux
    )
    labelled = hosted_planets.withColumnRenamed("hz_status_from_csv", "catalog_status")
    predictions = classify_out_of_fold(
        features.with_features(labelled),
        [best_flux, "log_insolation", "log_temperature", "log_star_temperature"],
        "catalog_status",
        (OUTSIDE, CONSERVATIVE, OPTIMISTIC),
        DecisionTreeClassifier(
            maxDepth=4, maxBins=512, minWeightFractionPerNode=0.04, seed=0
        ),
        balanced=True,
    )
    return predictions.withColumnRenamed("predicted", "predicted_status")


def planet_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a type for every stored planet, including those with none on their source page."""
    return predict_types(read_stored_table(spark, data_dir, "planets"))


def hz_status_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a zone status for every stored planet, even if its system has no published zone."""
    return predict_zone_status(stored_hosted_planets(spark, data_dir))


def _nominal_metadata(num_classes: int) -> dict:
    """Build column metadata that lets MLlib skip a pass over the data to count the classes."""
    return {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
