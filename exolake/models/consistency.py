"""Score predicted planet parameters by their error and their violation of physical constraints."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exolake.functions.physics import positive_or_null
from exolake.models.features import with_derived_physics
from exolake.operators.columns import nan_to_null
from exolake.schemas import SIMILARITY_INPUTS


class PenaltyWeights(NamedTuple):
    """Loss weight of each physics penalty, relative to a weight of 1 for the data error."""

    density: float = 1.0
    escape: float = 1.0
    esi: float = 1.0


EQUAL_WEIGHTS = PenaltyWeights()

# Maps each relation to its predicted column and the one derived from radius, mass and temperature.
_RELATIONS = {
    "density": ("density", "density_earth"),
    "escape": ("escape_velocity", "escape_velocity_earth"),
    "esi": ("esi", "esi_computed"),
}


def compute_consistency_loss(
    planets: DataFrame, predictions: DataFrame, weights: PenaltyWeights = EQUAL_WEIGHTS
) -> DataFrame:
    """Return the mean squared data error, three penalties and their weighted sum per planet type.

    `predictions` has one row per `pl_name`, with `radius`, `mass`, `temperature`, `density`,
    `escape_velocity` and `esi`. Each penalty compares one of the last three with the value derived
    from the first three. Only planets with complete, positive true and predicted values are scored.
    """
    constrained_cols = [column for column, _ in _RELATIONS.values()]
    predicted = nan_to_null(predictions).select(
        "pl_name",
        *(positive_or_null(F.col(name)).alias(name) for name in SIMILARITY_INPUTS),
        *constrained_cols,
    )
    label_cols = {
        f"true_{name}": positive_or_null(F.col(column))
        for name, column in SIMILARITY_INPUTS.items()
    }
    labelled = planets.withColumns(label_cols).dropna(subset=list(label_cols))
    joined = with_derived_physics(predicted.dropna()).join(
        labelled.select("pl_name", "planet_type", *label_cols), "pl_name"
    )
    data_error = sum(
        (F.col(name) - F.col(f"true_{name}")) ** 2 for name in SIMILARITY_INPUTS
    )
    penalties = [
        F.avg((F.col(predicted_col) - F.col(derived_col)) ** 2).alias(f"{name}_penalty")
        for name, (predicted_col, derived_col) in _RELATIONS.items()
    ]
    weighted_penalty = sum(
        weight * F.col(f"{name}_penalty") for name, weight in weights._asdict().items()
    )
    return (
        joined.groupBy("planet_type")
        .agg(
            F.count("*").alias("planets"),
            F.avg(data_error).alias("data_error"),
            *penalties,
        )
        .withColumn("loss", F.col("data_error") + weighted_penalty)
    )
