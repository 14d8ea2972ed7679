"""Estimate radius, mass and temperature jointly with a small physics-informed neural network.

During training, observed values are masked and the network reconstructs them. The loss is the
squared reconstruction error, plus penalties where the imputed planet's density, escape velocity
and Earth similarity index (ESI) differ from the observed ones. The ESI penalty also provides a
training signal for values that were never measured. Everything except ESI is compared in log space.

Training runs a few Gauss-Newton iterations, each aggregating over all rows. Masks are derived from
a hash of the planet name, so the result does not depend on partitioning or row order.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exolake.analytics.hosts import with_hosts
from exolake.functions.physics import positive_or_null
from exolake.models import features, network
from exolake.models.consistency import EQUAL_WEIGHTS, PenaltyWeights
from exolake.operators.least_squares import (
    matrix_to_lists,
    lists_to_matrix,
    compute_gram_matrices,
    solve_ridge,
)
from exolake.schemas import SIMILARITY_INPUTS
from exolake.storage.scratch import materialize
from exolake.warehouse.catalog import read_stored_tables

_INPUT_FEATURES = (
    *features.PLANET_FEATURES,
    *features.STAR_FEATURES,
    *features.CATEGORY_FEATURES,
    "warmth",
    "log_zone",
    "index",
)
_TRAINING_ITERATIONS = 4
_RIDGE_PENALTY = 1.0
_CHUNK_ROWS = 2000


def impute_jointly(
    planets_with_hosts: DataFrame, penalties: PenaltyWeights = EQUAL_WEIGHTS
) -> DataFrame:
    """Jointly impute missing radius, mass and temperature, in the `impute_missing` schema."""
    inputs_df = materialize(_build_network_inputs(planets_with_hosts), "network-inputs")
    weights = train_network(inputs_df, penalties)

    @F.arrow_udf("array<double>")
    def predict_udf(feature_vectors: pa.Array) -> pa.Array:
        return matrix_to_lists(
            network.predict(weights, lists_to_matrix(feature_vectors))
        )

    predictions_df = inputs_df.withColumn("estimates", predict_udf("numbers"))
    return features.impute_missing(
        predictions_df, [F.get("estimates", i) for i in range(network.NUM_OUTPUTS)]
    )


def train_network(inputs_df: DataFrame, penalties: PenaltyWeights) -> np.ndarray:
    """Fit the network's weights in a fixed number of passes over all rows."""
    training_df = inputs_df.select("numbers", F.xxhash64("pl_name").alias("draw"))
    weights = network.init_weights(len(_INPUT_FEATURES))
    for _ in range(_TRAINING_ITERATIONS):
        gram_matrices = compute_gram_matrices(
            training_df, partial(_linearize_batch, weights, penalties)
        )
        weights = solve_ridge(
            gram_matrices.values(), np.full(len(weights), _RIDGE_PENALTY)
        )
    return weights


def physics_informed_imputer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly impute missing radius, mass and temperature for all stored planets."""
    tables = read_stored_tables(spark, data_dir, "planets", "stars", "systems")
    return impute_jointly(with_hosts(*tables))


def _build_network_inputs(planets_with_hosts: DataFrame) -> DataFrame:
    temperature_estimates = [
        *features.baseline_estimates("temperature"),
        features.main_sequence_estimate("temperature"),
    ]
    extra_features = {
        "warmth": F.coalesce(*temperature_estimates),
        "log_zone": features.log_ratio("hz_conservative_inner_au", 1.0),
        "index": F.when(F.col("esi").between(0, 1), F.col("esi")),
    }
    return (
        features.with_category_features(features.with_features(planets_with_hosts))
        .withColumns(extra_features)
        .select(
            "pl_name",
            *(
                positive_or_null(F.col(column)).alias(name)
                for name, column in SIMILARITY_INPUTS.items()
            ),
            F.array(*_INPUT_FEATURES).alias("numbers"),
        )
    )


def _linearize_batch(
    weights: np.ndarray, penalties: PenaltyWeights, batch: pa.RecordBatch
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield Gauss-Newton design matrices, masking each parameter in turn and others at random."""
    for start in range(0, len(batch), _CHUNK_ROWS):
        chunk = batch.slice(start, _CHUNK_ROWS)
        draws = (
            chunk["draw"].to_numpy()[:, None]
            >> np.arange(0, 2 * network.NUM_OUTPUTS**2, 2)
            & 3
        )
        for parameter_idx, parameter_draws in enumerate(
            np.hsplit(draws, network.NUM_OUTPUTS)
        ):
            mask = (parameter_draws == 0) | (
                np.arange(network.NUM_OUTPUTS) == parameter_idx
            )
            feature_matrix = lists_to_matrix(chunk["numbers"])
            residuals, jacobian = network.compute_residuals_and_jacobian(
                weights, feature_matrix, mask, penalties
            )
            yield 0, np.column_stack([jacobian, jacobian @ weights - residuals])
