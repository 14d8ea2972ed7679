"""Estimate a planet parameter as a physics-based baseline plus a learned correction.

The accuracy of the baseline depends on which measures a planet has, so there is one ridge
regression per parameter and baseline source. Each predicts the baseline's residual from the
planet's other measures, its star and its year. Its method and its facility add `offsets`.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exolake.functions.physics import positive_or_null
from exolake.models import features
from exolake.models.features import CATEGORY_COLUMNS, NUM_FOLDS, PARAMETERS
from exolake.models.offsets import offset, with_offsets
from exolake.operators.least_squares import (
    matrix_to_lists,
    lists_to_matrix,
    compute_gram_matrices,
    solve_ridge,
)
from exolake.storage.scratch import materialize

# Knots of the linear spline over the baseline. Mass and radius follow a broken power law.
_SPLINE_KNOTS = {
    "radius": (0.1, 0.35, 0.6, 0.85, 1.0),
    "mass": (0.3, 0.8, 1.3, 1.6, 1.85),
}
_DEFAULT_SPLINE_KNOTS = (-1.5, -0.5, 0.0, 0.5, 1.5)

# In fallback order: up to three baseline estimates, the main-sequence estimate, and Earth's value.
_NUM_BASELINE_SOURCES = 5

_INPUT_FEATURES = (*features.PLANET_FEATURES, *features.STAR_FEATURES)
_TASK_COLUMNS = ("fold", "inputs", "guesses")

# Regression terms: intercept, baseline, spline terms, features and missing-value indicators.
_NUM_BASELINE_TERMS = 2 + len(_DEFAULT_SPLINE_KNOTS)
_NUM_TERMS = _NUM_BASELINE_TERMS + 2 * len(_INPUT_FEATURES)
# Regularisation is negligible for the intercept, weak for the spline and strong for the features.
_RIDGE_PENALTIES = np.repeat(
    [0.001, 0.1, 10.0], [1, _NUM_BASELINE_TERMS - 1, 2 * len(_INPUT_FEATURES)]
)

# Feature groups used to attribute an estimate to its inputs.
_FEATURE_GROUPS = {
    "size": ("log_radius", "log_mass"),
    "orbit": (*(f"log_{name}" for name in features.ORBIT_POWER_LAWS), "eccentricity"),
    "star": features.STAR_FEATURES,
    "year": ("era",),
}
CONTRIBUTIONS = (*_FEATURE_GROUPS, "method", "facility")


class _ModelFoldGroup(NamedTuple):
    """The rows of a batch that share a model and a fold, with their regression terms."""

    number: int
    rows: np.ndarray
    labels: np.ndarray
    guesses: np.ndarray
    terms: np.ndarray


class Estimator:
    """Fits models for the given parameters on their observed values, in one pass for all folds.

    The three prediction methods differ in which folds they train on. Each returns the planets with
    a column per parameter that holds its observed, positive value, and with `fits.<parameter>`: the
    index of the `model` used, and its `estimates` as an array of log-scale values.
    """

    def __init__(
        self,
        features_df: DataFrame,
        parameters: Sequence[str],
        passthrough_cols: Sequence[str] = (),
    ):
        self.parameters = list(parameters)
        self._carried = ["pl_name", "fold", *CATEGORY_COLUMNS, *passthrough_cols]
        self._planets = self._prepare(features_df)
        self._products = compute_gram_matrices(
            self._planets.select(*_TASK_COLUMNS),
            partial(_build_training_examples, self.parameters),
        )

    def from_all_folds(self) -> DataFrame:
        """Return one estimate per planet, trained on all observed values."""
        return self._estimate(lambda fold: [frozenset()])

    def from_other_folds(self) -> DataFrame:
        """Return one out-of-fold estimate per planet, trained without the planet's own fold."""
        return self._estimate(lambda fold: [frozenset({fold})])

    def without_two_folds(self) -> DataFrame:
        """Return one estimate per fold, trained without that fold and the planet's own fold."""
        return self._estimate(
            lambda fold: [frozenset({fold, other}) for other in range(NUM_FOLDS)]
        )

    def explained(self) -> DataFrame:
        """Like `from_all_folds`, with the estimate split into the parts named in CONTRIBUTIONS.

        The intercept and baseline terms are attributed to the parameter's own feature group, since
        the other measures in that group select the model and determine the baseline.
        """

        def split_weights_by_group(name: str, model: int) -> np.ndarray:
            term_features = [
                *[f"log_{name}"] * _NUM_BASELINE_TERMS,
                *_INPUT_FEATURES,
                *_INPUT_FEATURES,
            ]
            group_mask = np.column_stack(
                [np.isin(term_features, group) for group in _FEATURE_GROUPS.values()]
            )
            return self._weights(model, frozenset())[:, None] * group_mask

        def append_offsets(model: Column, contributions: Column) -> Column:
            return F.concat(
                contributions,
                F.array(offset("method", model), offset("facility", model)),
            )

        residuals = self._residuals(self._fitted([frozenset()]), [frozenset()])
        return self._with_estimates(
            with_offsets(self._applied(split_weights_by_group), residuals),
            append_offsets,
        )

    def by_parameter(self, predictions: DataFrame) -> DataFrame:
        """Unpivot predictions to one row per planet and `parameter`.

        Each row has the planet's features, the `observed` value and its logarithm `label`, the
        `model` and its `estimates`, and the first estimate as `log_estimate`.
        """
        struct_exprs = [
            f"struct('{name}' AS parameter, {name} AS observed, log_{name} AS label,"
            f" fits.{name}.model, fits.{name}.estimates, fits.{name}.estimates[0] AS log_estimate,"
            f" {PARAMETERS[name][1]}D AS earth_value)"
            for name in self.parameters
        ]
        unpivot_expr = f"inline(array({', '.join(struct_exprs)}))"
        return predictions.selectExpr(*self._carried, *_INPUT_FEATURES, unpivot_expr)

    def _prepare(self, features_df: DataFrame) -> DataFrame:
        projected = features_df.select(
            *self._carried,
            *(
                positive_or_null(F.col(PARAMETERS[name][0])).alias(name)
                for name in self.parameters
            ),
            *_INPUT_FEATURES,
        )
        baselines = [
            F.array(
                *features.baseline_estimates(name),
                features.main_sequence_estimate(name),
            ).alias(name)
            for name in self.parameters
        ]
        return materialize(projected, "estimator-inputs").withColumns(
            {"inputs": F.array(*_INPUT_FEATURES), "guesses": F.struct(*baselines)}
        )

    def _estimate(
        self, get_holdouts: Callable[[int], list[frozenset[int]]]
    ) -> DataFrame:
        """Compute one estimate per set of held-out folds that `get_holdouts(fold)` returns."""
        holdouts = list(
            dict.fromkeys(
                folds for fold in range(NUM_FOLDS) for folds in get_holdouts(fold)
            )
        )
        holdout_ids_by_fold = F.lit(
            [list(map(holdouts.index, get_holdouts(fold))) for fold in range(NUM_FOLDS)]
        )

        def select_fold_estimates(model: Column, estimates: Column) -> Column:
            def add_offsets(holdout_id: Column) -> Column:
                fit_id = model * len(holdouts) + holdout_id
                return (
                    estimates[holdout_id]
                    + offset("method", fit_id)
                    + offset("facility", fit_id)
                )

            return F.transform(holdout_ids_by_fold[F.col("fold")], add_offsets)

        fitted = self._fitted(holdouts)
        fitted_with_offsets = with_offsets(fitted, self._residuals(fitted, holdouts))
        return self._with_estimates(fitted_with_offsets, select_fold_estimates)

    def _weights(self, model: int, held_out_folds: frozenset[int]) -> np.ndarray:
        """Solve for the term weights of the full estimate: the baseline plus its correction."""
        group_ids = [
            model * NUM_FOLDS + fold
            for fold in range(NUM_FOLDS)
            if fold not in held_out_folds
        ]
        correction = solve_ridge(
            (self._products.get(group_id, 0) for group_id in group_ids),
            _RIDGE_PENALTIES,
        )
        return correction + (np.arange(_NUM_TERMS) == 1)

    def _fitted(self, holdouts: list[frozenset[int]]) -> DataFrame:
        """Return the planets with one estimate, before offsets, per set of held-out folds."""

        def stack_holdout_weights(_: str, model: int) -> np.ndarray:
            return np.column_stack([self._weights(model, folds) for folds in holdouts])

        return self._applied(stack_holdout_weights)

    def _residuals(
        self, fitted: DataFrame, holdouts: list[frozenset[int]]
    ) -> DataFrame:
        """Compute the training residuals of each fit, i.e. each model and set of held-out folds."""
        is_training_fold = F.lit(
            [[fold not in folds for folds in holdouts] for fold in range(NUM_FOLDS)]
        )
        return (
            self.by_parameter(fitted)
            .where(F.isnotnull("label"))
            .select("*", F.posexplode("estimates").alias("variant", "estimate"))
            .where(is_training_fold[F.col("fold")][F.col("variant")])
            .withColumn("fit", F.col("model") * len(holdouts) + F.col("variant"))
            .withColumn("residual", F.col("label") - F.col("estimate"))
        )

    def _with_estimates(
        self, df: DataFrame, transform: Callable[[Column, Column], Column]
    ) -> DataFrame:
        """Replace each parameter's estimates with `transform(model, estimates)`."""
        fits = []
        for name in self.parameters:
            model = F.col(f"fits.{name}.model")
            estimates = F.col(f"fits.{name}.estimates")
            fits.append(
                F.struct(model, transform(model, estimates).alias("estimates")).alias(
                    name
                )
            )
        return df.withColumn("fits", F.struct(*fits))

    def _applied(self, get_weights: Callable[[str, int], np.ndarray]) -> DataFrame:
        """Add `fits`: each planet's terms multiplied by the weights for its parameter and model."""
        names = self.parameters
        weights = {
            model: get_weights(name, model)
            for name in names
            for model in range(
                _first_model_index(name),
                _first_model_index(name) + _NUM_BASELINE_SOURCES,
            )
        }
        fit_type = "struct<model: bigint, estimates: array<double>>"

        @F.arrow_udf(", ".join(f"{name} {fit_type}" for name in names))
        def predict_udf(planets: pa.Array) -> pa.Array:
            batch = pa.RecordBatch.from_struct_array(planets)
            predictions = [_predict_batch(weights, name, batch) for name in names]
            return pa.StructArray.from_arrays(predictions, names)

        return self._planets.withColumn("fits", predict_udf(F.struct(*_TASK_COLUMNS)))


def to_parameter_unit(log_value: Column) -> Column:
    """Convert a log-scale value in an `Estimator.by_parameter` row to that parameter's unit."""
    return features.from_log(log_value, F.col("earth_value"))


def _first_model_index(parameter: str) -> int:
    return list(PARAMETERS).index(parameter) * _NUM_BASELINE_SOURCES


def _iter_groups(parameter: str, batch: pa.RecordBatch) -> Iterator[_ModelFoldGroup]:
    inputs = lists_to_matrix(batch["inputs"]).copy()
    label_idx = _INPUT_FEATURES.index(f"log_{parameter}")
    labels = inputs[:, label_idx].copy()
    inputs[:, label_idx] = np.nan
    baselines = np.column_stack(
        [lists_to_matrix(batch["guesses"].field(parameter)), np.zeros(len(inputs))]
    )
    source_idx = np.isnan(baselines).argmin(axis=1)
    group_ids = (_first_model_index(parameter) + source_idx) * NUM_FOLDS + batch[
        "fold"
    ].to_numpy()
    for group_id in np.unique(group_ids):
        rows = np.flatnonzero(group_ids == group_id)
        group_inputs = inputs[rows]
        baseline = baselines[rows, source_idx[rows], None]
        spline_terms = np.maximum(
            baseline - _SPLINE_KNOTS.get(parameter, _DEFAULT_SPLINE_KNOTS), 0
        )
        terms = [
            np.ones_like(baseline),
            baseline,
            spline_terms,
            np.nan_to_num(group_inputs),
            np.isnan(group_inputs),
        ]
        yield _ModelFoldGroup(
            group_id, rows, labels[rows, None], baseline, np.hstack(terms)
        )


def _build_training_examples(
    parameters: Sequence[str], batch: pa.RecordBatch
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each group's terms for labelled rows, with the baseline residual as the last column."""
    for parameter in parameters:
        for group in _iter_groups(parameter, batch):
            examples = np.hstack([group.terms, group.labels - group.guesses])
            yield group.number, examples[~np.isnan(examples[:, -1])]


def _predict_batch(
    weights: dict[int, np.ndarray], parameter: str, batch: pa.RecordBatch
) -> pa.Array:
    models = np.empty(batch.num_rows, dtype=np.int64)
    estimates = np.empty((batch.num_rows, next(iter(weights.values())).shape[1]))
    for group in _iter_groups(parameter, batch):
        models[group.rows] = group.number // NUM_FOLDS
        estimates[group.rows] = group.terms @ weights[group.number // NUM_FOLDS]
    return pa.StructArray.from_arrays(
        [models, matrix_to_lists(estimates)], ["model", "estimates"]
    )
