"""Tests for the imputation and classification models, evaluated on held-out values."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx

from exolake.models import network
from exolake.models.classifiers import hz_status_classifier, planet_type_classifier
from exolake.models.consistency import PenaltyWeights, compute_consistency_loss
from exolake.models.corrections import inconsistent_value_correction
from exolake.models.imputation import (
    imputation_cross_validation,
    imputation_error_report,
    imputation_explanations,
    imputation_intervals,
    impute_parameters,
)
from exolake.models.physics_informed import physics_informed_imputer
from exolake.schemas import (
    AXIS,
    INSOLATION,
    MASS,
    PERIOD,
    PLANETS,
    RADIUS,
    SIMILARITY_INPUTS,
    TEMPERATURE,
)
from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import add_parquet_file, create_data_dir, get_sample_data_dir, table


@pytest.fixture(scope="module")
def sample():
    return get_sample_data_dir("sf0.01")


@pytest.fixture
def planets(sample):
    return pd.read_parquet(f"{sample}/stored_planets.parquet").set_index(
        "pl_name", drop=False
    )


@pytest.fixture
def folder_with(sample, tmp_path):
    """Return a factory for a data directory with modified planets and sample stars and systems."""

    def make_data_dir(modified_planets):
        tables = {
            name: pq.read_table(f"{sample}/{name}.parquet")
            for name in ("stored_planets", "stored_stars", "stored_systems")
        }
        modified_planets = pa.Table.from_pandas(
            modified_planets.reset_index(drop=True), tables["stored_planets"].schema
        )
        return create_data_dir(
            tmp_path, **tables | {"stored_planets": modified_planets}
        )

    return make_data_dir


@pytest.fixture(scope="module")
def intervals(spark, sample):
    return (
        imputation_intervals(spark, sample)
        .toPandas()
        .set_index(["pl_name", "parameter"])
    )


@pytest.fixture(scope="module")
def types(spark, sample):
    return to_pandas_by_planet_name(planet_type_classifier(spark, sample))


def to_pandas_by_planet_name(df):
    return df.toPandas().set_index("pl_name").sort_index()


def root_mean_squared_log_error(y_pred, y_true):
    return np.sqrt(np.mean(np.log10(y_pred / y_true) ** 2))


@pytest.mark.parametrize("impute", [impute_parameters, physics_informed_imputer])
def test_imputer_recovers_masked_values_and_preserves_observed(
    spark, planets, folder_with, impute
):
    masked_planets = planets.copy()
    for offset, column in enumerate(SIMILARITY_INPUTS.values()):
        masked_planets.loc[masked_planets.index[offset::7], column] = np.nan
    result = to_pandas_by_planet_name(impute(spark, folder_with(masked_planets))).loc[
        planets.index
    ]

    assert result.notna().all().all()
    assert result.density_earth.to_numpy() == approx(result.mass / result.radius**3)
    for name, column in SIMILARITY_INPUTS.items():
        is_observed = masked_planets[column] > 0
        is_masked = ~is_observed & (planets[column] > 0)
        assert (result[f"{name}_imputed"] == ~is_observed).all()
        assert (result[name][is_observed] == masked_planets[column][is_observed]).all()
        y_true = planets[column][is_masked]
        assert (
            root_mean_squared_log_error(result[name][is_masked], y_true)
            < 0.8 * np.log10(y_true).std()
        )
    for name, predictor in {
        "mass": RADIUS,
        "radius": MASS,
        "temperature": INSOLATION,
    }.items():
        imputed_with_predictor = result[f"{name}_imputed"] & (
            masked_planets[predictor] > 0
        )
        assert (
            result[name][imputed_with_predictor]
            .rank()
            .corr(masked_planets[predictor][imputed_with_predictor].rank())
            >= 0.7
        )


def test_imputer_fits_per_facility_offsets_at_high_cardinality(spark, tmp_path):
    radius_by_facility = {1: 10.0, 65: 0.1, None: 4.0}
    planets = [
        {
            "pl_name": f"{facility} {n}",
            "facility_id": facility,
            RADIUS: n and radius_by_facility.get(facility, 1.0),
        }
        for facility in [None, *range(1, 201)]
        for n in range(271 if facility in radius_by_facility else 20)
    ]
    radius = to_pandas_by_planet_name(
        impute_parameters(spark, create_data_dir(tmp_path, stored_planets=planets))
    ).radius
    imputed_radii = [radius[f"{facility} 0"] for facility in (1, 65, None, 129)]
    assert imputed_radii == approx([10**0.9, 0.1**0.9, 4**0.9, 1], rel=0.1)


def test_physics_informed_imputer_is_independent_of_file_layout(
    spark, sample, tmp_path
):
    parent_tables = {
        n: pq.read_table(f"{sample}/{n}.parquet")
        for n in ("stored_stars", "stored_systems")
    }
    multi_file_dir = create_data_dir(tmp_path, **parent_tables)
    planets_table = pq.read_table(f"{sample}/stored_planets.parquet")
    for offset in range(8):
        add_parquet_file(
            tmp_path,
            "stored_planets",
            planets_table.take(np.arange(offset, len(planets_table), 8)),
        )
    single_file_result, multi_file_result = (
        to_pandas_by_planet_name(physics_informed_imputer(spark, data_dir))
        for data_dir in (sample, multi_file_dir)
    )
    assert np.allclose(
        single_file_result[[*SIMILARITY_INPUTS]],
        multi_file_result[[*SIMILARITY_INPUTS]],
        rtol=1e-6,
        atol=0,
    )


def test_intervals_fit_extreme_values_and_pool_small_residual_samples(spark, tmp_path):
    planets = [
        {
            "pl_name": str(year),
            "discovery_year": year,
            MASS: 1e15,
            RADIUS: 2.0 if year > 2054 else None,
        }
        for year in range(2000, 2061)
    ]
    result = imputation_intervals(
        spark, create_data_dir(tmp_path, stored_planets=planets)
    ).toPandas()
    masses = result[result.parameter == "mass"]
    assert masses.estimate.to_numpy() == approx(1e15, rel=0.05)
    assert (masses.upper_bound / masses.lower_bound).max() < 1.1


def test_feature_contributions_sum_to_estimates(spark, sample, planets):
    explanations = (
        imputation_explanations(spark, sample).toPandas().set_index("pl_name")
    )
    imputed = to_pandas_by_planet_name(impute_parameters(spark, sample))
    for name, group in explanations.groupby("parameter"):
        contributions = group.filter(like="from_")
        assert sorted(group.index) == list(imputed.index[imputed[f"{name}_imputed"]])
        assert np.allclose(group.estimate, imputed[name][group.index])
        assert np.allclose(
            np.log10(group.estimate), group.baseline + contributions.sum(axis=1)
        )
        if predictor := {"mass": RADIUS, "radius": MASS}.get(name):
            contributions = contributions[planets[predictor][contributions.index] > 0]
            assert (
                contributions.from_size.rank().corr(
                    planets[predictor][contributions.index].rank()
                )
                >= 0.7
            )
        assert contributions.std().idxmax() == (
            "from_size" if predictor else "from_orbit"
        )


def test_cross_validation_beats_mean_baseline_and_writes_error_report(
    spark, sample, planets, tmp_path
):
    result = imputation_cross_validation(spark, sample, str(tmp_path)).toPandas()
    report = pd.read_parquet(next(tmp_path.glob("*/error_report")))
    for name, group in result.groupby("parameter"):
        error = root_mean_squared_log_error(group.predicted, group.observed)
        assert len(group) == (planets[SIMILARITY_INPUTS[name]] > 0).sum()
        assert error <= 0.85 * np.log10(group.observed).std()
        parameter_report = report[report.parameter == name]
        assert np.sqrt(
            np.average(
                parameter_report.model_error**2, weights=parameter_report.planets
            )
        ) == approx(error)
        baseline_error = np.sqrt(
            np.average(parameter_report.mean_error**2, weights=parameter_report.planets)
        )
        assert baseline_error == approx(np.log10(group.observed).std(), rel=0.01)


def test_intervals_have_90_percent_coverage_and_are_narrow(intervals, planets):
    assert len(intervals) == 3 * len(planets)
    assert intervals.estimate.between(
        intervals.lower_bound, intervals.upper_bound
    ).all()
    for _, group in intervals.dropna().groupby("parameter"):
        assert (
            0.85
            <= group.observed.between(group.lower_bound, group.upper_bound).mean()
            <= 0.95
        )
        spread = group.observed.quantile(0.95) / group.observed.quantile(0.05)
        assert (group.upper_bound / group.lower_bound).median() < spread


def test_held_out_values_do_not_leak_into_estimates_or_bounds(
    spark, planets, folder_with, intervals
):
    in_fold = planets.discovery_year % 5 == 2
    planets.loc[in_fold, MASS] *= 50
    perturbed_df = imputation_intervals(spark, folder_with(planets)).where(
        "parameter = 'mass'"
    )
    columns = ["estimate", "lower_bound", "upper_bound"]
    after = to_pandas_by_planet_name(perturbed_df)[columns]
    before = intervals.xs("mass", level="parameter")[columns]
    assert np.allclose(
        after.loc[planets.index[in_fold]], before.loc[planets.index[in_fold]]
    )
    assert not np.allclose(
        after.loc[planets.index[~in_fold]], before.loc[planets.index[~in_fold]]
    )


def test_type_classifier_meets_accuracy_threshold(types, planets):
    labelled = types.dropna()
    assert len(types) == len(planets)
    assert (labelled.predicted_type == labelled.known_type).mean() >= 0.8
    assert (types.final_type == types.known_type.fillna(types.predicted_type)).all()
    assert types.final_type.nunique() == 4


def test_held_out_labels_do_not_leak_into_predictions(
    spark, planets, folder_with, types
):
    planets.loc[planets.discovery_year % 5 == 2, "planet_type"] = "terrestrial"
    perturbed_result = to_pandas_by_planet_name(
        planet_type_classifier(spark, folder_with(planets))
    )
    assert (perturbed_result.predicted_type == types.predicted_type)[
        types.fold == 2
    ].all()


def test_hz_status_classifier_predicts_minority_classes(spark, sample):
    result = to_pandas_by_planet_name(hz_status_classifier(spark, sample))
    labelled = result[result.catalog_status != "Unknown"]
    recall = (labelled.predicted_status == labelled.catalog_status).groupby(
        labelled.catalog_status
    )
    assert set(result.predicted_status) == {"Conservative", "Optimistic", "Outside"}
    assert recall.mean().mean() >= 0.7


def test_unit_errors_are_detected_and_corrected(spark, planets, folder_with):
    # Inject synthetic unit errors: hours instead of days, Jupiter masses instead of Earth masses.
    complete_case_names = planets.index[
        (planets[[PERIOD, AXIS, INSOLATION, RADIUS, MASS, TEMPERATURE]] > 0).all(axis=1)
    ]
    unit_errors = {
        "period": (PERIOD, 24, complete_case_names[:10]),
        "mass": (MASS, 1 / 318, complete_case_names[10:20]),
    }
    corrupted_planets = planets.copy()
    for column, factor, names in unit_errors.values():
        corrupted_planets.loc[names, column] *= factor
    proposals = inconsistent_value_correction(
        spark, folder_with(corrupted_planets)
    ).toPandas()

    assert proposals["rank"].max() > 1
    proposals = proposals[proposals["rank"] == 1]
    assert len(proposals) < 0.03 * len(planets)
    for parameter, (column, _, names) in unit_errors.items():
        detected = proposals[
            proposals.pl_name.isin(names) & (proposals.parameter == parameter)
        ]
        assert len(detected) >= 8
        assert (
            root_mean_squared_log_error(
                detected.proposed.to_numpy(),
                planets[column][detected.pl_name].to_numpy(),
            )
            < 0.4
        )


@pytest.mark.parametrize(
    ("job", "odd_rows"),
    [
        (impute_parameters, 10),
        (physics_informed_imputer, 10),
        (imputation_cross_validation, 7),
        (imputation_intervals, 30),
        (imputation_explanations, 23),
        (imputation_error_report, 7),
        (planet_type_classifier, 10),
        (hz_status_classifier, 10),
        (inconsistent_value_correction, None),
    ],
)
def test_jobs_handle_empty_and_edge_case_tables_without_dropping_rows(
    spark, tmp_path, job, odd_rows
):
    assert job(spark, create_data_dir(tmp_path / "empty")).collect() == []
    result = job(
        spark, create_data_dir(tmp_path / "odd", **EDGE_CASE_TABLES)
    ).toPandas()
    assert odd_rows in (len(result), None)
    required_values = result.drop(
        columns=["observed", "known_type", "method_id", "mean_error"], errors="ignore"
    )
    assert required_values.notna().all().all()
    assert np.isfinite(required_values.select_dtypes("number")).all().all()


def test_network_jacobian_matches_finite_differences():
    rng = np.random.default_rng(8)
    features = np.where(rng.random((40, 6)) < 0.2, np.nan, rng.random((40, 6)))
    fixed_args = features, rng.random((40, 3)) < 0.4, PenaltyWeights(2, 3, 40)
    weights = rng.normal(0, 0.1, len(network.init_weights(6)))
    _, jacobian = network.compute_residuals_and_jacobian(weights, *fixed_args)
    for step in rng.normal(0, 1e-7, (5, len(weights))):
        residuals_plus, residuals_minus = (
            network.compute_residuals_and_jacobian(weights + s, *fixed_args)[0]
            for s in (step, -step)
        )
        assert (residuals_plus - residuals_minus) / 2 == approx(
            jacobian @ step, rel=1e-5, abs=1e-14
        )


def test_consistency_loss_applies_penalty_weights(spark):
    earth = {"planet_type": "terrestrial", RADIUS: 1.0, MASS: 1.0, TEMPERATURE: 255.0}
    ground_truth_df = table(
        spark, PLANETS, *({**earth, "pl_name": name} for name in "abcd")
    )
    predictions_df = table(
        spark,
        "pl_name string, radius float, mass float, temperature float,"
        " density double, escape_velocity double, esi double",
        ("a", 1.0, 1.0, 255.0, 1.0, 1.0, 1.0),
        ("b", 1.0, 1.0, 255.0, 3.0, 2.0, 0.5),
        ("c", 0.0, 1.0, 255.0, 9.0, 9.0, 9.0),
        ("d", 1.0, 1.0, 255.0, 9.0, 9.0, float("nan")),
    )
    (loss_row,) = compute_consistency_loss(
        ground_truth_df, predictions_df, PenaltyWeights(1, 10, 100)
    ).collect()
    assert tuple(loss_row) == ("terrestrial", 2, 0.0, 2.0, 0.5, 0.125, 19.5)
