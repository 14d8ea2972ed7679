"""Model features, and the physical relations that give baseline estimates of planet parameters.

Parameters are expressed as base-10 logarithms relative to Earth, so Earth is 0 in each of them and
the relations between them are linear.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exolake.functions import physics
from exolake.operators.joins import skew_join
from exolake.schemas import (
    AXIS,
    ECCENTRICITY,
    INSOLATION,
    MASS,
    PERIOD,
    RADIUS,
    SIMILARITY_INPUTS,
    TEMPERATURE,
)

NUM_FOLDS = 5

# Maps each parameter to its source column and Earth's value in that column's unit.
PARAMETERS = {
    "radius": (RADIUS, 1.0),
    "mass": (MASS, 1.0),
    "temperature": (TEMPERATURE, physics.EARTH_EQUILIBRIUM_K),
    "axis": (AXIS, 1.0),
    "period": (PERIOD, 365.25),
    "insolation": (INSOLATION, 1.0),
}
PLANET_FEATURES = (*(f"log_{name}" for name in PARAMETERS), "eccentricity", "era")
STAR_FEATURES = ("log_star_temperature", "log_luminosity", "star_age", "metallicity")

CATEGORY_COLUMNS = ("method_id", "facility_id")
CATEGORY_FEATURES = tuple(
    f"{name}_by_{column}" for column in CATEGORY_COLUMNS for name in SIMILARITY_INPUTS
)

# Smoothing pseudo-count: per-category means shrink towards zero as if the category had this many
# extra planets with a value of 0.
PRIOR_PLANET_COUNT = 30

# Clipping bound for log10 values. It covers the range of the warehouse's 32-bit floats and keeps
# derived values finite.
_MAX_ABS_LOG10 = 46.0

# The logarithm of each orbit parameter is a * log axis + b * log luminosity, with (a, b) from the
# inverse-square law, Kepler's third law (for a star whose mass is the fourth root of its
# luminosity) and the Stefan-Boltzmann law.
ORBIT_POWER_LAWS = {
    "insolation": (-2, 1),
    "axis": (1, 0),
    "period": (3 / 2, -1 / 8),
    "temperature": (-1 / 2, 1 / 4),
}

_SUN_TEMPERATURE_K = 5772.0
_SUN_AGE_GYR = 4.6

# Log-log mass-radius relations as (intercept, slope) for rocky and for Neptune-like planets, and
# the log radius at which giants plateau (Chen and Kipping 2017, ApJ 834, 17).
_MASS_RADIUS_COEFFICIENTS = ((0.0035, 0.279), (-0.0925, 0.589))
_LOG_GIANT_RADIUS = 1.1


def with_planet_features(planets: DataFrame) -> DataFrame:
    """Add PLANET_FEATURES (null for invalid measurements) and the cross-validation `fold`."""
    year = F.col("discovery_year")
    return planets.withColumns(
        {
            "fold": F.coalesce(F.pmod(year, F.lit(NUM_FOLDS)), F.lit(0)),
            **{
                f"log_{name}": log_ratio(*parameter)
                for name, parameter in PARAMETERS.items()
            },
            "eccentricity": F.when(
                F.col(ECCENTRICITY).between(0, 1), F.col(ECCENTRICITY) * 1.0
            ),
            "era": (year - 2015.0) / 10,
        }
    )


def with_star_features(planets_with_hosts: DataFrame) -> DataFrame:
    """Add STAR_FEATURES to planets already joined to their host star's measurements."""
    return planets_with_hosts.withColumns(
        {
            "log_star_temperature": log_ratio("st_teff", _SUN_TEMPERATURE_K),
            "log_luminosity": _finite_or_null(F.col("st_lum")),
            "star_age": _finite_or_null(F.col("st_age") / _SUN_AGE_GYR - 1),
            "metallicity": _finite_or_null(F.col("st_met")),
        }
    )


def with_features(planets_with_hosts: DataFrame) -> DataFrame:
    """Add both the planet and the host star features."""
    return with_star_features(with_planet_features(planets_with_hosts))


def log_ratio(column: str, unit: float) -> Column:
    """Return log10(column / unit), or null unless the ratio is positive and finite."""
    return _finite_or_null(F.log10(F.col(column) / unit))


def with_category_features(features_df: DataFrame) -> DataFrame:
    """Add CATEGORY_FEATURES: smoothed target encodings of the detection method and facility."""
    encoded_df = features_df
    for column in CATEGORY_COLUMNS:
        smoothed_means = [
            (
                F.sum(f"log_{name}") / (F.count(f"log_{name}") + PRIOR_PLANET_COUNT)
            ).alias(f"{name}_by_{column}")
            for name in SIMILARITY_INPUTS
        ]
        encoded_df = null_safe_lookup_join(
            encoded_df, features_df.groupBy(column).agg(*smoothed_means)
        )
    return encoded_df


def null_safe_lookup_join(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left-join `lookup_df` on its first column, which must be a unique id. Null keys match."""
    id_column = lookup_df.columns[0]
    join_keys = {
        "_id": F.coalesce(id_column, F.lit(0)),
        "_is_null": F.isnull(id_column),
    }
    joined_df = skew_join(
        df.withColumns(join_keys),
        lookup_df.withColumns(join_keys).drop(id_column),
        list(join_keys),
    )
    return joined_df.drop(*join_keys)


def radius_from_mass() -> Column:
    """Estimate the log radius from the log mass using the mass-radius relation."""
    log_mass = F.col("log_mass")
    log_radius = F.greatest(
        *(
            intercept + slope * log_mass
            for intercept, slope in _MASS_RADIUS_COEFFICIENTS
        )
    )
    return F.when(log_radius > _LOG_GIANT_RADIUS, _LOG_GIANT_RADIUS).otherwise(
        log_radius
    )


def mass_from_radius() -> Column:
    """Estimate the log mass from the log radius using the inverse mass-radius relation."""
    log_radius = F.col("log_radius")
    return F.least(
        *(
            (log_radius - intercept) / slope
            for intercept, slope in _MASS_RADIUS_COEFFICIENTS
        )
    )


def baseline_estimates(parameter: str) -> list[Column]:
    """Return log estimates of `parameter`, each from one other parameter, most reliable first."""
    if parameter == "radius":
        return [radius_from_mass()]
    if parameter == "mass":
        return [mass_from_radius()]
    return _orbit_estimates(parameter, F.col("log_luminosity"))


def main_sequence_estimate(parameter: str) -> Column:
    """Return a log estimate that assumes a main-sequence star instead of a measured luminosity."""
    if parameter not in ORBIT_POWER_LAWS:
        return F.lit(None).cast("double")
    log_luminosity = F.coalesce(6 * F.col("log_star_temperature"), F.lit(0.0))
    return F.coalesce(*_orbit_estimates(parameter, log_luminosity))


def from_log(log_value: Column, earth_value: Column | float) -> Column:
    """Convert an Earth-relative logarithm to a positive, finite value in the parameter's unit."""
    max_exponent = F.lit(_MAX_ABS_LOG10)
    return (
        F.pow(10.0, F.least(F.greatest(log_value, -max_exponent), max_exponent))
        * earth_value
    )


def impute_missing(planets: DataFrame, log_estimates: Sequence[Column]) -> DataFrame:
    """Fill null `radius`, `mass` and `temperature` from estimates and flag the imputed values."""
    values = [
        F.coalesce(name, from_log(estimate, PARAMETERS[name][1])).alias(name)
        for name, estimate in zip(SIMILARITY_INPUTS, log_estimates, strict=True)
    ]
    imputed_flags = [
        F.isnull(name).alias(f"{name}_imputed") for name in SIMILARITY_INPUTS
    ]
    return with_derived_physics(planets.select("pl_name", *values, *imputed_flags))


def with_derived_physics(imputed_df: DataFrame) -> DataFrame:
    """Add the density, escape velocity and ESI derived from `radius`, `mass` and `temperature`."""
    radius, mass, temperature = map(F.col, SIMILARITY_INPUTS)
    terms = physics.similarity_terms(radius, mass, temperature)
    return imputed_df.withColumns(
        {
            "density_earth": physics.relative_density(radius, mass),
            "escape_velocity_earth": physics.relative_escape_velocity(radius, mass),
            "esi_computed": physics.similarity_index(terms),
        }
    )


def _orbit_estimates(parameter: str, log_luminosity: Column) -> list[Column]:
    axis_exponent, luminosity_exponent = ORBIT_POWER_LAWS[parameter]
    estimates = []
    for predictor, (
        predictor_axis_exponent,
        predictor_luminosity_exponent,
    ) in ORBIT_POWER_LAWS.items():
        if predictor != parameter:
            slope = axis_exponent / predictor_axis_exponent
            luminosity_slope = (
                luminosity_exponent - slope * predictor_luminosity_exponent
            )
            estimate = slope * F.col(f"log_{predictor}")
            estimates.append(
                estimate + luminosity_slope * log_luminosity
                if luminosity_slope
                else estimate
            )
    return estimates


def _finite_or_null(value: Column) -> Column:
    return F.when(F.abs(value) < math.inf, value.cast("double"))
