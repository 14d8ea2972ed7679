"""Compute density, escape velocity, distance and the Earth similarity index.

Radius and mass are in Earth units. A result is null if any required input is null, NaN, zero or
negative.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Physical constants.
EARTH_MASS_KG = 5.972e24
EARTH_RADIUS_M = 6371000.0
EARTH_EQUILIBRIUM_K = 255.0
LIGHT_YEARS_PER_PARSEC = 3.26156

EARTH_DENSITY_KGM3 = EARTH_MASS_KG / (4 / 3 * math.pi * EARTH_RADIUS_M**3)

# Exponents of the Earth similarity index (Schulze-Makuch et al. 2011, Astrobiology 11, 1041).
SIMILARITY_WEIGHTS = {
    "radius": 0.57,
    "density": 1.07,
    "escape": 0.70,
    "temperature": 5.58,
}


def positive_or_null(value: Column) -> Column:
    """Cast positive values to double and return null otherwise.

    NaN needs an explicit check because Spark treats it as greater than zero.
    """
    return F.when((value > 0) & ~F.isnan(value), value.cast("double"))


def relative_density(radius: Column, mass: Column) -> Column:
    """Compute mean density relative to Earth's."""
    return F.try_divide(positive_or_null(mass), F.pow(positive_or_null(radius), 3))


def relative_escape_velocity(radius: Column, mass: Column) -> Column:
    """Compute escape velocity relative to Earth's."""
    return F.sqrt(positive_or_null(mass) / positive_or_null(radius))


def density_kgm3(radius: Column, mass: Column) -> Column:
    """Compute mean density in kg/m^3, as a 32-bit float to match the warehouse's measures."""
    return (relative_density(radius, mass) * EARTH_DENSITY_KGM3).cast("float")


def parsecs_to_light_years(parsecs: Column) -> Column:
    """Convert parsecs to light years, as a 32-bit float."""
    return (parsecs * LIGHT_YEARS_PER_PARSEC).cast("float")


def similarity(value: Column, earth_value: float, weight: float) -> Column:
    """Score the similarity of a positive value to Earth's, from 0 to 1."""
    return F.pow(1 - F.abs((value - earth_value) / (value + earth_value)), weight)


def similarity_terms(
    radius: Column,
    mass: Column,
    temperature: Column,
    earth_temperature: float = EARTH_EQUILIBRIUM_K,
) -> dict[str, Column]:
    """Return the four Earth similarity index terms, with the same keys as `SIMILARITY_WEIGHTS`."""
    value_pairs = {
        "radius": (positive_or_null(radius), 1.0),
        "density": (relative_density(radius, mass), 1.0),
        "escape": (relative_escape_velocity(radius, mass), 1.0),
        "temperature": (positive_or_null(temperature), earth_temperature),
    }
    return {
        name: similarity(value, earth_value, SIMILARITY_WEIGHTS[name])
        for name, (value, earth_value) in value_pairs.items()
    }


def similarity_index(terms: dict[str, Column]) -> Column:
    """Compute the Earth similarity index as the geometric mean of its terms."""
    return F.pow(math.prod(terms.values()), 1 / len(terms))
