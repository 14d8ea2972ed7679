"""Schemas of the raw inputs and the five warehouse tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Maps archive planet columns to catalog column names.
ARCHIVE_MEASURE_RENAMES = {
    "pl_orbper": "orbital_period_days",
    "pl_orbsmax": "orbit_semi_major_axis_au",
    "pl_rade": "planet_radius_earth_radii",
    "pl_masse": "planet_mass_earth_masses",
    "pl_orbeccen": "orbit_eccentricity",
    "pl_eqt": "equilibrium_temperature_k",
    "pl_insol": "insolation_flux_earth_flux",
}
ARCHIVE_RENAMES = {
    "hostname": "star_name_api",
    "pl_name": "pl_name",
    "disc_year": "discovery_year",
    **ARCHIVE_MEASURE_RENAMES,
}

# Maps supplement columns to catalog column names.
SUPPLEMENT_RENAMES = {
    "p_name": "pl_name_local",
    "p_esi": "esi",
    "p_detection": "detection_method_name",
    "p_discovery_facility": "facility_name",
    "s_constellation_eng": "constellation_en",
    "s_distance": "distance_pc",
    "s_hz_con_min": "hz_conservative_inner_au",
    "s_hz_con_max": "hz_conservative_outer_au",
    "s_hz_opt_min": "hz_optimistic_inner_au",
    "s_hz_opt_max": "hz_optimistic_outer_au",
}

PERIOD = "orbital_period_days"
AXIS = "orbit_semi_major_axis_au"
RADIUS = "planet_radius_earth_radii"
MASS = "planet_mass_earth_masses"
ECCENTRICITY = "orbit_eccentricity"
TEMPERATURE = "equilibrium_temperature_k"
INSOLATION = "insolation_flux_earth_flux"

PLANET_MEASURES = (PERIOD, AXIS, RADIUS, MASS, ECCENTRICITY, TEMPERATURE, INSOLATION)
STAR_MEASURES = ("st_teff", "st_lum", "st_age", "st_met")
ZONE_BOUNDS = (
    "hz_conservative_inner_au",
    "hz_conservative_outer_au",
    "hz_optimistic_inner_au",
    "hz_optimistic_outer_au",
)

# Input columns of the Earth similarity index, keyed by the short names used in reports.
SIMILARITY_INPUTS = {"radius": RADIUS, "mass": MASS, "temperature": TEMPERATURE}

_ARCHIVE_COLUMNS = {
    "hostname": TEXT,
    "pl_name": TEXT,
    "disc_year": INT,
    **dict.fromkeys(ARCHIVE_MEASURE_RENAMES, DOUBLE),
}
_MEASUREMENT_COLUMNS = {
    "hostname": TEXT,
    "sy_name": TEXT,
    **dict.fromkeys(STAR_MEASURES, DOUBLE),
}

PLANET_RESPONSE = build_schema(**_ARCHIVE_COLUMNS)
MEASUREMENT_RESPONSE = build_schema(**_MEASUREMENT_COLUMNS)

ARCHIVE_PLANETS = build_schema(row_no=LONG, **_ARCHIVE_COLUMNS)
HOST_MEASUREMENTS = build_schema(
    **_MEASUREMENT_COLUMNS,
    st_refname=TEXT,
    released_at=TIMESTAMP,
    received_at=TIMESTAMP,
)
SUPPLEMENT_ROWS = build_schema(line_no=LONG, **dict.fromkeys(SUPPLEMENT_RENAMES, TEXT))
TYPE_CACHE = build_schema(line_no=LONG, pl_name=TEXT, planet_type=TEXT)
CATALOG_PAGES = build_schema(
    fetch_id=LONG, url=TEXT, fetched_at=TIMESTAMP, http_status=INT, html=TEXT
)
WEB_PAGES = build_schema(page_id=LONG, url=TEXT, html=TEXT)
ARCHIVE_RESPONSES = build_schema(
    reply_id=LONG, requested_at=TIMESTAMP, http_status=INT, csv_text=TEXT
)
CATALOG_EDITS = build_schema(
    edit_id=LONG,
    requested_at=TIMESTAMP,
    edit_kind=TEXT,
    target_table=TEXT,
    target_key=TEXT,
    target_column=TEXT,
    new_value=TEXT,
)

METHODS = build_schema(method_id=LONG, method_name=TEXT)
FACILITIES = build_schema(facility_id=LONG, facility_name=TEXT)
SYSTEMS = build_schema(
    system_key=TEXT,
    constellation_en=TEXT,
    distance_pc=FLOAT,
    **dict.fromkeys(ZONE_BOUNDS, FLOAT),
)
STARS = build_schema(
    star_name=TEXT, system_key=TEXT, **dict.fromkeys(STAR_MEASURES, FLOAT)
)
PLANETS = build_schema(
    pl_name=TEXT,
    star_name=TEXT,
    method_id=LONG,
    facility_id=LONG,
    planet_type=TEXT,
    discovery_year=INT,
    **dict.fromkeys(PLANET_MEASURES, FLOAT),
    esi=FLOAT,
    visualization_url=TEXT,
)
