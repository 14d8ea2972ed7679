"""Synthetic rows for a wide planet table and a star table, with some optional columns omitted."""

WIDE_SCHEMA = """row_no long, pl_name string, star_name_api string, detection_method_name string,
    facility_name string, planet_type string, discovery_year long, orbit_semi_major_axis_au double,
    planet_radius_earth_radii double, planet_mass_earth_masses double, esi double,
    distance_pc double, hz_conservative_inner_au double, hz_conservative_outer_au double"""

# The radii and masses give densities of 1, 1/8 and 2 times Earth's, respectively.
PLANET_ROWS = [
    (
        0,
        "Aster b",
        "Aster",
        "Transit",
        "Top",
        "terrestrial",
        2011,
        3,
        2,
        8,
        0.75,
        100,
        2,
        4,
    ),
    (
        1,
        "Briar b",
        "Briar",
        "Imaging",
        "South",
        "gas giant",
        2004,
        40,
        8,
        64,
        None,
        1,
        0.2,
        0.4,
    ),
    (
        2,
        "Aster c",
        "Aster",
        "Transit",
        "Top",
        "Unknown",
        2016,
        1,
        1,
        2,
        0.25,
        999,
        0,
        9,
    ),
]

STAR_SCHEMA = "star_name string, system_key string, st_teff long, st_lum double"
STAR_ROWS = [
    ("Aster", "Aster", 7600, 1),
    ("Briar", "Briar", 3100, -2),
    ("Aster B", "Aster"),
]
