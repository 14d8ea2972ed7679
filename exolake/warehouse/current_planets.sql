-- The stored planets with NaN as null and their visualization address.
SELECT pl_name, star_name, method_id, facility_id, planet_type, discovery_year,
       [x FOR x IN [COLUMNS([
           'orbital_period_days', 'orbit_semi_major_axis_au', 'planet_radius_earth_radii',
           'planet_mass_earth_masses', 'orbit_eccentricity', 'equilibrium_temperature_k',
           'insolation_flux_earth_flux', 'esi'
       ])]
          IF NOT isnan(x)][1] AS '\0',
       'https://eyes.nasa.gov/apps/exo/#/planet/' || replace(pl_name, ' ', '_') AS visualization_url
FROM stored_planets
