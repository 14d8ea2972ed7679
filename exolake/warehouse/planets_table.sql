-- The first merged row of each planet name, where its host is a loaded star.
-- uses: supplement_merge, stars_table, dimension_build
WITH first_rows AS (
    SELECT * FROM supplement_merge
    WHERE pl_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pl_name ORDER BY row_no, line_no) = 1
)
SELECT pl_name, star_name_api AS star_name, m.entry_id AS method_id, f.entry_id AS facility_id,
       NULL::VARCHAR AS planet_type, discovery_year,
       COLUMNS([
           'orbital_period_days', 'orbit_semi_major_axis_au', 'planet_radius_earth_radii',
           'planet_mass_earth_masses', 'orbit_eccentricity', 'equilibrium_temperature_k',
           'insolation_flux_earth_flux', 'esi'
       ])::FLOAT AS '\0',
       'https://eyes.nasa.gov/apps/exo/#/planet/' || replace(pl_name, ' ', '_') AS visualization_url
FROM first_rows
LEFT JOIN dimension_build m ON m.dimension = 'method' AND m.entry_name = detection_method_name
LEFT JOIN dimension_build f ON f.dimension = 'facility' AND f.entry_name = facility_name
WHERE star_name_api IN (SELECT star_name FROM stars_table)
