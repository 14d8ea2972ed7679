-- What the extract changes about the stored planets.
-- uses: planet_extract, current_planets
WITH new_side AS (
    SELECT pl_name, [star_name_api, discovery_year::VARCHAR] || [
        (measure::FLOAT + 0)::VARCHAR FOR measure IN [*COLUMNS([
            'orbital_period_days', 'orbit_semi_major_axis_au', 'planet_radius_earth_radii',
            'planet_mass_earth_masses', 'orbit_eccentricity', 'equilibrium_temperature_k',
            'insolation_flux_earth_flux'
        ])]
    ] AS new_cells
    FROM planet_extract
    WHERE pl_name IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY pl_name)
), old_side AS (
    SELECT pl_name, [star_name, discovery_year::VARCHAR] || [
        (measure + 0)::VARCHAR FOR measure IN [*COLUMNS([
            'orbital_period_days', 'orbit_semi_major_axis_au', 'planet_radius_earth_radii',
            'planet_mass_earth_masses', 'orbit_eccentricity', 'equilibrium_temperature_k',
            'insolation_flux_earth_flux'
        ])]
    ] AS old_cells
    FROM current_planets
), compared AS (
    SELECT *, list_filter(
        ['star_name', 'discovery_year', 'orbital_period_days', 'orbit_semi_major_axis_au',
         'planet_radius_earth_radii', 'planet_mass_earth_masses', 'orbit_eccentricity',
         'equilibrium_temperature_k', 'insolation_flux_earth_flux'],
        lambda name, place: old_cells[place] IS DISTINCT FROM new_cells[place]
    ) AS differing
    FROM old_side FULL JOIN new_side USING (pl_name)
)
SELECT pl_name,
       CASE WHEN old_cells IS NULL THEN 'added' WHEN new_cells IS NULL THEN 'removed'
            WHEN len(differing) > 0 THEN 'changed' ELSE 'same' END AS change_kind,
       if(change_kind = 'changed', array_to_string(differing, ','), NULL) AS changed_columns
FROM compared
