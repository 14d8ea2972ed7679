-- The stored planets with each cell's latest valid update.
-- uses: current_planets, judged_updates
WITH winners AS (
    SELECT * FROM judged_updates
    WHERE reason IS NULL
    QUALIFY edit_id = max(edit_id) OVER (PARTITION BY pl_name, target_column)
), changes AS (
    SELECT pl_name, map(list(target_column), list([new_value])) AS cell
    FROM winners GROUP BY pl_name
)
SELECT pl_name,
       coalesce(cell['planet_type'], [planet_type])[1] AS planet_type,
       coalesce(cell['discovery_year']::INTEGER[], [discovery_year])[1] AS discovery_year,
       coalesce(cell['orbital_period_days']::FLOAT[], [orbital_period_days])[1]
           AS orbital_period_days,
       coalesce(cell['orbit_semi_major_axis_au']::FLOAT[], [orbit_semi_major_axis_au])[1]
           AS orbit_semi_major_axis_au,
       coalesce(cell['planet_radius_earth_radii']::FLOAT[], [planet_radius_earth_radii])[1]
           AS planet_radius_earth_radii,
       coalesce(cell['planet_mass_earth_masses']::FLOAT[], [planet_mass_earth_masses])[1]
           AS planet_mass_earth_masses,
       coalesce(cell['orbit_eccentricity']::FLOAT[], [orbit_eccentricity])[1] AS orbit_eccentricity,
       coalesce(cell['equilibrium_temperature_k']::FLOAT[], [equilibrium_temperature_k])[1]
           AS equilibrium_temperature_k,
       coalesce(cell['insolation_flux_earth_flux']::FLOAT[], [insolation_flux_earth_flux])[1]
           AS insolation_flux_earth_flux,
       coalesce(cell['esi']::FLOAT[], [esi])[1] AS esi
FROM current_planets
LEFT JOIN changes USING (pl_name)
