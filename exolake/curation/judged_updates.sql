-- Each planet update once, with the reason for refusing it, if any.
SELECT DISTINCT edit_id, target_key AS pl_name, target_column, new_value,
       CASE WHEN NOT EXISTS (FROM stored_planets p WHERE p.pl_name = target_key)
                THEN 'unknown_planet'
            WHEN coalesce(target_column, '') NOT IN (
                'planet_type', 'discovery_year', 'orbital_period_days', 'orbit_semi_major_axis_au',
                'planet_radius_earth_radii', 'planet_mass_earth_masses', 'orbit_eccentricity',
                'equilibrium_temperature_k', 'insolation_flux_earth_flux', 'esi'
            ) THEN 'unknown_column'
            WHEN NOT CASE target_column
                WHEN 'planet_type' THEN new_value IN (
                    'Neptune-like', 'terrestrial', 'gas giant', 'super Earth', 'Unknown'
                )
                WHEN 'discovery_year' THEN regexp_full_match(new_value, '[0-9]{1,4}')
                ELSE new_value IS NULL OR regexp_full_match(
                    new_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
                ) AND coalesce(isfinite(TRY_CAST(new_value AS FLOAT)), false)
            END THEN 'invalid_value' END AS reason
FROM catalog_edits
WHERE edit_kind = 'update' AND target_table = 'planets'
