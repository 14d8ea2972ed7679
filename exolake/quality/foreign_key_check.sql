-- Foreign key values without a parent.
WITH orphans(check_name, missing_value) AS (
    SELECT 'staged_planet_star', hostname
    FROM archive_planets ANTI JOIN host_measurements USING (hostname)
    UNION ALL
    SELECT 'staged_star_system', sy_name
    FROM host_measurements ANTI JOIN archive_planets planet ON sy_name = planet.hostname
    UNION ALL
    SELECT 'star_system', system_key FROM stored_stars ANTI JOIN stored_systems USING (system_key)
    UNION ALL
    SELECT 'planet_star', star_name FROM stored_planets ANTI JOIN stored_stars USING (star_name)
    UNION ALL
    SELECT 'planet_method', method_id::VARCHAR
    FROM stored_planets ANTI JOIN stored_methods USING (method_id)
    UNION ALL
    SELECT 'planet_facility', facility_id::VARCHAR
    FROM stored_planets ANTI JOIN stored_facilities USING (facility_id)
)
SELECT *, count(*) AS child_rows FROM orphans WHERE missing_value IS NOT NULL GROUP BY ALL
