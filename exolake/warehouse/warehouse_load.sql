-- An outline of every row of the five loaded tables.
-- uses: dimension_build, systems_table, stars_table, planets_table
SELECT * FROM (
    SELECT 'planets' AS table_name, pl_name AS row_key, star_name AS parent_key, method_id,
           facility_id
    FROM planets_table
    UNION ALL
    SELECT 'stars', star_name, system_key, NULL, NULL FROM stars_table
    UNION ALL
    SELECT 'systems', system_key, NULL, NULL, NULL FROM systems_table
    UNION ALL
    SELECT 'methods', entry_name, NULL, entry_id, NULL
    FROM dimension_build WHERE dimension = 'method'
    UNION ALL
    SELECT 'facilities', entry_name, NULL, NULL, entry_id
    FROM dimension_build WHERE dimension = 'facility'
)
WHERE EXISTS (FROM host_measurements)
