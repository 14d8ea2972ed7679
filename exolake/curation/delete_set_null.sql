-- The stars and planets that survive the deletes, without their links to deleted rows.
WITH deletes AS (
    SELECT target_table AS source, target_key AS name FROM catalog_edits WHERE edit_kind = 'delete'
), gone AS (
    SELECT source, system_key AS key FROM deletes JOIN stored_systems ON name = system_key
    WHERE source = 'systems'
    UNION
    SELECT source, star_name
    FROM deletes JOIN stored_stars ON name = star_name WHERE source = 'stars'
    UNION
    SELECT source, name FROM deletes WHERE source = 'planets'
    UNION
    SELECT source, method_id::VARCHAR FROM deletes JOIN stored_methods ON name = method_name
    WHERE source = 'methods'
    UNION
    SELECT source, facility_id::VARCHAR FROM deletes JOIN stored_facilities ON name = facility_name
    WHERE source = 'facilities'
), marks AS (
    SELECT source || '/' || key FROM gone WHERE key IS NOT NULL
)
SELECT 'planets' AS table_name, pl_name AS row_key,
       if('stars/' || star_name IN (FROM marks), NULL, star_name) AS parent_key,
       if('methods/' || method_id IN (FROM marks), NULL, method_id) AS method_id,
       if('facilities/' || facility_id IN (FROM marks), NULL, facility_id) AS facility_id
FROM stored_planets WHERE 'planets/' || pl_name NOT IN (FROM marks)
UNION ALL
SELECT 'stars', star_name,
       if('systems/' || system_key IN (FROM marks), NULL, system_key), NULL, NULL
FROM stored_stars WHERE 'stars/' || star_name NOT IN (FROM marks)
