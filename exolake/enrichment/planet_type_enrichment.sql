-- The type of each extract row, and where it came from.
-- uses: type_cache_merge
SELECT row_no, pl_name, coalesce(planet_type, 'Unknown') AS planet_type,
       CASE is_new WHEN true THEN 'page' WHEN false THEN 'cache' ELSE 'none' END AS type_source
FROM archive_planets
LEFT JOIN type_cache_merge USING (pl_name)
