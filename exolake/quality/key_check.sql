-- Null and repeated names.
WITH names(check_name, key_value) AS (
    SELECT 'planet_name', pl_name FROM archive_planets
    UNION ALL
    SELECT 'star_name', hostname FROM host_measurements GROUP BY sy_name, hostname
    UNION ALL
    SELECT 'method_name', method_name FROM stored_methods
    UNION ALL
    SELECT 'facility_name', facility_name FROM stored_facilities
)
SELECT check_name, key_value, count(*) AS occurrences,
       if(key_value IS NULL, 'null', 'repeated') AS problem
FROM names
GROUP BY check_name, key_value
HAVING key_value IS NULL OR count(*) > 1
