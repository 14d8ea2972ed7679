-- The loaded planets with their types; none if any type is invalid.
-- uses: planets_table, type_cache_merge
WITH typed AS (
    SELECT planet.* REPLACE (coalesce(cached.planet_type, 'Unknown') AS planet_type)
    FROM planets_table planet LEFT JOIN type_cache_merge cached USING (pl_name)
)
SELECT * FROM typed
QUALIFY bool_and(
    planet_type IN ('Neptune-like', 'terrestrial', 'gas giant', 'super Earth', 'Unknown')
) OVER ()
