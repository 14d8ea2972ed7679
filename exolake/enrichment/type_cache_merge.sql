-- The old cache entries, and the uncached names with the type on their latest fetch.
-- uses: type_cache_compact, fetch_worklist, classified_fetches
WITH latest AS (
    SELECT DISTINCT ON (url) url, planet_type
    FROM classified_fetches ORDER BY fetched_at DESC, fetch_id DESC
)
SELECT pl_name, planet_type, false AS is_new FROM type_cache_compact
UNION ALL
SELECT pl_name, coalesce(planet_type, 'Unknown'), true
FROM fetch_worklist LEFT JOIN latest USING (url)
