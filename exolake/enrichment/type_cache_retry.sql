-- The cache with its 'Unknown' entries typed by their latest answered fetch.
-- uses: type_cache_compact, classified_fetches
WITH answered AS (
    SELECT DISTINCT ON (url) url, planet_type AS page_type
    FROM classified_fetches WHERE http_status < 400 ORDER BY fetched_at DESC, fetch_id DESC
)
SELECT pl_name, old_type,
       if(old_type = 'Unknown', coalesce(page_type, old_type), old_type) AS planet_type,
       planet_type <> old_type AS changed
FROM type_cache_compact AS cached(pl_name, old_type)
LEFT JOIN answered ON url = 'https://catalog.example/' || replace(lower(pl_name), ' ', '-') || '/'
