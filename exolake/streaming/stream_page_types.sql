-- The type on each address's latest answered fetch.
-- uses: classified_fetches
WITH answered AS (
    SELECT DISTINCT ON (url) url, fetch_id, planet_type
    FROM classified_fetches WHERE http_status < 400 ORDER BY fetched_at DESC, fetch_id DESC
)
SELECT url, fetch_id, coalesce(planet_type, 'Unknown') AS planet_type
FROM (SELECT DISTINCT url FROM catalog_pages) LEFT JOIN answered USING (url)
