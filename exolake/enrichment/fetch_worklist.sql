-- The uncached names with their addresses, in name order.
-- uses: missing_markers, type_cache_compact
SELECT pl_name, 'https://catalog.example/' || replace(lower(pl_name), ' ', '-') || '/' AS url,
       row_number() OVER (ORDER BY pl_name) AS fetch_order
FROM (
    SELECT pl_name FROM archive_planets WHERE pl_name NOT IN (FROM missing_markers)
    EXCEPT
    SELECT pl_name FROM type_cache_compact
)
