-- Each fetch once, with its time, status, description and planet type.
-- uses: page_type_classification
SELECT * FROM page_type_classification
JOIN (SELECT DISTINCT fetch_id, fetched_at, http_status FROM catalog_pages) USING (fetch_id)
