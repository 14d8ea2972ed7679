-- The crawl's latest answer for each uncached name.
-- uses: fetch_worklist
WITH latest AS (
    SELECT DISTINCT ON (url) url, fetch_id, http_status AS status, html AS body
    FROM catalog_pages ORDER BY fetched_at DESC, fetch_id DESC
)
SELECT pl_name, url, if(fetch_id IS NULL, 404, status) AS http_status,
       CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status = 404 THEN 'not_found'
            WHEN http_status >= 400 THEN 'error' ELSE 'ok' END AS outcome,
       if(outcome = 'ok', body, NULL) AS html
FROM fetch_worklist
LEFT JOIN latest USING (url)
