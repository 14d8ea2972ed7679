-- The description and planet type of each fetch.
-- uses: selected_texts
SELECT fetch_id, url, description,
       CASE WHEN description LIKE '%neptune-like%' THEN 'Neptune-like'
            WHEN description LIKE '%terrestrial%' THEN 'terrestrial'
            WHEN description LIKE '%gas giant%' THEN 'gas giant'
            WHEN description LIKE '%super earth%' THEN 'super Earth'
            ELSE 'Unknown' END AS planet_type
FROM (SELECT DISTINCT fetch_id, url FROM catalog_pages)
LEFT JOIN selected_texts ON source = 'crawl' AND id = fetch_id
