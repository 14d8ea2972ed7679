-- The fetches of each UTC hour, by outcome.
SELECT date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start, count(*) AS fetches,
       count(*) FILTER (http_status < 400) AS answered,
       count(*) FILTER (http_status = 404) AS not_found,
       count(*) FILTER (http_status >= 400 AND http_status <> 404) AS errors,
       count(*) FILTER (http_status IS NULL) AS timeouts
FROM (SELECT DISTINCT fetch_id, fetched_at, http_status FROM catalog_pages)
GROUP BY hour_start
