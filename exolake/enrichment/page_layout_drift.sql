-- The selector's hits and misses per UTC month.
-- uses: classified_fetches
SELECT strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m') AS fetch_month,
       count(*) AS fetches,
       count(*) FILTER (http_status < 400) AS answered,
       count(*) FILTER (http_status < 400 AND description IS NULL) AS no_match,
       count(description) FILTER (planet_type = 'Unknown') AS no_keyword,
       count(*) FILTER (planet_type <> 'Unknown') AS typed,
       no_match / nullif(answered, 0) AS no_match_share
FROM classified_fetches
GROUP BY fetch_month
