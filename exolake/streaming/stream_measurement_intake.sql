-- The measurements of each UTC release day, and their delays.
SELECT make_timestamp(epoch_us(released_at))::DATE AS release_day, count(*) AS measurements,
       count(*) FILTER (delay > 7 * 24 * 3600) AS late_rows,
       floor(max(delay))::BIGINT AS max_delay_seconds
FROM (
    SELECT released_at, (epoch_us(received_at) - epoch_us(released_at)) / 1e6 AS delay
    FROM host_measurements
)
GROUP BY release_day
