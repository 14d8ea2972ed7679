-- The stars with at least a thousandth of the named measurements.
SELECT hostname, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM host_measurements
WHERE hostname IS NOT NULL
GROUP BY hostname
QUALIFY estimated_rows * 1000 >= total_rows
