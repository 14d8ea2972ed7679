-- The spread of each measure per star.
-- uses: measurement_values
SELECT hostname, measure, count(*) AS measurements, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value, stddev_samp(value) AS std_dev
FROM (UNPIVOT measurement_values ON st_teff, st_lum, st_age, st_met INTO NAME measure VALUE value)
WHERE hostname IS NOT NULL
GROUP BY hostname, measure
