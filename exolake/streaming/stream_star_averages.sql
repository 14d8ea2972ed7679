-- The number and the means of each star's measurements.
-- uses: measurement_values
SELECT sy_name AS system_key, hostname AS star_name, count(*) AS measurements,
       avg(COLUMNS(['st_teff', 'st_lum', 'st_age', 'st_met'])) AS '\0'
FROM measurement_values
GROUP BY sy_name, hostname
