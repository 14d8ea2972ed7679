-- The rate of each gap per detection method.
-- uses: planet_gaps
SELECT method_name, count(*) AS planets, avg(COLUMNS('.*_missing')::INTEGER) AS '\0_rate',
       avg((radius_missing OR mass_missing OR temperature_missing)::INTEGER) AS any_missing_rate
FROM planet_gaps
GROUP BY method_name
