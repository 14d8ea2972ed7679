-- The summary view.
-- uses: joined_planets
SELECT method_name, facility_name, count(*) AS number_of_planets, avg(esi) AS average_esi,
       avg(orbit_semi_major_axis_au) AS average_sma_au, avg(distance_pc) AS average_distance_pc
FROM joined_planets
GROUP BY ALL
ORDER BY number_of_planets DESC
