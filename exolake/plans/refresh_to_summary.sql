-- The discovery summary of the tables that the raw sources give.
-- uses: planets_table, stars_table, systems_table, dimension_build
SELECT m.entry_name AS method_name, f.entry_name AS facility_name, count(*) AS number_of_planets,
       avg(esi) AS average_esi, avg(orbit_semi_major_axis_au) AS average_sma_au,
       avg(distance_pc) AS average_distance_pc
FROM planets_table
JOIN stars_table USING (star_name)
JOIN systems_table USING (system_key)
LEFT JOIN dimension_build m ON m.dimension = 'method' AND m.entry_id = method_id
LEFT JOIN dimension_build f ON f.dimension = 'facility' AND f.entry_id = facility_id
GROUP BY ALL
ORDER BY number_of_planets DESC
