-- The planets of the star Veldra-1.
-- uses: current_planets
SELECT pl_name, planet_type, method_id, facility_id, discovery_year, visualization_url
FROM current_planets
WHERE star_name = 'Veldra-1'
