-- Planets and gaps with all subtotals.
-- uses: planet_gaps
SELECT ['method,facility,year', 'method,facility', 'method,year', 'method', 'facility,year',
        'facility', 'year', 'total'][grouping(method_name, facility_name, discovery_year) + 1]
           AS grouped_by,
       method_name, facility_name, discovery_year, count(*) AS planets,
       count(*) FILTER (radius_missing) AS missing_radius,
       count(*) FILTER (mass_missing) AS missing_mass,
       count(*) FILTER (temperature_missing) AS missing_temperature
FROM planet_gaps
GROUP BY CUBE (method_name, facility_name, discovery_year)
HAVING count(*) > 0
