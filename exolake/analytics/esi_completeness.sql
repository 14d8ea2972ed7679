-- The planets per combination of gaps.
-- uses: planet_gaps
SELECT radius_missing, mass_missing, temperature_missing, count(*) AS planets,
       count(*) / (SELECT count(*) FROM stored_planets) AS share, count(esi) AS with_catalog_esi
FROM planet_gaps
GROUP BY radius_missing, mass_missing, temperature_missing
