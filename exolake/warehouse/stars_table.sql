-- The averaged stars of loaded systems, each under its smallest system.
-- uses: star_extract
SELECT star_name, system_key,
       COLUMNS(['st_teff', 'st_lum', 'st_age', 'st_met'])::FLOAT AS '\0'
FROM star_extract
WHERE star_name IS NOT NULL AND system_key IN (SELECT hostname FROM archive_planets)
QUALIFY system_key = min(system_key) OVER (PARTITION BY star_name)
