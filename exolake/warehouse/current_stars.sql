-- The stored stars with NaN as null.
SELECT star_name, system_key,
       [x FOR x IN [COLUMNS(['st_teff', 'st_lum', 'st_age', 'st_met'])] IF NOT isnan(x)][1] AS '\0'
FROM stored_stars
