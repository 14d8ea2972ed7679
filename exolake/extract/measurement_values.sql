-- The star measurements with NaN as null.
SELECT hostname, sy_name,
       if(isnan(st_teff), NULL, st_teff) AS st_teff, if(isnan(st_lum), NULL, st_lum) AS st_lum,
       if(isnan(st_age), NULL, st_age) AS st_age, if(isnan(st_met), NULL, st_met) AS st_met
FROM host_measurements
