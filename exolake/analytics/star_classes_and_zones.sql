-- Spectral classes and calculated zone bounds.
-- uses: current_stars
SELECT star_name,
       CASE WHEN st_teff < 2400 THEN 'Cooler than M' WHEN st_teff < 3700 THEN 'M'
            WHEN st_teff < 5200 THEN 'K' WHEN st_teff < 6000 THEN 'G' WHEN st_teff < 7500 THEN 'F'
            WHEN st_teff < 10000 THEN 'A' WHEN st_teff < 30000 THEN 'B'
            WHEN st_teff IS NOT NULL THEN 'O' ELSE 'Unknown' END AS spectral_class,
       (root / 1.1::FLOAT)::FLOAT AS calc_conservative_inner_au,
       (root / 0.53::FLOAT)::FLOAT AS calc_conservative_outer_au,
       (root / 1.78::FLOAT)::FLOAT AS calc_optimistic_inner_au,
       (root / 0.4::FLOAT)::FLOAT AS calc_optimistic_outer_au
FROM (SELECT *, sqrt(pow(10, st_lum)::FLOAT::DOUBLE) AS root FROM current_stars)
