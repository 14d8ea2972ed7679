-- Each orbit against the published and the calculated zone.
-- uses: joined_planets
SELECT pl_name,
       CASE WHEN orbit + hz_conservative_inner_au IS NULL THEN 'Unknown'
            WHEN orbit BETWEEN hz_conservative_inner_au AND hz_conservative_outer_au
                THEN 'Conservative'
            WHEN orbit BETWEEN hz_optimistic_inner_au AND hz_optimistic_outer_au THEN 'Optimistic'
            ELSE 'Outside' END AS hz_status_from_csv,
       CASE WHEN orbit + st_lum IS NULL THEN 'Unknown (Input Missing)'
            WHEN orbit BETWEEN calc_conservative_inner_au AND calc_conservative_outer_au
                THEN 'Conservative'
            WHEN orbit BETWEEN calc_optimistic_inner_au AND calc_optimistic_outer_au
                THEN 'Optimistic'
            ELSE 'Outside' END AS hz_status_calculated
FROM (SELECT *, orbit_semi_major_axis_au AS orbit FROM joined_planets)
