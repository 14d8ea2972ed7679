-- The extract rows that orbit in a stored star's calculated zone.
-- uses: star_classes_and_zones
SELECT row_no, pl_name, hostname,
       if(pl_orbsmax::FLOAT BETWEEN calc_conservative_inner_au AND calc_conservative_outer_au,
          'Conservative', 'Optimistic') AS hz_status,
       pl_name NOT IN (SELECT pl_name FROM stored_planets) AS is_new
FROM archive_planets
JOIN star_classes_and_zones ON star_name = hostname
WHERE pl_name IS NOT NULL
  AND pl_orbsmax::FLOAT BETWEEN calc_optimistic_inner_au AND calc_optimistic_outer_au
