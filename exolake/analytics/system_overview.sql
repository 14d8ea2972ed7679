-- The members of each system.
-- uses: current_systems, planet_details
SELECT home.system_key,
       (SELECT count(*) FROM stored_stars star WHERE star.system_key = home.system_key) AS stars,
       count(pl_name) AS planets,
       count(*) FILTER (hz_status_calculated IN ('Conservative', 'Optimistic')) AS zone_planets,
       first(pl_name ORDER BY esi DESC, pl_name) FILTER (esi IS NOT NULL) AS best_planet,
       max(esi) AS best_esi, (home.distance_pc::DOUBLE * 3.26156)::FLOAT AS distance_ly
FROM current_systems home
LEFT JOIN planet_details USING (system_key)
GROUP BY home.system_key, home.distance_pc
