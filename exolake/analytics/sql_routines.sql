-- All thirteen calculations for each planet.
-- uses: joined_planets, planet_physics, planet_order, habitable_zone_status
SELECT pl_name, density_kgm3, distance_ly, coalesce(spectral_class, 'Unknown') AS spectral_class,
       planet_order_in_system, sqrt(pow(10, st_lum)::FLOAT::DOUBLE)::FLOAT AS unit_flux_distance_au,
       calc_conservative_inner_au, calc_conservative_outer_au,
       calc_optimistic_inner_au, calc_optimistic_outer_au, hz_status_from_csv, hz_status_calculated,
       count(facility_id) OVER (PARTITION BY facility_id) AS facility_planet_count,
       count(method_id) OVER (PARTITION BY method_id) AS method_planet_count
FROM joined_planets
JOIN planet_physics USING (pl_name)
JOIN planet_order USING (pl_name)
JOIN habitable_zone_status USING (pl_name)
