-- Each planet beside its star, calculated zone, system, method and facility.
-- uses: current_planets, current_stars, current_systems, star_classes_and_zones
SELECT *, star.star_name AS matched_star, home.system_key AS matched_system,
       (distance_pc::DOUBLE * 3.26156)::FLOAT AS distance_ly
FROM current_planets
LEFT JOIN current_stars star USING (star_name)
LEFT JOIN star_classes_and_zones USING (star_name)
LEFT JOIN current_systems home USING (system_key)
LEFT JOIN stored_methods USING (method_id)
LEFT JOIN stored_facilities USING (facility_id)
