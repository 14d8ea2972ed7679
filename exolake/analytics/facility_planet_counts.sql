-- The planets of each facility.
SELECT facility_id, facility_name, count(pl_name) AS planet_count
FROM stored_facilities LEFT JOIN stored_planets USING (facility_id)
GROUP BY ALL
