-- The planets of each detection method.
SELECT method_id, method_name, count(pl_name) AS planet_count
FROM stored_methods LEFT JOIN stored_planets USING (method_id)
GROUP BY ALL
