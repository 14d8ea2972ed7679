-- The planets of an undisturbed refresh; only the first run requests pages.
-- uses: catalog_full_refresh, fetch_worklist
SELECT pl_name, star_name, method_id, facility_id, planet_type,
       if(fetch_order IS NULL, NULL, 1) AS fetched_in_run
FROM catalog_full_refresh
LEFT JOIN fetch_worklist USING (pl_name)
