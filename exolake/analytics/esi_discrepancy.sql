-- The computed against the published Earth similarity index, by planet type.
-- uses: current_planets, earth_similarity
SELECT planet_type, count(esi_computed - esi) AS compared, count(esi) - compared AS catalog_only,
       count(esi_computed) - compared AS computed_only,
       count(*) - count(coalesce(esi, esi_computed)) AS neither,
       avg(esi_computed - esi) AS mean_difference,
       avg(abs(esi_computed - esi)) AS mean_abs_difference,
       max(abs(esi_computed - esi)) AS max_abs_difference
FROM current_planets JOIN earth_similarity USING (pl_name)
GROUP BY planet_type
