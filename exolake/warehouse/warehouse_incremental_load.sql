-- The stored planets and the batch's new ones, with the system of their star after the merge.
-- uses: current_planets, planets_table, stars_table, dimension_build, dimension_extend
WITH ids AS (
    SELECT dimension, batch.entry_id AS batch_id, min(extended.entry_id) AS id
    FROM dimension_build batch JOIN dimension_extend extended USING (dimension, entry_name)
    GROUP BY ALL
), planets AS (
    SELECT *, false AS is_new FROM current_planets
    UNION ALL
    SELECT * REPLACE (
        (SELECT id FROM ids WHERE dimension = 'method' AND batch_id = method_id) AS method_id,
        (SELECT id FROM ids WHERE dimension = 'facility' AND batch_id = facility_id) AS facility_id
    ), true
    FROM planets_table WHERE pl_name NOT IN (SELECT pl_name FROM stored_planets)
), stars AS (
    SELECT star_name, system_key FROM stored_stars
    UNION ALL
    SELECT star_name, system_key FROM stars_table ANTI JOIN stored_stars USING (star_name)
)
SELECT planets.* EXCLUDE (is_new), system_key, is_new FROM planets LEFT JOIN stars USING (star_name)
