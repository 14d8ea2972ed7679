-- Each stored planet's name after its latest rename request.
WITH requests AS (
    SELECT target_key AS old_name, arg_max_null(new_value, edit_id) AS wanted
    FROM catalog_edits
    WHERE edit_kind = 'rename' AND target_table = 'planets'
      AND target_key IN (SELECT pl_name FROM stored_planets)
    GROUP BY target_key
), judged AS (
    SELECT *, coalesce(
        wanted <> '' AND wanted NOT IN (SELECT pl_name FROM stored_planets)
        AND count(*) OVER (PARTITION BY wanted) = 1, false
    ) AS is_granted
    FROM requests
)
SELECT old_name, if(is_granted, wanted, old_name) AS pl_name,
       CASE is_granted WHEN true THEN 'renamed' WHEN false THEN 'refused' ELSE 'untouched' END
           AS outcome,
       'https://eyes.nasa.gov/apps/exo/#/planet/' || replace(pl_name, ' ', '_') AS visualization_url
FROM (SELECT pl_name AS old_name FROM stored_planets)
LEFT JOIN judged USING (old_name)
