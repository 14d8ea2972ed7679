-- Chains of renames, walked backwards from their ends; what no end reaches is endless.
WITH RECURSIVE links AS (
    SELECT target_key AS old_name, arg_max(new_value, edit_id) AS new_name
    FROM catalog_edits
    WHERE edit_kind = 'rename' AND target_table = 'planets'
      AND target_key IS NOT NULL AND new_value IS NOT NULL
    GROUP BY target_key
), ended(old_name, final_name, hops) AS (
    SELECT old_name, new_name, 1 FROM links WHERE new_name NOT IN (SELECT old_name FROM links)
    UNION ALL
    SELECT links.old_name, final_name, hops + 1 FROM links JOIN ended ON new_name = ended.old_name
)
SELECT old_name, final_name, hops, hops IS NULL AS endless
FROM links LEFT JOIN ended USING (old_name)
