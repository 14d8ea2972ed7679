-- Invalid planet type labels by source.
-- uses: missing_markers
WITH labelled(source_table, label, name) AS (
    SELECT 'type_cache', planet_type, pl_name FROM type_cache
    WHERE planet_type NOT IN (FROM missing_markers)
    UNION ALL
    SELECT 'catalog_edits', new_value, target_key FROM (SELECT DISTINCT * FROM catalog_edits)
    WHERE edit_kind = 'update' AND target_table = 'planets' AND target_column = 'planet_type'
    UNION ALL
    SELECT 'stored_planets', planet_type, pl_name FROM stored_planets
)
SELECT source_table, label, count(*) AS occurrences, min(name) AS first_planet
FROM labelled
WHERE label NOT IN ('Neptune-like', 'terrestrial', 'gas giant', 'super Earth', 'Unknown')
GROUP BY source_table, label
