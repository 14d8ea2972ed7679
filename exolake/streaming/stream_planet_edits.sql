-- The updated planets that no delete names.
-- uses: planet_update
SELECT * FROM planet_update
ANTI JOIN catalog_edits
    ON target_key = pl_name AND edit_kind = 'delete' AND target_table = 'planets'
